"""Upserts into plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from segscore.operators.keys import get_latest_per_key
from segscore.sources.output import Output, Version, read_across_versions


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that exposes the latest row per ``key``, as determined by ``order``.

    A merge writes only the incoming keys as a delta, so its cost scales with the batch rather than the table.
    Once ``max_parts`` versions accumulate, the next merge compacts them into a full snapshot. Deduplication
    ignores write order, so batches can be replayed, regrouped or reordered without changing the table.
    """

    output: Output
    name: str
    key: str
    order: Sequence[str]
    max_parts: int = 16

    def merge(self, batch_df: DataFrame) -> None:
        """Atomically upsert ``batch_df`` into the table."""
        versions = self._parts()
        is_snapshot = not versions or len(versions) >= self.max_parts
        df = (
            read_across_versions(versions, self.name).unionByName(batch_df)
            if is_snapshot and versions
            else batch_df
        )
        with self.output.new_version({"is_whole": is_snapshot}) as version:
            version.write(**{self.name: get_latest_per_key(df, self.key, self.order)})

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        versions = self._parts()
        if not versions:
            raise FileNotFoundError(
                f"Nothing has been merged into {self.output.path} yet."
            )
        df = read_across_versions(versions, self.name)
        return (
            df if len(versions) == 1 else get_latest_per_key(df, self.key, self.order)
        )

    def _parts(self) -> list[Version]:
        """Return the latest full snapshot and all subsequent deltas, newest first."""
        versions = []
        for version in self.output.versions():
            versions.append(version)
            if version.note["is_whole"]:
                break
        return versions
