"""Find near-duplicate document pairs and clusters with an exact Jaccard join on word shingles.

1. Each text's shingles are XOR-hashed into one parity sketch per size band. Similar texts differ in at
   most *budget* sketch blocks, so a text with more unique blocks than that cannot have a match. This
   prunes most of a corpus with a single shuffle of hashes, without shuffling any text.
2. The remaining texts are deduplicated by shingle set and joined on their budget + 1 rarest blocks
   (prefix filtering): two similar sets always share one. Overlapping buckets are merged into
   *candidate groups*, so each set is shuffled about once rather than once per bucket.
3. Candidate groups are split into *tiles* of bounded size, where pairs are filtered by Hamming distance
   and verified by set intersection. A linear-size first pass connects dense clusters. A second pass
   compares all pairs that are still disconnected, so the components match those of the full similarity
   graph. Listing every edge takes a single pass over all tiles instead.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscore.llm.components import connected_components
from segscore.llm.frames import (
    broadcast_if_small,
    limit_arrow_batch_size,
    unique_column_name,
    with_lookup,
)
from segscore.llm.kernels.parity import (
    SketchBlocks,
    distinct_blocks,
    all_similar_pairs,
    set_digests,
    shingle_sets,
    sketch_blocks,
    spanning_links,
    unshared_blocks,
)
from segscore.llm.kernels.ragged import list_array
from segscore.session import materialize
from segscore.sources.output import materialize_to_parquet

CANDIDATE_GROUP_KEYS = ["band", "leader"]
TILE_KEYS = [*CANDIDATE_GROUP_KEYS, "first_part", "second_part"]
# Smaller sets are weighted as this many shingles, which bounds a tile's pair count as well as its size in bytes.
MIN_WEIGHT = 1024


@dataclass(frozen=True)
class SimilarityGraph:
    """Similarity graph of a corpus. Rows with equal shingle sets form a *class* and are never expanded into pairs.

    ``members`` maps each row's ``doc_id`` to the ``digest`` of its class. ``classes`` has one row per non-empty
    set's digest, with ``n_rows`` and the smallest doc_id as ``class_id``. ``edges`` has one row (``digest``,
    ``other_digest``, ``similarity``) per pair of similar classes.
    """

    members: DataFrame
    classes: DataFrame
    edges: DataFrame

    def pairs(self) -> DataFrame:
        """Return (class_id, other_id, similarity) rows, with the smaller id first."""
        id_cols = ["class_id", "other_id"]
        ordered_ids = F.least(*id_cols).alias("class_id"), F.greatest(*id_cols).alias(
            "other_id"
        )
        return self._between_classes().select(*ordered_ids, "similarity")

    def per_document(self) -> DataFrame:
        """Return each row's ``class_id`` and ``n_links``, the number of other rows it matches, including duplicates."""
        endpoints = F.expr(
            "stack(2, digest, n_other_rows, other_digest, n_rows) as (digest, n_rows)"
        )
        near_counts = (
            self._between_classes()
            .select(endpoints)
            .groupBy("digest")
            .agg(F.sum("n_rows").alias("n_near"))
        )
        class_counts = materialize(self.classes.join(near_counts, "digest", "left"))
        n_links = F.zeroifnull(F.col("n_rows") - 1) + F.zeroifnull("n_near")
        rows = self.members.join(class_counts, "digest", "left")
        return rows.select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            n_links.alias("n_links"),
        )

    def _between_classes(self) -> DataFrame:
        other_classes = self.classes.toDF("other_digest", "other_id", "n_other_rows")
        return self.edges.join(self.classes, "digest").join(
            other_classes, "other_digest"
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Match texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes. A
    tile holds two partitions of a candidate group with about ``part_shingles`` shingles each; the result does
    not depend on that size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    part_shingles: int = 2**20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Label each row of ``docs`` (doc_id, text) with ``n_shingles`` and its connected component's smallest doc_id.

        A text shorter than a shingle counts as one shingle. Null texts and texts without words match nothing,
        and there is no length limit. Rows with the same doc_id are treated as one document with the union of
        their edges. Rows with a null doc_id are not matched and get a null ``component_id``. Other columns
        are ignored, and empty input returns no rows.
        """
        limit_arrow_batch_size(docs.sparkSession)
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        members = materialize(self._digests(docs))
        first_ids = (
            members.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"))
        )
        first_ids = materialize(first_ids.dropna())
        duplicates = (
            members.join(first_ids, "digest")
            .filter("doc_id > first_id")
            .select("doc_id", "first_id")
            .distinct()
        )

        candidates = self._suspects(docs, members, first_ids)
        groups = materialize(self._neighbourhoods(candidates))
        roots = connected_components(
            self._spanning(self._first_tiles(groups), candidates).union(duplicates)
        )
        if (unresolved := self._undecided(groups, roots)) is not None:
            roots = connected_components(
                self._spanning(self._remaining_tiles(unresolved), candidates).union(
                    roots
                )
            )

        labelled = members.join(roots, F.col("doc_id") == F.col("node"), "left")
        return labelled.select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
        )

    def links(self, docs: DataFrame) -> SimilarityGraph:
        """Build the full similarity graph over the rows of ``docs`` (doc_id, text).

        The edge count is quadratic in the number of distinct, mutually similar texts. The work is distributed
        across tiles, but ``components`` avoids this cost when only the clusters are needed.

        A text that is null or has no words is a singleton class with no edges. Rows with the same doc_id count
        separately, and rows with a null doc_id are dropped. Other columns are ignored; empty input has no edges.
        """
        limit_arrow_batch_size(docs.sparkSession)
        docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
        members = materialize(self._digests(docs))
        class_aggs = F.min("doc_id").alias("class_id"), F.count("*").alias("n_rows")
        classes = materialize(
            members.filter("n_shingles > 0").groupBy("digest").agg(*class_aggs)
        )
        candidates = self._suspects(
            docs, members, classes.withColumnRenamed("class_id", "first_id")
        )
        tiles = self._all_tiles(materialize(self._neighbourhoods(candidates)))
        # Deduplicate edges, since the same pair of sets can appear in several candidate groups.
        return SimilarityGraph(
            members, classes, materialize(self._edges(tiles, candidates).distinct())
        )

    def keep_one_per_component(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one full row per component, choosing the smallest doc_id. Rows with a null doc_id are kept."""
        id_counts = (
            self.components(docs).dropna().groupBy("doc_id", "component_id").count()
        )
        duplicates = id_counts.filter("doc_id != component_id or count > 1")
        keep_flags = broadcast_if_small(
            duplicates.selectExpr("doc_id", "doc_id = component_id as keeps_one_row")
        )
        flag_col = unique_column_name(docs, "keeps_one_row")
        flagged = with_lookup(docs, flag_col, [F.col("doc_id")], keep_flags)
        passthrough = flagged.filter(F.col(flag_col).isNull()).drop(flag_col)
        if keep_flags.filter("keeps_one_row").isEmpty():
            return passthrough
        same_id_rows = (
            flagged.filter(flag_col)
            .drop(flag_col)
            .select("doc_id", "text", F.struct("*").alias("row"))
        )
        deduplicated = same_id_rows.groupBy("doc_id").agg(
            F.max_by("row", F.struct("text")).alias("row")
        )
        return passthrough.union(deduplicated.select("row.*"))

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _digests(self, docs: DataFrame) -> DataFrame:
        """Compute the size and digest of each row's shingle set. Equal sets have equal digests."""
        width = self.shingle_words

        def compute_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes, offsets = shingle_sets(batch["text"], width)
                digests = set_digests(hashes, offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": np.diff(offsets),
                        "digest": digests,
                    }
                )

        return docs.mapInArrow(
            compute_digests, "doc_id long, n_shingles long, digest binary"
        )

    def _sketcher(self) -> Callable[[pa.RecordBatch], SketchBlocks]:
        width = self.shingle_words
        threshold = self._exact_threshold
        return lambda batch: sketch_blocks(
            *shingle_sets(batch["text"], width), threshold
        )

    def _blocks(self, candidates: DataFrame) -> DataFrame:
        """Sketch the candidates and explode the sketches into one row per block."""
        sketch = self._sketcher()

        def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                set_indices, band, budget, signatures, offsets = sketch(batch)
                columns = [
                    batch["set_no"].take(set_indices),
                    band,
                    budget,
                    list_array(signatures, offsets),
                ]
                yield pa.record_batch(columns, ["set_no", "band", "budget", "blocks"])

        sketches = candidates.mapInArrow(
            sketch_texts, "set_no long, band long, budget long, blocks array<long>"
        )
        with_sizes = sketches.withColumn("n_blocks", F.size("blocks"))
        return with_sizes.select(
            "set_no",
            "band",
            "budget",
            "n_blocks",
            F.explode("blocks").alias("signature"),
        )

    def _unshared(self, docs: DataFrame) -> DataFrame:
        """Return a (doc_id, band, budget) row for each block that occurs in only one sketch.

        Nearly all signatures are distinct, so hash aggregation would only fill the heap. Duplicates are merged
        within each batch, then detected across batches by sorting.
        """
        sketch = self._sketcher()
        owner_schema = "doc_id long, band long, budget long"

        def list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                distinct_blocks(sketch(batch), batch["doc_id"]) for batch in batches
            )

        blocks = docs.mapInArrow(list_blocks, f"signature long, {owner_schema}")
        return (
            blocks.repartition("signature")
            .sortWithinPartitions("signature")
            .mapInArrow(unshared_blocks, owner_schema)
        )

    def _suspects(
        self, docs: DataFrame, members: DataFrame, first_ids: DataFrame
    ) -> DataFrame:
        """Return one candidate text per distinct shingle set that may have a match, keyed by ``set_no``."""
        unshared_counts = (
            self._unshared(docs).dropna().groupBy("doc_id", "band", "budget").count()
        )
        pruned_bands = (
            unshared_counts.filter("count > budget")
            .groupBy("doc_id")
            .agg(F.count("*").alias("n_bands"))
        )
        # Block counts are summed across rows that share a doc_id, so those ids cannot be pruned safely.
        id_stats = members.groupBy("doc_id").agg(
            F.count("*").alias("n_rows"), F.max(self._n_bands()).alias("n_bands")
        )
        pruned_ids = id_stats.filter("n_rows = 1").join(
            pruned_bands, ["doc_id", "n_bands"], "semi"
        )
        candidate_ids = first_ids.select(F.col("first_id").alias("doc_id")).join(
            pruned_ids, "doc_id", "anti"
        )
        texts = docs.join(
            broadcast_if_small(candidate_ids), "doc_id", "semi"
        ).distinct()
        return materialize_to_parquet(
            texts.withColumn("set_no", F.monotonically_increasing_id())
        )

    def _n_bands(self) -> Column:
        """Return the number of size bands a set is assigned to. The band of a size is its bit length."""
        numerator, denominator = self._exact_threshold.as_integer_ratio()
        min_match_size = F.expr(
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )
        return (
            F.length(F.bin("n_shingles")) - F.length(F.bin(min_match_size)) + 1
        ).cast("long")

    def _neighbourhoods(self, candidates: DataFrame) -> DataFrame:
        """Return candidate groups as (band, leader, set_no, label). Any two similar sets share a band and leader."""
        blocks = self._blocks(candidates)
        block_stats = blocks.groupBy("signature").agg(
            F.count("*").alias("n_holders"), F.min("set_no").alias("leader")
        )
        shared_blocks = blocks.join(
            materialize(block_stats.filter("n_holders > 1")), "signature"
        )

        window = Window.partitionBy("set_no", "band")
        n_unshared = F.col("n_blocks") - F.count("*").over(window)
        rarity_rank = n_unshared + F.row_number().over(
            window.orderBy("n_holders", "signature")
        )
        prefix = shared_blocks.withColumn("rarity", rarity_rank).filter(
            "rarity <= budget + 1"
        )
        prefix = materialize(
            prefix.select(
                "set_no",
                "band",
                "signature",
                F.min("leader").over(window).alias("near"),
            )
        )

        # Any single leader per bucket gives exact results. The minimum across its members merges the most buckets.
        buckets = prefix.groupBy("signature").agg(
            F.count("*").alias("n_members"), F.min("near").alias("leader")
        )
        merged = prefix.join(materialize(buckets.filter("n_members > 1")), "signature")
        labels = candidates.select("set_no", F.col("doc_id").alias("label"))
        return (
            merged.select(*CANDIDATE_GROUP_KEYS, "set_no")
            .distinct()
            .join(labels, "set_no")
        )

    def _n_parts(self, n_sets: Column) -> Column:
        weight = F.greatest(F.pow(2, "band"), F.lit(MIN_WEIGHT))
        return F.least(n_sets, F.ceil(n_sets * weight / self.part_shingles))

    def _sizes(self, groups: DataFrame) -> DataFrame:
        return groups.groupBy(*CANDIDATE_GROUP_KEYS).agg(
            self._n_parts(F.count("*")).alias("n_parts")
        )

    def _first_tiles(self, groups: DataFrame) -> DataFrame:
        """Pair each partition of a group with its parent in a binary tree. One or two partitions form a single tile."""
        parts = groups.join(materialize(self._sizes(groups)), CANDIDATE_GROUP_KEYS)
        part = F.pmod(F.xxhash64("set_no"), "n_parts")
        n_parts = F.greatest("n_parts", F.lit(2))
        children = F.filter(
            F.array(part, 2 * part, 2 * part + 1),
            lambda child: (child > 0) & (child < n_parts),
        )
        tiles = parts.withColumn("second_part", F.explode(children))
        return tiles.withColumn("first_part", F.shiftright("second_part", 1))

    def _undecided(self, groups: DataFrame, roots: DataFrame) -> DataFrame | None:
        """Return members of multi-tile groups labelled with their current components, or None if there are none."""
        large_groups = materialize(self._sizes(groups).filter("n_parts > 2"))
        if large_groups.isEmpty():
            return None
        members = groups.join(large_groups, CANDIDATE_GROUP_KEYS, "semi").join(
            roots, F.col("label") == F.col("node"), "left"
        )
        return materialize(
            members.select(
                *CANDIDATE_GROUP_KEYS,
                "set_no",
                F.coalesce("root", "label").alias("label"),
            )
        )

    def _remaining_tiles(self, unresolved: DataFrame) -> DataFrame:
        """Pair each partition outside a group's largest component with every later partition."""
        component_sizes = unresolved.groupBy(*CANDIDATE_GROUP_KEYS, "label").count()
        layout = component_sizes.groupBy(*CANDIDATE_GROUP_KEYS).agg(
            F.max_by("label", F.struct("count", "label")).alias("largest"),
            self._n_parts(F.max("count")).alias("n_inside"),
            self._n_parts(F.sum("count") - F.max("count")).alias("n_outside"),
        )
        n_inside, n_outside, part, other = map(
            F.col, ("n_inside", "n_outside", "part", "other")
        )
        in_largest = F.col("label") == F.col("largest")
        set_hash = F.xxhash64("set_no")
        parts = unresolved.join(
            materialize(layout.filter(n_outside > 0)), CANDIDATE_GROUP_KEYS
        ).withColumn(
            "part",
            F.when(in_largest, n_outside + F.pmod(set_hash, n_inside)).otherwise(
                F.pmod(set_hash, n_outside)
            ),
        )
        n_others = F.when(in_largest, n_outside).otherwise(n_outside + n_inside)
        tiles = parts.withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_others - 1))
        ).filter(other != part)
        return tiles.withColumns(
            {"first_part": F.least(part, other), "second_part": F.greatest(part, other)}
        )

    def _all_tiles(self, groups: DataFrame) -> DataFrame:
        """Pair each partition of a group with itself and with every other partition."""
        with_sizes = groups.join(materialize(self._sizes(groups)), CANDIDATE_GROUP_KEYS)
        parts = with_sizes.withColumn("part", F.pmod(F.xxhash64("set_no"), "n_parts"))
        tiles = parts.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        )
        return tiles.withColumns(
            {
                "first_part": F.least("part", "other"),
                "second_part": F.greatest("part", "other"),
            }
        )

    def _spanning(self, tiles: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return (node, root) edges between labels that span the connected components of each tile."""
        width = self.shingle_words
        threshold = self._exact_threshold
        tile_key = itemgetter(*TILE_KEYS)

        def find_edges(rows: list[dict]) -> Iterator[tuple[int, int]]:
            hashes, offsets = shingle_sets(
                pa.array([row["text"] for row in rows], pa.large_string()), width
            )
            return spanning_links(
                np.split(hashes, offsets[1:-1]),
                [row["label"] for row in rows],
                threshold,
            )

        def process_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            edges = (
                edge
                for _, tile in groupby(rows, tile_key)
                for edge in find_edges(list(tile))
            )
            for chunk in batched(edges, 65_536):
                yield pa.record_batch(
                    list(np.array(chunk, np.int64).T), ["node", "root"]
                )

        return _join_tile_texts(tiles, candidates, "label").mapInArrow(
            process_tiles, "node long, root long"
        )

    def _edges(self, tiles: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the edges between each tile's two partitions, or within the partition if it has only one."""
        width = self.shingle_words
        threshold = self._exact_threshold
        tile_key = itemgetter(*TILE_KEYS)

        def find_edges(rows: list[dict]) -> Iterator[tuple[bytes, bytes, float]]:
            hashes, offsets = shingle_sets(
                pa.array([row["text"] for row in rows], pa.large_string()), width
            )
            digests = set_digests(hashes, offsets)
            has_one_part = rows[0]["first_part"] == rows[0]["second_part"]
            parts = range(len(rows)) if has_one_part else [row["part"] for row in rows]
            for left, right, similarity in all_similar_pairs(
                np.split(hashes, offsets[1:-1]), parts, threshold
            ):
                if similarity < 1:
                    yield *sorted([digests[left], digests[right]]), similarity

        def process_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            edges = (
                edge
                for _, tile in groupby(rows, tile_key)
                for edge in find_edges(list(tile))
            )
            for chunk in batched(edges, 65_536):
                yield pa.record_batch(
                    [*map(pa.array, zip(*chunk))],
                    ["digest", "other_digest", "similarity"],
                )

        schema = "digest binary, other_digest binary, similarity double"
        return _join_tile_texts(tiles, candidates, "part").mapInArrow(
            process_tiles, schema
        )


def _join_tile_texts(
    tiles: DataFrame, candidates: DataFrame, extra_col: str
) -> DataFrame:
    """Join tiles to their texts, keeping ``extra_col``. Repartition and sort so each tile's rows are contiguous."""
    return (
        tiles.join(candidates, "set_no")
        .select(*TILE_KEYS, extra_col, "text")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
    )
