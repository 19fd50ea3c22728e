"""One-hot encoding with previously fitted cut points and variable lists.

Encoded rows are sparse: ``hot_positions`` lists the positions of the active variables (those equal to 1).
This keeps rows small regardless of the number of variables, and distinguishes names that differ only in
case, which Spark's case-insensitive column names would not.

Variable names are inlined as literals in the query plan, up to a size limit. The categories of
high-cardinality features stay in a lookup table and are resolved with a join.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from segscore.functions import sql_text
from segscore.functions.constants import prevent_inlining, element_or_null
from segscore.functions.features import BIN_PREFIX, category_text, source_feature, named
from segscore.operators.keys import is_small, join_null_safe, join_salted, compute_salt
from segscore.operators.ordered import with_row_number
from segscore.session import materialize
from segscore.sources.tables import (
    TooLargeError,
    collect_bounded,
    local_table,
    require_columns,
)

Group = str | int
Cuts = Mapping[tuple[Group, str], Sequence[float]]

# Maximum count and total byte size of the names inlined as literals in a query plan.
MAX_LEVELS = 20_000
MAX_LISTED_BYTES = 2**20
# Groups and their cut points are always inlined. For many groups, use ``matrix.build_level_matrix``.
MAX_CUTS = 100_000
_NO_VARIABLE = -1


class Overflow(NamedTuple):
    """The ``features`` with too many categories to inline, and a table of their ``variables`` by group and position."""

    features: Sequence[str]
    variables: DataFrame
    is_small: bool


@dataclass(frozen=True)
class Codebook:
    """The variables, in position order, and cut points for each value of the group column ``by``.

    A variable whose name is stored in ``overflow`` is None in ``variables``. A feature without ``cuts`` in a
    group is categorical in that group. Baseline levels, unseen values and nulls are encoded as all zeros.
    """

    features: Sequence[str]
    by: str
    variables: Mapping[Group, Sequence[str | None]]
    cuts: Cuts
    overflow: Overflow | None = None

    @classmethod
    def listing(cls, levels: DataFrame, features: Sequence[str], by: str) -> "Codebook":
        """Like ``from_levels``, but without overflow. Raises ``TooLargeError`` if the literal limits are exceeded."""
        levels_df = levels.filter(F.col(by).isNotNull()).select(
            by, "feature", "upper_cut", "variable_name"
        )
        names, cuts = defaultdict(set), defaultdict(list)
        for group, feature, upper_cut, name in collect_bounded(
            levels_df, MAX_LEVELS, "levels", MAX_LISTED_BYTES
        ):
            names[group].add(name)
            if upper_cut is not None:
                cuts[group, feature].append(upper_cut)
        variables = {group: sorted(names[group] - {None}) for group in sorted(names)}
        return cls(
            features,
            by,
            variables,
            {key: sorted(points) for key, points in cuts.items()},
        )

    @classmethod
    def from_levels(
        cls, levels: DataFrame, features: Sequence[str], by: str
    ) -> "Codebook":
        """Build a codebook from ``fit_levels`` output of any cardinality, with variables in code point order."""
        try:
            return cls.listing(levels, features, by)
        except TooLargeError:
            cuts_df = (
                levels.dropna(subset=by)
                .groupBy(by, "feature")
                .agg(F.collect_list("upper_cut").alias("points"))
            )
            cut_rows = collect_bounded(cuts_df, MAX_CUTS, "features of groups")
            cuts = {
                (group, feature): sorted(points)
                for group, feature, points in cut_rows
                if points
            }
            return cls.from_names(
                levels, features, by, sorted({group for group, _, _ in cut_rows}), cuts
            )

    @classmethod
    def from_names(
        cls,
        names_df: DataFrame,
        features: Sequence[str],
        by: str,
        groups: Sequence[Group],
        cuts: Cuts,
    ) -> "Codebook":
        """Build a codebook for ``groups`` from a DataFrame of any size with group and ``variable_name`` columns."""
        distinct_df = (
            names_df.filter(F.col(by).isin(groups))
            .select(by, "variable_name")
            .dropna()
            .distinct()
        )
        name = F.col("variable_name")
        position = (F.col("place") - 1).cast("int").alias("position")
        indexed_df = with_row_number(
            distinct_df, "place", [by], ["variable_name"]
        ).select(by, position, name)
        sizes = (
            indexed_df.groupBy(source_feature(name, features))
            .agg(F.count("*"), F.sum(F.octet_length(name)))
            .collect()
        )
        overflow_features = sorted(
            feature
            for feature, n_names, n_bytes in sizes
            if feature
            and max(n_names / MAX_LEVELS, n_bytes / MAX_LISTED_BYTES)
            > 1 / len(features)
        )
        bin_names = {
            f"{feature}_{BIN_PREFIX}{i}"
            for (_, feature), points in cuts.items()
            for i in range(len(points) + 1)
        }
        is_overflow = (
            source_feature(name, features).isin(overflow_features)
            & ~name.isin(bin_names)
        ).eqNullSafe(True)

        variable_counts = dict(indexed_df.groupBy(by).count().collect())
        variables = {group: [None] * variable_counts.get(group, 0) for group in groups}
        for group, i, variable_name in indexed_df.filter(~is_overflow).collect():
            variables[group][i] = variable_name
        overflow_df = materialize(indexed_df.filter(is_overflow))
        return cls(
            features,
            by,
            variables,
            cuts,
            (
                Overflow(overflow_features, overflow_df, is_small(overflow_df))
                if overflow_features
                else None
            ),
        )

    @property
    def group_field(self) -> str:
        """The group column's name and type, for use in a DDL schema string."""
        has_int_groups = any(isinstance(group, int) for group in self.variables)
        return f"`{self.by}` {'bigint' if has_int_groups else 'string'}"

    def group_no(self) -> Column:
        """Return the index of each row's group in ``variables``, or null for an unknown group."""
        return F.expr(self._group_no_text())

    def _group_no_text(self) -> str:
        group_indices = {
            str(group): group_idx for group_idx, group in enumerate(self.variables)
        }
        return sql_text.lookup(
            [group_indices], "int", "0", f"string({sql_text.quoted(self.by)})"
        )

    def per_group(self, values: Mapping[Group, object], data_type: str) -> Column:
        """Look up the entry in ``values`` for each row's group."""
        return element_or_null(
            [values[group] for group in self.variables], data_type, self.group_no()
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``hot_positions``, sorted in ascending order. Each row is encoded independently."""
        positions = {
            group: range(len(names)) for group, names in self.variables.items()
        }
        prepared_df, terms = self.terms(rows, positions, "int", _NO_VARIABLE)
        positions_sql = (
            f"sort_array(array_remove(array({', '.join(terms)}), {_NO_VARIABLE}))"
        )
        encoded_df = prepared_df.withColumn("_hot", F.expr(positions_sql))
        return encoded_df.withColumn(
            "hot_positions", prevent_inlining(F.col("_hot"))
        ).drop("_hot", *self.working_columns)

    def sum_weights(
        self, rows: DataFrame, weights: Mapping[Group, Sequence[float]], name: str
    ) -> DataFrame:
        """Add the sum of the group's intercept (its last weight) and the active weights, without encoding the rows."""
        intercept = sql_text.pick(
            [weights[group][-1] for group in self.variables], "double", "_group_no"
        )
        prepared_df, terms = self.terms(rows, weights, "double", 0)
        return prepared_df.withColumn(
            name, F.expr(" + ".join([intercept, *terms]))
        ).drop(*self.working_columns)

    @property
    def working_columns(self) -> list[str]:
        """The temporary columns that ``terms`` may add."""
        return ["_group_no", *[f"_entry_{i}" for i in range(len(self.features))]]

    def terms(
        self,
        rows: DataFrame,
        entries: Mapping[Group, Sequence],
        kind: str,
        default: object,
    ) -> tuple[DataFrame, list[str]]:
        """Build one SQL expression per feature, in variable order, that selects the entry for its active variable.

        Evaluate the expressions against the returned DataFrame, which has the ``working_columns`` added.
        """
        require_columns(rows, self.features)
        rows = rows.withColumn("_group_no", self.group_no())
        terms = []
        for i, name in enumerate(sorted(self.features, key=lambda name: f"{name}_")):
            lookup_exprs = list(self._choices(rows.schema[name], entries, kind))
            if self.overflow and name in self.overflow.features:
                rows = self._look_up(rows, name, entries, kind).withColumnRenamed(
                    "_entry", f"_entry_{i}"
                )
                lookup_exprs.append(f"_entry_{i}")
            terms.append(
                sql_text.compiled_apart(
                    f"coalesce({', '.join([*lookup_exprs, f'{kind}({default})'])})"
                )
            )
        return rows, terms

    def _look_up(
        self,
        rows: DataFrame,
        feature: str,
        entries: Mapping[Group, Sequence],
        kind: str,
    ) -> DataFrame:
        """Join in ``_entry`` for an overflow feature, falling back to the variable name where ``entries`` has None."""
        entries_df = self.position_table(rows.sparkSession, f"_entry {kind}", entries)
        entry = F.coalesce("_entry", F.col("variable_name").try_cast(kind)).alias(
            "_entry"
        )
        lookup_df = self.overflow.variables.join(entries_df, [self.by, "position"])
        lookup_df = lookup_df.select(
            self.group_no().alias("_group_no"),
            F.col("variable_name").alias("_name"),
            entry,
        )
        rows = rows.withColumn(
            "_name", F.concat(F.lit(f"{feature}_"), category_text(rows.schema[feature]))
        )
        join_keys = ["_group_no", "_name"]
        if self.overflow.is_small or rows.isStreaming:
            lookup_df = F.broadcast(lookup_df) if self.overflow.is_small else lookup_df
            return join_null_safe(rows, lookup_df, join_keys, "left").drop("_name")
        return join_salted(
            rows, lookup_df, join_keys, compute_salt(*map(named, self.features)), "left"
        ).drop("_name")

    def _choices(
        self, field: StructField, entries: Mapping[Group, Sequence], kind: str
    ) -> Iterator[str]:
        """Yield SQL that looks up a feature's entry, for groups where it is binned and where it is categorical."""
        prefix = f"{field.name}_"
        cuts, bins, categories = [], [], []
        for group, names in self.variables.items():
            named_entries = (
                (name, entry)
                for name, entry in zip(names, entries[group])
                if name is not None
            )
            levels = {
                name.removeprefix(prefix): entry
                for name, entry in named_entries
                if name.startswith(prefix)
            }
            points = self.cuts.get((group, field.name))
            n_bins = 0 if points is None else len(points) + 1
            cuts.append(points or [])
            bins.append(
                [levels.get(f"{BIN_PREFIX}{bin_idx}") for bin_idx in range(n_bins)]
            )
            categories.append({} if n_bins else levels)
        if any(bins):
            # Pad groups that have fewer cut points with infinity, which no value exceeds.
            padded_cuts = list(zip_longest(*cuts, fillvalue=math.inf)) or [
                [math.inf] * len(cuts)
            ]
            value_sql = sql_text.feature_as_double(field)
            bin_sql = " + ".join(
                f"int({value_sql} > {sql_text.pick(cut, 'double', '_group_no')})"
                for cut in padded_cuts
            )
            yield f"get({sql_text.pick(bins, f'array<{kind}>', '_group_no')}, {bin_sql})"
        if any(categories):
            yield sql_text.lookup(
                categories, kind, "_group_no", sql_text.category_text(field)
            )

    def hot_entries(self, entries: Mapping[Group, Sequence], kind: str) -> Column:
        """Return the group's ``entries`` at each encoded row's ``hot_positions``."""
        if self.overflow:
            return self._gathered(entries, kind)
        entries_sql = sql_text.pick(
            [entries[group] for group in self.variables],
            f"array<{kind}>",
            self._group_no_text(),
        )
        # Use one expression per feature instead of ``transform``, whose lambda Spark evaluates without codegen.
        elements_sql = ", ".join(
            f"get({entries_sql}, get(hot_positions, {i}))"
            for i in range(len(self.features))
        )
        return F.expr(f"slice(array({elements_sql}), 1, size(hot_positions))")

    def with_entries(
        self,
        encoded_df: DataFrame,
        entries: Mapping[Group, Sequence],
        kind: str,
        name: str,
    ) -> DataFrame:
        """Add ``hot_entries`` as the column ``name``, which later expressions can reuse without recomputing it."""
        # A projection looks up the group's entries once. Inside a generator, that code would be duplicated per term.
        projected_df = encoded_df.withColumn("_hot", self.hot_entries(entries, kind))
        return projected_df.withColumn(name, prevent_inlining(F.col("_hot"))).drop(
            "_hot"
        )

    def _gathered(self, entries: Mapping[Group, Sequence], kind: str) -> Column:
        """Compute ``hot_entries`` for numeric entries too numerous to inline, shipping them in a UDF closure."""
        arrays = [
            np.array(entries[group], {"int": np.int32, "double": float}[kind])
            for group in self.variables
        ]
        flat_entries = np.concatenate(arrays)
        offsets = np.cumsum([0, *map(len, arrays)])

        @F.arrow_udf(f"array<{kind}>")
        def gather(group_indices: pa.Array, positions: pa.Array) -> pa.Array:
            lengths = positions.value_lengths().to_numpy()
            indices = positions.flatten().to_numpy() + np.repeat(
                offsets[group_indices.fill_null(0).to_numpy()], lengths
            )
            return pa.ListArray.from_arrays(
                np.append(0, lengths.cumsum()), flat_entries[indices]
            )

        return gather(self.group_no(), "hot_positions")

    def variable_names(self) -> Column:
        """Return the active variables' names in position order, for rows encoded by a ``listing`` codebook."""
        return self.hot_entries(self.variables, "string")

    def flags(self) -> Column:
        """Convert ``hot_positions`` to a dense array with a 0 or 1 for every variable in the row's group."""
        widths = {group: len(names) for group, names in self.variables.items()}
        max_width = max(widths.values(), default=0)
        zeros_then_one = f"array_append(array_repeat(0, {max_width}), 1)"
        runs = []
        for i in range(len(self.features)):
            length = f"coalesce(get(hot_positions, {i}) - coalesce(get(hot_positions, {i - 1}), -1), 0)"
            runs.append(
                F.expr(
                    sql_text.compiled_apart(
                        f"slice({zeros_then_one}, {max_width + 2} - {length}, {length})"
                    )
                )
            )
        n_trailing_zeros = self.per_group(widths, "int") - F.zeroifnull(
            F.array_max("hot_positions") + 1
        )
        return F.concat(*runs, F.slice(F.expr(zeros_then_one), 1, n_trailing_zeros))

    def stack(self, encoded_df: DataFrame, name: str) -> tuple[DataFrame, "Codebook"]:
        """Merge the encoded rows of all groups into a single group ``name``, deduplicating variables by name.

        Also returns the merged codebook. It has no cut points, since those are specific to each source group.
        """
        merged, position_map = (
            self._merged_tables(name) if self.overflow else self._merged_lists(name)
        )
        return (
            self.with_entries(
                encoded_df, position_map, "int", "hot_positions"
            ).withColumn(self.by, F.lit(name)),
            merged,
        )

    def _merged_lists(self, name: str) -> tuple["Codebook", dict[Group, Sequence[int]]]:
        merged = sorted(
            {variable for names in self.variables.values() for variable in names}
        )
        positions = {variable: position for position, variable in enumerate(merged)}
        position_map = {
            group: [positions[variable] for variable in names]
            for group, names in self.variables.items()
        }
        return replace(self, variables={name: merged}, cuts={}), position_map

    def _merged_tables(
        self, name: str
    ) -> tuple["Codebook", dict[Group, Sequence[int]]]:
        spark = self.overflow.variables.sparkSession
        source_df = self.variable_table(spark)
        merged = Codebook.from_names(
            source_df.withColumn(self.by, F.lit(name)),
            self.features,
            self.by,
            [name],
            {},
        )
        target_df = merged.variable_table(spark).select(
            "variable_name", F.col("position").alias("target")
        )
        return merged, self.by_position(
            source_df.join(target_df, "variable_name"), "target"
        )

    def by_position(self, table: DataFrame, column: str) -> dict[Group, list]:
        """Collect a numeric column into a position-ordered list per group. Expects one row per group and position."""
        arrow_table = table.select(
            self.group_no().alias("group_no"), "position", column
        ).toArrow()
        values = arrow_table.sort_by(
            [("group_no", "ascending"), ("position", "ascending")]
        )[column].to_numpy()
        group_arrays = np.split(
            values,
            np.cumsum([len(names) for names in self.variables.values()], dtype=int),
        )
        return {
            group: array.tolist() for group, array in zip(self.variables, group_arrays)
        }

    def position_table(
        self, spark: SparkSession, fields: str, *columns: Mapping[Group, Sequence]
    ) -> DataFrame:
        """Build one row per group and ``position`` from ``columns``, whose DDL schema is given by ``fields``."""
        records = [
            (group, position, *entries)
            for group in columns[0]
            for position, entries in enumerate(
                zip(*[column[group] for column in columns], strict=True)
            )
        ]
        return local_table(
            spark, records, f"{self.group_field}, position int, {fields}"
        )

    def with_all_names(self, table: DataFrame) -> DataFrame:
        """Fill null ``variable_name`` values in a ``position_table`` from the overflow table."""
        if not self.overflow:
            return table
        joined_df = table.join(
            self.overflow.variables.toDF(self.by, "position", "_name"),
            [self.by, "position"],
            "left",
        )
        return joined_df.withColumn(
            "variable_name", F.coalesce("variable_name", "_name")
        ).drop("_name")

    def variable_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``variable_name`` for each group and ``position``."""
        return self.with_all_names(
            self.position_table(spark, "variable_name string", self.variables)
        )

    def cut_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``cut_points`` for each group and binned ``feature``."""
        records = [
            (group, feature, points)
            for (group, feature), points in sorted(self.cuts.items())
        ]
        return local_table(
            spark,
            records,
            f"{self.group_field}, feature string, cut_points array<double>",
        )
