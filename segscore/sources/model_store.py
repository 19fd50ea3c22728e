"""Model persistence as a set of small, portable Parquet tables.

``model_nodes``       the tree; the root's probability is the threshold between High and Low
``model_bins``        each segment's cut points; unlisted features are categorical in that segment
``model_weights``     each segment's intercept and coefficients, by variable name
``model_thresholds``  each segment's decision thresholds; optional, defaults to 0.5
``model_inputs``      the features and their fill values; optional if the caller supplies them
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from segscore.operators import codebook
from segscore.operators.cleaning import FillValues, split_fill_value
from segscore.operators.codebook import Codebook
from segscore.operators.logistic import INTERCEPT, Regressions
from segscore.operators.thresholds import THRESHOLD_TYPES, resolve_policy
from segscore.operators.tree import SEGMENTS, Node, Tree
from segscore.operators.tree_tables import NODE_SCHEMA, build_node_table
from segscore.operators.two_stage import TwoStageModel
from segscore.session import run_concurrently
from segscore.sources.output import Output, Version
from segscore.sources.tables import (
    TooLargeError,
    collect_bounded,
    find_table,
    local_table,
    iter_search_paths,
    get_read_options,
    find_table_in_dir,
    require_table_path,
)

log = logging.getLogger(__name__)

REQUIRED_TABLES = ("model_nodes", "model_bins", "model_weights")
# Only the weights table grows with the data, so any other model table above this limit is invalid.
MAX_ROWS = 1_000_000
SCHEMAS = {
    "model_nodes": NODE_SCHEMA,
    "model_bins": "segment string, feature string, cut_points array<double>",
    "model_weights": "segment string, variable_name string, coefficient double",
    "model_thresholds": "segment string, threshold_type string, threshold double",
    "model_inputs": "feature_no int, feature string, fill_number double, fill_text string",
}


def find_model(spark: SparkSession, folder: str) -> str | None:
    """Return the first path from ``iter_search_paths`` that contains a complete model, or None."""
    return next(
        (
            search_path
            for search_path in iter_search_paths(spark, folder)
            if _contains_model(spark, search_path)
        ),
        None,
    )


def _contains_model(spark: SparkSession, path: str) -> bool:
    return all(find_table_in_dir(spark, path, name) for name in REQUIRED_TABLES)


def read_model_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the model that ``load_model`` would load, falling back to the latest table of that name."""
    model_path = find_model(spark, folder)
    return _read(
        spark,
        model_path
        and find_table_in_dir(spark, model_path, name)
        or require_table_path(spark, folder, name),
        name,
    )


def _read(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.load(path, schema=SCHEMAS[name], **get_read_options(path))


def _rows(df: DataFrame) -> list[Row]:
    return collect_bounded(df.coalesce(1), MAX_ROWS, "rows in a table of the model")


def _deserialize_tree(nodes_df: DataFrame) -> Tree:
    return Tree(
        Node(
            row.node_path,
            row.probability,
            row.feature,
            row.cut_point,
            row.category,
            row.null_side,
        )
        for row in _rows(nodes_df)
    )


def _collect_by_composite_key(df: DataFrame) -> dict[tuple[str, str], object]:
    return {
        (first_key, second_key): value for first_key, second_key, value in _rows(df)
    }


def load_tree(spark: SparkSession, folder: str) -> Tree:
    """Load only the saved decision tree."""
    return _deserialize_tree(read_model_table(spark, folder, "model_nodes"))


def load_cuts(spark: SparkSession, folder: str) -> dict[tuple[str, str], list[float]]:
    """Load only the saved cut points, keyed by segment and feature."""
    return _collect_by_composite_key(read_model_table(spark, folder, "model_bins"))


def load_pooled_cuts(spark: SparkSession, folder: str) -> dict[str, list[float]]:
    """Load each binned feature's distinct cut points across all segments, for binning the full table."""
    pooled_cuts = defaultdict(set)
    for (_, feature), cut_points in load_cuts(spark, folder).items():
        pooled_cuts[feature].update(cut_points)
    return {feature: sorted(cut_points) for feature, cut_points in pooled_cuts.items()}


def load_thresholds(spark: SparkSession, folder: str) -> dict[tuple[str, str], float]:
    """Load the latest thresholds, keyed by segment and threshold type. Warn and return an empty dict if none exist."""
    return _read_thresholds(
        spark, find_table(spark, folder, "model_thresholds"), folder
    )


def _read_thresholds(
    spark: SparkSession, path: str | None, folder: str
) -> dict[tuple[str, str], float]:
    thresholds = (
        _collect_by_composite_key(_read(spark, path, "model_thresholds"))
        if path
        else {}
    )
    if not thresholds:
        log.warning("There are no thresholds in %s, so 0.5 applies.", folder)
    return thresholds


def deserialize_regressions(
    bins_df: DataFrame, weights_df: DataFrame, features: Sequence[str]
) -> Regressions:
    """Rebuild the regressions from ``model_bins`` and ``model_weights`` for every segment with an intercept."""
    try:
        cuts, weight_rows = run_concurrently(
            bins_df.sparkSession,
            lambda: _collect_by_composite_key(bins_df),
            lambda: collect_bounded(
                weights_df.coalesce(1),
                codebook.MAX_LEVELS,
                "weights",
                codebook.MAX_LISTED_BYTES,
            ),
        )
    except TooLargeError:
        return _deserialize_wide_regressions(
            _collect_by_composite_key(bins_df), weights_df, features
        )
    rows_by_segment = {
        row.segment: [] for row in sorted(weight_rows) if row.variable_name == INTERCEPT
    }
    for row in sorted(
        weight_rows, key=lambda row: (row.variable_name == INTERCEPT, row.variable_name)
    ):
        rows_by_segment.get(row.segment, []).append(row)
    variables = {
        segment: [row.variable_name for row in rows[:-1]]
        for segment, rows in rows_by_segment.items()
    }
    coefficients = {
        segment: [row.coefficient for row in rows]
        for segment, rows in rows_by_segment.items()
    }
    return Regressions(Codebook(features, "segment", variables, cuts), coefficients)


def _deserialize_wide_regressions(
    cuts: Mapping, weights_df: DataFrame, features: Sequence[str]
) -> Regressions:
    """Rebuild high-cardinality regressions, collecting only the coefficients. Variable names stay in a DataFrame."""
    intercepts = {
        row.segment: row.coefficient
        for row in _rows(weights_df.filter(F.col("variable_name") == INTERCEPT))
    }
    variables_df = weights_df.filter(F.col("variable_name") != INTERCEPT)
    wide_codebook = Codebook.from_names(
        variables_df, features, "segment", sorted(intercepts), cuts
    )
    indexed_df = wide_codebook.variable_table(weights_df.sparkSession).join(
        variables_df, ["segment", "variable_name"]
    )
    coefficients = wide_codebook.by_position(indexed_df, "coefficient")
    return Regressions(
        wide_codebook,
        {
            segment: [*weights, intercepts[segment]]
            for segment, weights in coefficients.items()
        },
    )


def load_model(
    spark: SparkSession,
    folder: str,
    features: Sequence[str] | None = None,
    fills: FillValues | None = None,
    threshold_folder: str | None = None,
) -> TwoStageModel:
    """Load the latest complete model published in ``folder``, or else one stored directly in it. Raises if none exists.

    Thresholds come from ``threshold_folder`` if given, otherwise from the latest table in ``folder`` that is
    not older than the model. If ``features`` is omitted, the saved features and fill values are used.
    """
    # Resolve all paths in a single pass to avoid mixing in tables from a concurrently published model.
    threshold_path = threshold_folder and find_table(
        spark, threshold_folder, "model_thresholds"
    )
    for search_path in iter_search_paths(spark, folder):
        table_paths = {
            name: find_table_in_dir(spark, search_path, name) for name in SCHEMAS
        }
        threshold_path = (
            threshold_path
            if threshold_folder
            else threshold_path or table_paths["model_thresholds"]
        )
        if all(map(table_paths.get, REQUIRED_TABLES)):
            break

    def read_required_table(name: str) -> DataFrame:
        if table_paths[name] is None:
            raise FileNotFoundError(
                f"There is no whole model in {folder}: it lacks {name}."
            )
        return _read(spark, table_paths[name], name)

    nodes_df, bins_df, weights_df = map(read_required_table, REQUIRED_TABLES)
    if features is None:
        inputs = sorted(_rows(read_required_table("model_inputs")))
        features = [row.feature for row in inputs]
        fills = {
            row.feature: fill
            for row in inputs
            for fill in (row.fill_number, row.fill_text)
            if fill is not None
        }
    tree, regressions, thresholds = run_concurrently(
        spark,
        lambda: _deserialize_tree(nodes_df),
        lambda: deserialize_regressions(bins_df, weights_df, features),
        lambda: _read_thresholds(spark, threshold_path, threshold_folder or folder),
    )
    return TwoStageModel(tree, regressions, thresholds, fills or {})


def build_threshold_table(
    spark: SparkSession, tuned_thresholds: Mapping[tuple[str, str], float]
) -> DataFrame:
    """Build the table of per-segment thresholds. Untuned thresholds default to 0.5."""
    thresholds = dict(tuned_thresholds)
    for name in THRESHOLD_TYPES:
        thresholds |= {
            (segment, name): value
            for segment, value in resolve_policy(
                name, SEGMENTS, tuned_thresholds
            ).items()
        }
    records = [(*key, value) for key, value in sorted(thresholds.items())]
    return local_table(spark, records, SCHEMAS["model_thresholds"])


def compute_model_checksum(spark: SparkSession, model: TwoStageModel) -> str:
    """Return a checksum of the model's table contents, independent of storage location."""
    hash_dfs = [
        df.select(F.xxhash64(F.to_json(F.struct("*"))))
        for df in build_model_tables(spark, model).values()
    ]
    return str(
        reduce(DataFrame.union, hash_dfs).toDF("hash").agg(F.bit_xor("hash")).first()[0]
    )


def build_model_tables(
    spark: SparkSession, model: TwoStageModel
) -> dict[str, DataFrame]:
    """Serialize the model to DataFrames keyed by table name."""
    return {
        "model_nodes": build_node_table(spark, model.tree),
        **build_regression_tables(spark, model.regressions),
        "model_thresholds": build_threshold_table(spark, model.thresholds),
        "model_inputs": build_input_table(
            spark, model.regressions.codebook.features, model.fills
        ),
    }


def build_input_table(
    spark: SparkSession, features: Sequence[str], fills: FillValues
) -> DataFrame:
    """Build the table of model features and their fill values."""
    records = [
        (feature_no, name, *split_fill_value(fills.get(name)))
        for feature_no, name in enumerate(features)
    ]
    return local_table(spark, records, SCHEMAS["model_inputs"])


def build_regression_tables(
    spark: SparkSession, regressions: Regressions
) -> dict[str, DataFrame]:
    """Serialize the per-segment regressions to the ``model_bins`` and ``model_weights`` tables."""
    return {
        "model_bins": regressions.codebook.cut_table(spark),
        "model_weights": regressions.weight_table(spark).drop("n_rows"),
    }


def save_model(
    spark: SparkSession, model: TwoStageModel, folder: str | None = None
) -> Version:
    """Atomically publish the model as a new version in ``folder``. Readers see the previous one until it commits."""
    return Output(spark, folder).publish(**build_model_tables(spark, model))
