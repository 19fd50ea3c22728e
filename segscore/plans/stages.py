"""Run training as separate jobs, each reading only the output directory of its upstream job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.operators.matrix import with_active_entries
from segscore.plans import job
from segscore.plans.encoding import transform_groups
from segscore.plans.information import information_value_report
from segscore.plans.preparation import clean_training_table
from segscore.plans.regression import group_logistic_fit
from segscore.plans.segmentation import tree_segmentation
from segscore.session import run_concurrently
from segscore.sources.model_store import deserialize_regressions
from segscore.sources.output import Output
from segscore.sources.students import FEATURES, KEY
from segscore.sources.tables import read_table

STAGE_FOLDERS = ("cleaning", "segmentation", "encoding", "regression", "information")


@job
def train_stage_by_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Chain the five training stages via their output directories and return the combined results per enrolment."""
    root = Output(spark, output)
    cleaning_dir, segmentation_dir, encoding_dir, regression_dir, information_dir = (
        root.child(name).path for name in STAGE_FOLDERS
    )
    clean_training_table(spark, data_dir, cleaning_dir)
    segmented = tree_segmentation(spark, cleaning_dir, segmentation_dir)
    transform_groups(spark, segmentation_dir, encoding_dir)
    run_concurrently(
        spark,
        lambda: group_logistic_fit(spark, encoding_dir, regression_dir),
        lambda: information_value_report(spark, encoding_dir, information_dir),
    )

    variables = read_table(spark, encoding_dir, "variables")
    details = read_table(spark, information_dir, "variable_details")
    variable_lookup = variables.join(details, ["segment", "variable_name"]).select(
        "segment", "position", F.struct("variable_name", "woe").alias("variable")
    )
    bins, weights = (
        read_table(spark, regression_dir, name)
        for name in ("model_bins", "model_weights")
    )
    # Join before resolving positions to variable names, which would dominate the shuffle and sort volume.
    matrix = read_table(spark, encoding_dir, "matrix").select(
        F.col("member_id").alias(KEY), "segment", "hot_positions"
    )
    encoded = segmented.withColumnRenamed("segment", "_tree_segment").join(matrix, KEY)
    scored = deserialize_regressions(bins, weights, FEATURES).score(encoded)
    return with_active_entries(
        scored, KEY, variable_lookup, "segment", "variables"
    ).select(
        *segmented.drop("segment").columns,
        F.col("_tree_segment").alias("segment"),
        F.col("variables.variable_name").alias("variable_names"),
        F.aggregate("variables.woe", F.lit(0.0), lambda acc, woe: acc + woe).alias(
            "woe_sum"
        ),
        "lr_proba",
    )
