"""Train and apply one regression for all students, for when the two-stage model offers no improvement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.operators.evaluation import ALL
from segscore.operators.levels import fit_levels
from segscore.operators.logistic import fit_on_levels
from segscore.operators.ordered import with_row_number
from segscore.operators.thresholds import (
    BEST_F1,
    count_by_threshold,
    tune_grid_thresholds,
)
from segscore.plans import BY_SEGMENT, job
from segscore.plans.regression import with_single_segment
from segscore.session import materialize
from segscore.sources import students
from segscore.sources.model_store import (
    load_thresholds,
    build_regression_tables,
    deserialize_regressions,
)
from segscore.sources.output import Output, Version
from segscore.sources.students import FEATURES, KEY, LABEL
from segscore.sources.tables import local_table, read_table

_RANKING_SCHEMA = "enrolment_id bigint, cust_id bigint, lr_proba double, threshold double, prediction int, place bigint"


def train_global_model(labelled_df: DataFrame, model_output: Output) -> Version | None:
    """Fit and tune the regression and publish it with its ``levels``. Return None if either class is missing."""
    train_df = with_single_segment(labelled_df)
    levels = fit_levels(train_df, FEATURES, LABEL, BY_SEGMENT)
    regressions, patterns = fit_on_levels(train_df, levels, FEATURES, LABEL, "segment")
    if not regressions.fitted_groups:
        return None
    tuned = tune_grid_thresholds(
        count_by_threshold(regressions.fitted_scores(patterns), BY_SEGMENT), BY_SEGMENT
    )
    thresholds = tuned.select("segment", "threshold_type", "threshold")
    return model_output.publish(
        levels=levels,
        model_thresholds=thresholds,
        **build_regression_tables(model_output.spark, regressions)
    )


def rank_by_global_model(model_version: Version, applicants: DataFrame) -> DataFrame:
    """Return deduplicated applications with a prediction and a rank (``place``) by ascending completion probability."""
    regressions = deserialize_regressions(
        model_version.read("model_bins"), model_version.read("model_weights"), FEATURES
    )
    threshold = F.lit(
        load_thresholds(model_version.spark, model_version.path)[ALL, BEST_F1]
    )
    scored_df = regressions.score_rows(with_single_segment(applicants)).select(
        KEY, "cust_id", "segment", "lr_proba"
    )
    ranked_df = with_row_number(
        materialize(scored_df.distinct()), "place", BY_SEGMENT, ["lr_proba", KEY]
    )
    prediction = (F.col("lr_proba") >= threshold).cast("int")
    predictions_df = ranked_df.withColumns(
        {"threshold": threshold, "prediction": prediction}
    )
    return predictions_df.select(
        KEY, "cust_id", "lr_proba", "threshold", "prediction", "place"
    )


@job
def global_model_risk_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the unsegmented regression, then rank all applicants by risk for the counselling office."""
    output_root = Output(spark, output)
    model_version = train_global_model(
        students.read_labelled_enrolments(spark, data_dir), output_root.child("model")
    )
    if model_version is None:
        return local_table(spark, [], _RANKING_SCHEMA)
    ranked_df = rank_by_global_model(
        model_version, read_table(spark, data_dir, "applicants")
    )
    return (
        output_root.child("counselling").publish(risk_list=ranked_df).read("risk_list")
    )
