"""Batch scoring jobs that apply a saved model to new rows.

``model_dir`` is the model directory, such as the ``model`` directory of a training run, and defaults to
``data_dir``. ``threshold_dir`` is a directory of thresholds that override the model's own, such as the
output of ``evaluate_group_models`` or ``stream_threshold_tuning``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.operators.evaluation import ALL
from segscore.operators.ranking import as_scores
from segscore.operators.thresholds import (
    BEST_F1,
    THRESHOLD_TYPES,
    Policy,
    count_by_threshold,
    tune_grid_thresholds,
)
from segscore.operators.tree import HIGH, LOW, SEGMENTS
from segscore.operators.two_stage import RESULT_COLUMNS, collect_thresholds
from segscore.plans import BY_SEGMENT, job
from segscore.plans.preparation import clean_enrolments
from segscore.session import materialize
from segscore.sources import students
from segscore.sources.model_store import build_threshold_table
from segscore.sources.output import Output
from segscore.sources.students import FEATURES, KEY, LABEL
from segscore.sources.tables import read_table

log = logging.getLogger(__name__)

# Score differences beyond this many decimals are floating-point error caused by summation order.
SCORE_DECIMALS = 12
CUSTOM_THRESHOLDS = {HIGH: 0.26, LOW: 0.11}
COMPARED_POLICIES = {name: name for name in THRESHOLD_TYPES} | {
    "uniform": 0.3,
    "custom": CUSTOM_THRESHOLDS,
}


def summarise_predictions(scored: DataFrame) -> DataFrame:
    """Return the row count and shares of each predicted class for High, Low and All (six rows)."""
    summary_structs = []
    for scope in (*SEGMENTS, ALL):
        in_scope = F.col("segment").isin(*(SEGMENTS if scope == ALL else [scope]))
        for prediction in (0, 1):
            n_rows = F.zeroifnull(
                F.sum(
                    F.when(
                        in_scope & (F.col("prediction") == prediction), F.col("count")
                    )
                )
            )
            summary_structs.append(
                F.struct(
                    F.lit(scope).alias("scope"),
                    F.lit(prediction).alias("prediction"),
                    n_rows.alias("n_rows"),
                    F.try_divide(n_rows, F.sum(F.when(in_scope, F.col("count")))).alias(
                        "share_of_scope"
                    ),
                    F.try_divide(n_rows, F.sum("count")).alias("share_of_all"),
                )
            )
    counts = scored.groupBy("segment", "prediction").count()
    return counts.agg(F.array(*summary_structs).alias("cells")).select(
        F.inline("cells")
    )


@job
def score_applicants(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    policy: Policy = BEST_F1,
    threshold_dir: str | None = None,
) -> DataFrame:
    """Score all applicant rows in one pass without a shuffle, and write the ``scores`` and ``summary`` tables."""
    model = students.stored_model(spark, model_dir or data_dir, threshold_dir)
    scored = model.predict(read_table(spark, data_dir, "applicants"), policy)
    with Output(spark, output).new_version() as out:
        out.write(
            scores=scored.select(
                *[name for name in (KEY, *RESULT_COLUMNS) if name in scored.columns]
            )
        )
        out.write(summary=summarise_predictions(out.read("scores")))
    log.info("Scores, segment sizes and predicted counts are in %s.", out.path)
    return out.read("scores")


@job
def retune_then_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Retune the stored model's thresholds on labelled data, publish them to ``output`` and score with them."""
    stored_model = students.stored_model(spark, model_dir or data_dir)
    scores = as_scores(
        stored_model.score(students.read_labelled_enrolments(spark, data_dir)),
        "lr_proba",
        LABEL,
    )
    thresholds = collect_thresholds(
        tune_grid_thresholds(count_by_threshold(scores, BY_SEGMENT), BY_SEGMENT)
    )
    published = Output(spark, output).publish(
        model_thresholds=build_threshold_table(spark, thresholds)
    )

    retuned_model = students.stored_model(spark, model_dir or data_dir, published.path)
    predictions = retuned_model.predict(read_table(spark, data_dir, "applicants"))
    return predictions.select(
        KEY,
        "segment",
        "lr_proba",
        retuned_model.threshold().alias("threshold"),
        "prediction",
        (F.col("lr_proba") >= stored_model.threshold())
        .cast("int")
        .alias("stored_prediction"),
    ).distinct()


@job
def score_custom_thresholds(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    policy: Policy = CUSTOM_THRESHOLDS,
    details: bool = False,
) -> DataFrame:
    """Return the predicted class under custom thresholds, or all result columns if ``details`` is true."""
    model = students.stored_model(spark, model_dir or data_dir)
    scored = model.predict(read_table(spark, data_dir, "applicants"), policy, details)
    return scored.select(KEY, *(RESULT_COLUMNS if details else ["prediction"]))


@job
def score_first_rows(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n_rows: int = 100
) -> DataFrame:
    """Smoke-test the stored model on the first ``n_rows`` cleaned training rows before a large run."""
    # Materialize so this runs as a top-k scan; inside the scoring plan Spark would sort the whole table.
    first_rows = materialize(
        clean_enrolments(spark, data_dir).rows.orderBy(KEY).limit(n_rows)
    )
    model = students.stored_model(spark, model_dir or data_dir)
    return model.predict(first_rows).select(KEY, LABEL, *RESULT_COLUMNS)


@job
def apply_stored_encoding(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each application to a segment and one-hot encode it using that segment's trained variables."""
    model = students.stored_model(spark, model_dir or data_dir)
    encoded = model.encode(students.read_distinct_applicants(spark, data_dir))
    return encoded.select(
        KEY, "leaf_path", "segment", model.regressions.codebook.flags().alias("flags")
    )


@job
def prediction_summary(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    policy: Policy = BEST_F1,
) -> DataFrame:
    """Count applicant rows by segment and predicted class."""
    model = students.stored_model(spark, model_dir or data_dir)
    return summarise_predictions(
        model.predict(read_table(spark, data_dir, "applicants"), policy)
    )


@job
def policy_comparison(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score applicants once and compare each threshold policy's predictions with the best-F1 baseline."""
    model = students.stored_model(spark, model_dir or data_dir)
    baseline_prediction = F.col("lr_proba") >= model.threshold(BEST_F1)
    summary_structs = []
    for name, policy in COMPARED_POLICIES.items():
        prediction = F.col("lr_proba") >= model.threshold(policy)
        summary_structs.append(
            F.struct(
                F.lit(name).alias("policy_name"),
                "segment",
                model.threshold(policy).alias("threshold"),
                F.count_if(prediction).alias("n_predicted_complete"),
                F.count_if(~prediction).alias("n_predicted_quit"),
                F.count_if(prediction != baseline_prediction).alias("n_changed"),
            )
        )
    scored = model.score(read_table(spark, data_dir, "applicants").select(*FEATURES))
    return (
        scored.groupBy("segment")
        .agg(F.array(*summary_structs).alias("outcomes"))
        .select(F.inline("outcomes"))
    )
