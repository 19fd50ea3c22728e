"""Monitor the deployed model for retraining signals: unseen categories, drift and performance degradation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.functions.dates import utc_month
from segscore.functions.metrics import classification_metrics
from segscore.operators import information, ranking
from segscore.operators.evaluation import SINGLE_MODEL, TWO_STAGE
from segscore.operators.histogram import value_counts, add_feature_placeholders
from segscore.operators.keys import with_grand_totals
from segscore.operators.levels import apply_cuts
from segscore.operators.matrix import fit_indicators
from segscore.operators.thresholds import CONFUSION_COLUMNS, METRICS, confusion_counts
from segscore.plans import BY_SEGMENT, job
from segscore.plans.evaluation import read_scores_by_approach
from segscore.plans.scoring import SCORE_DECIMALS
from segscore.session import materialize
from segscore.sources import model_store, students
from segscore.sources.students import FEATURES, LABEL
from segscore.sources.tables import local_table, read_table


@job
def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants for each category value not seen in training."""
    continuous, known_categories = fit_indicators(
        read_table(spark, data_dir, "enrolments"), FEATURES
    )
    categorical = [name for name in FEATURES if name not in continuous]
    counts = value_counts(
        students.read_distinct_applicants(spark, data_dir), categorical
    )
    # Any one feature's counts, including nulls, sum to the number of applicants.
    total_applicants = F.sum(
        F.when(F.col("feature") == categorical[0], F.col("n_rows"))
    )
    return (
        with_grand_totals(counts, n_all=total_applicants)
        .filter(F.col("category").isNotNull())
        .join(known_categories, ["feature", "category"], "anti")
        .select(
            "feature",
            "category",
            F.col("n_rows").alias("n_applicants"),
            F.try_divide("n_rows", "n_all").alias("applicant_share"),
        )
    )


@job
def population_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure per-feature drift between the training population and the applicants.

    Drift is the feature's Information Value with the source table as the label.
    """
    enrolments = read_table(spark, data_dir, "enrolments").select(
        *FEATURES, F.lit(0).alias("is_new")
    )
    applicants = students.read_distinct_applicants(spark, data_dir).select(
        *FEATURES, F.lit(1).alias("is_new")
    )
    cuts = model_store.load_pooled_cuts(spark, model_dir or data_dir)
    woe_df = information.compute_woe_by_value(
        apply_cuts(enrolments.unionByName(applicants), cuts), FEATURES, "is_new"
    )
    return (
        add_feature_placeholders(woe_df, FEATURES)
        .groupBy("feature")
        .agg(
            F.count("n_rows").alias("n_levels"),
            F.count_if(F.col("n_negative") == 0).alias("n_new_levels"),
            F.zeroifnull(F.sum("iv_part")).alias("drift"),
        )
    )


@job
def monthly_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the calibration and AUC of the logged probabilities per month and segment."""
    dated_scores = read_scores_by_approach(spark, data_dir).filter(
        F.col("scored_at").isNotNull()
    )
    monthly_scores = dated_scores.withColumn(
        "month_start", utc_month(F.col("scored_at"))
    )

    def get_approach_metric(approach: str, metric: Column) -> Column:
        return F.max(F.when(F.col("approach") == approach, metric))

    return (
        ranking.auc(monthly_scores, ["month_start", "segment", "approach"])
        .groupBy("month_start", "segment")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.max(F.col("n_positive") / F.col("n_rows")).alias("completion_rate"),
            get_approach_metric(TWO_STAGE, F.col("mean_score")).alias("mean_proba"),
            get_approach_metric(TWO_STAGE, F.col("auc")).alias("auc"),
            get_approach_metric(SINGLE_MODEL, F.col("auc")).alias("single_auc"),
        )
    )


@job
def stored_model_backtest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score all labelled enrolments with the stored model and evaluate it at each stored threshold."""
    model = students.stored_model(spark, model_dir or data_dir)
    scored_df = model.score(students.read_labelled_enrolments(spark, data_dir))
    score_counts = materialize(
        ranking.aggregate_by_score(
            ranking.as_scores(scored_df, "lr_proba", LABEL), BY_SEGMENT
        )
    )
    threshold_rows = [(*key, threshold) for key, threshold in model.thresholds.items()]
    thresholds_df = local_table(
        spark, threshold_rows, model_store.SCHEMAS["model_thresholds"]
    )
    metrics_df = (
        score_counts.join(F.broadcast(thresholds_df), "segment")
        .groupBy(*thresholds_df.columns)
        .agg(*confusion_counts(F.col("threshold")))
        .withColumns(classification_metrics())
    )
    auc_df = ranking.auc(
        score_counts.withColumn("score", F.round("score", SCORE_DECIMALS)), BY_SEGMENT
    )
    return metrics_df.join(auc_df, "segment").select(
        *thresholds_df.columns, "auc", *CONFUSION_COLUMNS, *METRICS
    )
