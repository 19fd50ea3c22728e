"""Out-of-sample model evaluation: out-of-time validation and cross-validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.operators.cleaning import fill_missing, fit_cleaner, has_both_labels
from segscore.operators.evaluation import TWO_STAGE
from segscore.operators.logistic import fit_groups
from segscore.operators.ranking import as_scores, auc
from segscore.operators.two_stage import fit_two_stage
from segscore.operators.validation import cross_validate
from segscore.plans import job
from segscore.plans.regression import with_single_segment
from segscore.session import run_concurrently
from segscore.sources import students
from segscore.sources.students import FEATURES, KEY, LABEL
from segscore.sources.tables import local_table

GLOBAL = "Global"
_VALIDATION_SCHEMA = "approach string, sample_name string, n_rows bigint, n_completed bigint, mean_proba double, auc double"


@job
def out_of_time_validation(
    spark: SparkSession, data_dir: str, first_test_year: int = 2025
) -> DataFrame:
    """Train both approaches on the years before ``first_test_year`` and return train and test metrics."""
    labelled_df = students.read_labelled_enrolments(spark, data_dir).filter(
        F.col("start_year").isNotNull()
    )
    is_training = F.col("start_year") < first_test_year
    train_df = labelled_df.filter(is_training)
    if not has_both_labels(train_df, LABEL):
        return local_table(spark, [], _VALIDATION_SCHEMA)

    def fit_and_score_two_stage() -> DataFrame:
        cleaner = fit_cleaner(train_df, FEATURES, LABEL)
        cleaned_df = fill_missing(labelled_df, cleaner.fills)
        model, _ = fit_two_stage(
            cleaned_df.filter(is_training),
            FEATURES,
            LABEL,
            counts=cleaner.counts,
            label_counts=cleaner.label_counts(),
        )
        return model.score(cleaned_df).withColumn("approach", F.lit(TWO_STAGE))

    def fit_and_score_global() -> DataFrame:
        regressions, _ = fit_groups(
            with_single_segment(train_df), FEATURES, LABEL, "segment"
        )
        return regressions.score_rows(with_single_segment(labelled_df)).withColumn(
            "approach", F.lit(GLOBAL)
        )

    sample_name = F.when(is_training, "train").otherwise("test").alias("sample_name")
    two_stage_df, global_df = (
        scored_df.select("approach", sample_name, "lr_proba", LABEL)
        for scored_df in run_concurrently(
            spark, fit_and_score_two_stage, fit_and_score_global
        )
    )
    scores_df = as_scores(two_stage_df.unionByName(global_df), "lr_proba", LABEL)
    return students.with_domain_column_names(
        auc(scores_df, ["approach", "sample_name"])
    )


@job
def cross_validated_auc(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Estimate the optimism of in-sample AUC using k-fold cross-validation grouped by student account."""
    group_key = F.coalesce("cust_id", KEY)
    return cross_validate(
        students.read_labelled_enrolments(spark, data_dir),
        FEATURES,
        LABEL,
        group_key,
        n_folds,
    )
