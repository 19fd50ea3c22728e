"""Counselling jobs: applicant prioritisation, risk factor reporting and resource allocation."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.functions.features import source_feature
from segscore.operators.keys import with_grand_totals
from segscore.operators.logistic import get_top_variables, compute_variable_totals
from segscore.operators.ordered import with_row_number
from segscore.operators.tree import LOW, SEGMENTS
from segscore.plans import BY_SEGMENT, job
from segscore.plans.scoring import SCORE_DECIMALS
from segscore.session import materialize
from segscore.sources import students
from segscore.sources.output import Output
from segscore.sources.students import FEATURES, KEY, LABEL
from segscore.sources.tables import read_table

# Assumed fraction of Low-segment dropouts that an intervention can prevent.
RECOVERY_RATE = 0.3
N_STRONGEST_FACTORS = 5
N_MAIN_RISKS = 3


def _expected_recoveries(dropouts_col: str) -> Column:
    return F.when(F.col("segment") == LOW, RECOVERY_RATE * F.col(dropouts_col)).alias(
        "recoverable"
    )


def compute_segment_stats(rows: DataFrame) -> DataFrame:
    """Compute each segment's size, completion rate and counselling resource share from labelled ``rows``."""
    rate = F.col("completion_rate")
    segment_stats = rows.groupBy("segment").agg(
        F.count("*").alias("n_rows"),
        F.avg(LABEL).alias("completion_rate"),
        F.count_if(F.col(LABEL) == 0).alias("n_at_risk"),
    )
    return with_grand_totals(
        segment_stats,
        all_rows=F.sum("n_rows"),
        all_at_risk=F.sum("n_at_risk"),
        rate_gap=F.when(F.count("*") == len(SEGMENTS), F.max(rate) - F.min(rate)),
    ).select(
        "segment",
        "n_rows",
        F.try_divide("n_rows", "all_rows").alias("row_share"),
        "completion_rate",
        "rate_gap",
        "n_at_risk",
        F.try_divide("n_at_risk", "all_at_risk").alias("resource_share"),
        _expected_recoveries("n_at_risk"),
    )


@job
def cohort_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's size, completion rate, resource share and expected recoveries."""
    return compute_segment_stats(students.read_cohort(spark, data_dir))


@job
def top_drivers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List each segment's five strongest protective or risk factors with their applicant counts."""
    model = students.stored_model(spark, model_dir or data_dir)
    codebook = model.regressions.codebook
    totals = compute_variable_totals(
        model.encode(students.read_distinct_applicants(spark, data_dir)),
        codebook,
        F.count("*"),
    )
    applicant_counts = {
        segment: counts.tolist() for segment, (counts,) in totals.items()
    }
    segment_size = codebook.per_group(
        {segment: counts[-1] for segment, counts in applicant_counts.items()}, "bigint"
    )
    weights = replace(model.regressions, support=applicant_counts).weight_table(spark)
    top_factors = get_top_variables(
        weights.filter(F.col("segment").isin(*SEGMENTS)),
        BY_SEGMENT,
        N_STRONGEST_FACTORS,
    )
    return top_factors.select(
        "segment",
        "place",
        "variable_name",
        source_feature(F.col("variable_name"), FEATURES).alias("feature"),
        "coefficient",
        "factor_kind",
        F.col("n_rows").alias("n_applicants"),
        F.try_divide("n_rows", segment_size).alias("applicant_share"),
    )


@job
def applicant_risk_factors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Explain each application's score by its risk and protective factors to support targeted counselling."""
    model = students.stored_model(spark, model_dir or data_dir)
    explanations = model.explain(
        students.read_distinct_applicants(spark, data_dir), N_MAIN_RISKS
    )
    return explanations.select(
        KEY,
        "segment",
        "lr_proba",
        "n_risk_factors",
        "n_protective_factors",
        "main_risks",
    )


def _score_applications(
    spark: SparkSession, data_dir: str, model_dir: str | None, *kept: str
) -> DataFrame:
    """Score applications, then deduplicate, so only the key, scoring results and ``kept`` columns are shuffled."""
    scored_df = students.stored_model(spark, model_dir or data_dir).score(
        read_table(spark, data_dir, "applicants")
    )
    return scored_df.select(KEY, *kept, "segment", "lr_proba").distinct()


@job
def counselling_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank all Low-segment applications by descending risk, both overall and within each market."""
    scored_df = _score_applications(spark, data_dir, model_dir, "cust_id", "market")
    output_cols = [KEY, "cust_id", "market", "lr_proba"]
    rounded_proba = F.round("lr_proba", SCORE_DECIMALS).alias("chance")
    at_risk_df = materialize(
        scored_df.filter(F.col("segment") == LOW).select(
            *output_cols, "segment", rounded_proba
        )
    )
    ranked_df = with_row_number(at_risk_df, "place", BY_SEGMENT, ["chance", KEY])
    ranked_df = with_row_number(
        ranked_df.select(*output_cols, "place"), "market_place", ["market"], ["place"]
    )
    return (
        Output(spark, output)
        .publish(counselling_list=ranked_df)
        .read("counselling_list")
    )


@job
def market_resource_allocation(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Allocate counselling resources across markets and segments in proportion to expected dropouts."""
    market_stats = (
        _score_applications(spark, data_dir, model_dir, "market")
        .groupBy("market", "segment")
        .agg(
            F.count("*").alias("n_applicants"),
            F.sum(1 - F.col("lr_proba")).alias("expected_quits"),
        )
    )
    return with_grand_totals(market_stats, all_quits=F.sum("expected_quits")).select(
        *market_stats.columns,
        F.try_divide("expected_quits", "all_quits").alias("resource_share"),
        _expected_recoveries("expected_quits"),
    )
