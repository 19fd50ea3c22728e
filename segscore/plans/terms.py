"""Jobs that refresh the training table and retrain the model for a new term."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segscore.operators.cleaning import has_both_labels
from segscore.operators.keys import join_salted, get_latest_per_key, compute_salt
from segscore.operators.ranking import as_scores, auc, aggregate_by_score
from segscore.operators.tree import HIGH
from segscore.plans import BY_SEGMENT, job
from segscore.plans.preparation import RAW_COLUMNS, clean
from segscore.plans.scoring import SCORE_DECIMALS
from segscore.plans.training import fit_completion_model
from segscore.session import materialize, run_concurrently
from segscore.sources import students
from segscore.sources.model_store import find_model, build_model_tables
from segscore.sources.output import Output, materialize_to_parquet
from segscore.sources.students import FEATURES, KEY, LABEL, STATUS
from segscore.sources.tables import local_table, read_table

# The latest update takes precedence, with ties broken by the highest update id.
UPDATE_ORDER = ("changed_at", "update_id")
_APPLICANT_COLUMNS = ("cust_id", "service_start_date", *FEATURES)
_CHANGE_DETECTION_COLUMNS = ("cust_id", "service_start_date", STATUS, *FEATURES)
_RETRAIN_SCHEMA = (
    "model_name string, n_rows bigint, n_completed bigint, split_threshold double, high_share double, "
    "mean_proba double, auc double"
)


def merge_term(
    enrolments: DataFrame, applicants: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert applicants into ``enrolments``, apply the latest statuses and add a ``change_kind`` column.

    Applicants and updates are first deduplicated to one row per enrolment, so the join is not skewed and
    the enrolments are shuffled only once.
    """
    applicant = F.col("applicant")
    joined = (
        enrolments.withColumn("is_known", F.lit(True))
        .join(_build_term_changes(applicants, updates), KEY, "full")
        .filter(F.col("is_known") | applicant.isNotNull())
    )
    upsert_values = {name: applicant[name] for name in _APPLICANT_COLUMNS} | {
        "start_year": F.year(applicant["service_start_date"]),
        "start_month": F.month(applicant["service_start_date"]),
    }
    merged = {
        name: F.when(applicant.isNull(), F.col(name)).otherwise(value)
        for name, value in upsert_values.items()
    }
    merged[STATUS] = F.coalesce("new_status", STATUS)
    is_unchanged = F.struct(*_CHANGE_DETECTION_COLUMNS) == F.struct(
        *[merged[name].alias(name) for name in _CHANGE_DETECTION_COLUMNS]
    )
    change_kind = (
        F.when(F.col("is_known").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return joined.withColumns(merged | {"change_kind": change_kind}).select(
        *RAW_COLUMNS, "change_kind"
    )


def _build_term_changes(applicants: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ``applicant`` struct and ``new_status`` for each enrolment id. Either one may be null.

    Uses a window because Spark would reshuffle the result of a full join for the next join on the same key.
    """
    deduplicated = applicants.select(KEY, *_APPLICANT_COLUMNS).distinct()
    applications = deduplicated.select(
        KEY, F.struct(*_APPLICANT_COLUMNS).alias("applicant")
    )
    valid_updates = updates.dropna(subset=[KEY, STATUS]).select(
        KEY, STATUS, *UPDATE_ORDER
    )
    statuses = get_latest_per_key(valid_updates, KEY, UPDATE_ORDER).select(
        KEY, F.col(STATUS).alias("new_status")
    )
    window = Window.partitionBy(KEY)
    window_columns = {
        "new_status": F.max("new_status").over(window),
        "n_applications": F.count("applicant").over(window),
    }
    changes = applications.unionByName(statuses, allowMissingColumns=True).withColumns(
        window_columns
    )
    return changes.filter(
        F.col("applicant").isNotNull() | (F.col("n_applications") == 0)
    ).drop("n_applications")


def _read_term_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("enrolments", "applicants", "status_updates")
    ]


@job
def term_refresh_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the new term's ``enrolments`` for training, and write ``unmatched_updates`` to a separate table."""
    enrolments, applicants, updates = _read_term_tables(spark, data_dir)
    known_ids = enrolments.select(KEY).union(applicants.select(KEY).distinct())
    published = Output(spark, output).publish(
        enrolments=merge_term(enrolments, applicants, updates),
        unmatched_updates=join_salted(
            updates.distinct(), known_ids, [KEY], compute_salt("update_id"), "anti"
        ),
    )
    return published.read("enrolments").select(
        KEY, "change_kind", *_CHANGE_DETECTION_COLUMNS
    )


@job
def term_retrain(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Retrain on the refreshed table, publish the model to ``model_dir`` and compare it with the previous one.

    The previous model is the latest version in ``model_dir``, falling back to the one in ``data_dir``.
    Scoring keeps using it until the new model is fully published.
    """
    model_output = Output(spark, model_dir)
    old_model = students.stored_model(
        spark, model_output.path if find_model(spark, model_output.path) else data_dir
    )
    refreshed = students.filter_known_outcomes(
        merge_term(*_read_term_tables(spark, data_dir))
    )
    training_rows = materialize_to_parquet(
        refreshed.select(KEY, STATUS, LABEL, *FEATURES)
    )
    if not has_both_labels(training_rows, LABEL):
        return local_table(spark, [], _RETRAIN_SCHEMA)

    (new_model, new_scores), old_scores = run_concurrently(
        spark,
        lambda: fit_completion_model(clean(training_rows)),
        lambda: materialize(
            aggregate_by_score(
                as_scores(old_model.score(training_rows), "lr_proba", LABEL), BY_SEGMENT
            )
        ),
    )
    old_results, new_results = (
        scores.withColumns(
            {"model_name": F.lit(name), "split_threshold": F.lit(model.tree.threshold)}
        )
        for name, model, scores in (
            ("stored", old_model, old_scores),
            ("retrained", new_model, new_scores),
        )
    )
    comparison = _compare_models(
        old_results.unionByName(new_results, allowMissingColumns=True)
    )
    return model_output.publish(
        **build_model_tables(spark, new_model), comparison=comparison
    ).read("comparison")


def _compare_models(scores: DataFrame) -> DataFrame:
    n_high = F.sum(F.when(F.col("segment") == HIGH, F.col("n_rows")).otherwise(0))
    split_stats = scores.groupBy("model_name", "split_threshold").agg(
        (n_high / F.sum("n_rows")).alias("high_share")
    )
    rounded_scores = scores.withColumn("score", F.round("score", SCORE_DECIMALS))
    metrics = students.with_domain_column_names(
        auc(rounded_scores, ["model_name"])
    ).join(split_stats, "model_name")
    return metrics.select(
        "model_name",
        "n_rows",
        "n_completed",
        "split_threshold",
        "high_share",
        "mean_proba",
        "auc",
    )
