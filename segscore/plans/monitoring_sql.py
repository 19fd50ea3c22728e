"""DuckDB SQL equivalents of the monitoring jobs."""

from segscore.plans import common_sql as sql

NEW_CATEGORIES = f"""
WITH {sql.value_counts_cte(sql.cells("enrolments", "0 AS grp, 0 AS completed"))}
SELECT feature, category, count(*) AS n_applicants,
    count(*) / (SELECT count(DISTINCT enrolment_id) FROM applicants) AS applicant_share
FROM {sql.cells(sql.DISTINCT_APPLICATIONS, "enrolment_id")} ANTI JOIN vals USING (feature, category)
WHERE category IS NOT NULL AND feature NOT IN (SELECT feature FROM vals WHERE is_continuous)
GROUP BY feature, category
"""

_ENROLMENTS_AND_APPLICATIONS = f"""(
    SELECT *, 0 AS is_new FROM enrolments UNION ALL BY NAME SELECT *, 1 AS is_new FROM {sql.DISTINCT_APPLICATIONS}
)"""
FEATURE_DRIFT = f"""
WITH {sql.value_counts_cte(sql.apply_pooled_cuts(sql.cells(_ENROLMENTS_AND_APPLICATIONS, "0 AS grp, is_new AS completed")))},
{sql.evidence("vals")}
SELECT feature, count(*) AS n_levels, count(*) FILTER (pos = n) AS n_new_levels, sum(iv_part) AS drift
FROM evidence GROUP BY ALL
"""

MONTHLY_QUALITY = f"""
WITH scores AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start, segment, completed,
        unnest([false, true]) AS is_single, unnest([lr_proba, single_proba]) AS score
    FROM {sql.COMPARABLE_SCORES} WHERE scored_at IS NOT NULL
),
{sql.aucs("month_start, segment, is_single")}
SELECT month_start, segment, own.n_rows, own.n_completed / own.n_rows AS completion_rate, own.mean_proba,
    own.auc, single.auc AS single_auc
FROM aucs own JOIN aucs single USING (month_start, segment) WHERE single.is_single AND NOT own.is_single
"""

BACKTEST = f"""
WITH RECURSIVE {sql.scoring_ctes(sql.LABELLED)},
scores AS (SELECT segment, round(lr_proba, 12) AS score, completed FROM scored),
{sql.aucs("segment")}
SELECT segment, threshold_type, threshold, auc, tp, fp, tn, fn, {sql.METRICS}
FROM (
    SELECT segment, threshold_type, threshold, {sql.CONFUSION_COUNTS}
    FROM (SELECT segment, lr_proba AS score, completed FROM scored) JOIN model_thresholds USING (segment)
    GROUP BY ALL
) JOIN aucs USING (segment)
"""
