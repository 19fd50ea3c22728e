"""DuckDB reference queries for the monitoring streams' results once all input is processed."""

from segscore.plans import common_sql as sql
from segscore.plans.evaluation_sql import SEGMENT_MODEL_SCORES
from segscore.plans.terms_sql import LATEST_UPDATES
from segscore.sources.students import TEXT_FEATURES

TUNED_THRESHOLDS = f"""
WITH {SEGMENT_MODEL_SCORES}, {sql.tuning_ctes("segment")}
SELECT segment, threshold_type, threshold, tp, fp, tn, fn, f1_score, f2_score FROM tuned
"""

CATEGORY_WOE = f"""
WITH {sql.value_counts_cte(sql.cells(sql.LABELLED, "0 AS grp, completed", TEXT_FEATURES))},
{sql.evidence("vals")}
SELECT feature, category, pos AS n_completed, n - pos AS n_quit, woe,
    sum(iv_part) OVER (PARTITION BY feature) AS feature_iv
FROM evidence WHERE category IS NOT NULL
"""

MATCHED_OUTCOMES = f"""
WITH RECURSIVE {sql.prediction_ctes(sql.DISTINCT_APPLICATIONS)}
SELECT enrolment_id, segment, prediction, {sql.LABEL} AS completed, update_id,
    ['tn', 'fn', 'fp', 'tp'][1 + completed + 2 * prediction] AS cell
FROM predicted JOIN {LATEST_UPDATES} USING (enrolment_id) WHERE completed IS NOT NULL
"""
