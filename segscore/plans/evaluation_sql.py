"""DuckDB SQL equivalents of the evaluation jobs."""

from segscore.plans import common_sql as sql

SEGMENT_MODEL_SCORES = (
    f"scores AS (SELECT *, lr_proba AS score FROM {sql.SEGMENT_SCORES})"
)
_SCOPED_SCORES = f"""scores AS (
    SELECT segment AS scope, lr_proba AS score, completed FROM {sql.COMPARABLE_SCORES}
    UNION ALL SELECT 'All', single_proba, completed FROM {sql.COMPARABLE_SCORES}
)"""

APPROACH_COMPARISON = f"""
WITH {_SCOPED_SCORES}, {sql.aucs("scope")}, {sql.tuning_ctes("scope")}
SELECT scope, threshold_type, if(scope = 'All', 'Single Model', 'Two-Stage') AS approach, threshold, n_rows,
    n_completed / n_rows AS positive_rate, auc, accuracy, precision_score, recall_score, f1_score, f2_score
FROM tuned JOIN aucs USING (scope)
"""

GRADED_AUCS = f"""
WITH scores AS (
    SELECT unnest(['Two-Stage', 'Two-Stage', 'Single Model', 'Single Model']) AS approach,
        unnest([segment, 'All', segment, 'All']) AS scope,
        unnest([lr_proba, lr_proba, single_proba, single_proba]) AS score, completed
    FROM {sql.COMPARABLE_SCORES}
),
{sql.aucs("approach, scope")}
SELECT approach, scope, n_rows, n_completed, auc, {sql.AUC_BAND} AS auc_band FROM aucs
"""

RECOMMENDED_APPROACH = f"""
SELECT (max(auc) FILTER (scope = 'High') + max(auc) FILTER (scope = 'Low')) / 2 AS two_stage_auc,
    (max(f1_score) FILTER (scope = 'High') + max(f1_score) FILTER (scope = 'Low')) / 2 AS two_stage_f1,
    max(auc) FILTER (scope = 'All') AS single_auc,
    max(f1_score) FILTER (scope = 'All') AS single_f1,
    (SELECT auc FROM ({GRADED_AUCS}) WHERE approach = 'Two-Stage' AND scope = 'All') AS pooled_auc,
    if(two_stage_auc > single_auc AND two_stage_f1 > single_f1, 'Two-Stage', 'Single Model') AS recommended
FROM ({APPROACH_COMPARISON})
"""

ROC_POINTS = f"""
WITH {_SCOPED_SCORES},
points AS (
    SELECT scope, score, sum(pos) OVER falling AS tp, sum(neg) OVER falling AS fp,
        row_number() OVER falling = 1 OR lead([pos, neg]) OVER falling IS DISTINCT FROM [pos, neg] AS is_kept
    FROM (SELECT scope, score, sum(completed) AS pos, sum(1 - completed) AS neg FROM scores GROUP BY ALL)
    WINDOW falling AS (PARTITION BY scope ORDER BY score DESC)
    UNION ALL SELECT DISTINCT scope, NULL, 0, 0, true FROM scores
)
SELECT scope, tp::BIGINT AS tp, fp::BIGINT AS fp, score AS threshold,
    tp / nullif(max(tp) OVER (PARTITION BY scope), 0) AS tpr,
    fp / nullif(max(fp) OVER (PARTITION BY scope), 0) AS fpr
FROM points WHERE is_kept
"""

THRESHOLD_SWEEP = f"WITH {SEGMENT_MODEL_SCORES}, {sql.tuning_ctes('segment')} SELECT * EXCLUDE (threshold) FROM sweep"

CONFUSION_CELLS = f"""
WITH {SEGMENT_MODEL_SCORES}, {sql.tuning_ctes("segment")}
SELECT *, sum(n_rows) OVER (PARTITION BY segment, threshold_type, prediction)::BIGINT AS n_predicted
FROM (
    SELECT segment, threshold_type, unnest([1, 0, 0, 1]) AS completed, unnest([1, 1, 0, 0]) AS prediction,
        CASE threshold_type WHEN 'default' THEN 'Default' WHEN 'best_f1' THEN 'Best F1' ELSE 'Best F2' END
            AS display_name,
        threshold, unnest([tp, fp, tn, fn]) AS n_rows
    FROM tuned
)
"""

THRESHOLDS_BY_MARKET = f"""
WITH {SEGMENT_MODEL_SCORES}, {sql.tuning_ctes("market, segment")}
SELECT market, segment, threshold_type, threshold, tp, fp, tn, fn, f1_score, f2_score FROM tuned
"""

BEST_OBSERVED_THRESHOLDS = f"""
WITH {SEGMENT_MODEL_SCORES},
cutoffs AS (
    SELECT DISTINCT segment, score AS threshold,
        sum(completed) OVER falling::BIGINT AS tp, sum(1 - completed) OVER falling::BIGINT AS fp,
        sum(completed) OVER (PARTITION BY segment)::BIGINT - tp AS fn
    FROM scores WINDOW falling AS (PARTITION BY segment ORDER BY score DESC)
)
SELECT * FROM (
    SELECT segment, unnest(['best_f1', 'best_f2']) AS threshold_type, threshold,
        unnest([2 * tp / (2 * tp + fp + fn), 5 * tp / (5 * tp + fp + 4 * fn)]) AS f_score, tp, fp, fn
    FROM cutoffs
)
QUALIFY row_number() OVER (PARTITION BY segment, threshold_type ORDER BY f_score DESC, threshold) = 1
"""

SCORE_DECILES = f"""
WITH deciles AS (
    SELECT segment, decile, count(*) AS n_rows, min(lr_proba) AS min_proba, max(lr_proba) AS max_proba,
        avg(lr_proba) AS mean_proba, avg(completed) AS completion_rate, sum(1 - completed) AS n_quit
    FROM (
        SELECT *, (1 + 10 * (rank() OVER (PARTITION BY segment ORDER BY lr_proba) - 1)
            // count(*) OVER (PARTITION BY segment))::INT AS decile
        FROM {sql.SEGMENT_SCORES}
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (n_quit), sum(n_quit) OVER (PARTITION BY segment ORDER BY decile)
    / nullif(sum(n_quit) OVER (PARTITION BY segment), 0) AS quitters_reached
FROM deciles
"""
