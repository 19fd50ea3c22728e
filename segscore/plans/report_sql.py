"""DuckDB SQL equivalent of the report's summary metrics."""

from segscore.plans import common_sql as sql
from segscore.plans.counselling_sql import SEGMENT_STATS, STRONGEST_WEIGHTS
from segscore.plans.evaluation_sql import APPROACH_COMPARISON, RECOMMENDED_APPROACH
from segscore.plans.information_sql import FEATURE_RANKING

SUMMARY_METRICS = f"""
SELECT segment, n_rows, completion_rate, resource_share,
    coalesce(features, []) AS top_features, coalesce(variables, []) AS top_variables,
    auc, {sql.AUC_BAND} AS auc_band, threshold AS best_f1_threshold,
    (SELECT recommended FROM ({RECOMMENDED_APPROACH})) AS recommended
FROM ({SEGMENT_STATS})
LEFT JOIN (
    SELECT segment, list(feature ORDER BY place)[:5] AS features FROM ({FEATURE_RANKING}) GROUP BY ALL
) USING (segment)
LEFT JOIN (
    SELECT segment, list(variable_name ORDER BY place) AS variables FROM {STRONGEST_WEIGHTS} GROUP BY ALL
) USING (segment)
LEFT JOIN (
    SELECT scope AS segment, auc, threshold FROM ({APPROACH_COMPARISON}) WHERE threshold_type = 'best_f1'
) USING (segment)
"""
