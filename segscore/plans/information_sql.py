"""DuckDB SQL equivalents of the Weight of Evidence and Information Value jobs."""

from segscore.plans import common_sql as sql
from segscore.plans.encoding_sql import COHORT_LEVELS
from segscore.plans.information import THEMES, TIME_COLUMNS

VARIABLE_WOE = f"""
WITH {COHORT_LEVELS}, {sql.evidence("levels")}
SELECT grp AS segment, variable_name, feature,
    if(has_both, pos, 0) AS n_completed, if(has_both, n - pos, 0) AS n_quit,
    if(has_both, a, 0) AS share_completed, if(has_both, b, 0) AS share_quit, woe, iv_part
FROM evidence WHERE level_no > 0
"""

_RANKED = f"""{COHORT_LEVELS}, {sql.evidence("levels")},
ranked AS (
    SELECT grp AS segment, feature, n_variables, iv, {sql.IV_STRENGTH} AS strength,
        row_number() OVER (PARTITION BY grp ORDER BY round(iv, 13) DESC, feature)::INT AS place
    FROM (
        SELECT grp, feature, count(*) AS n_variables, sum(iv_part) AS iv
        FROM evidence WHERE level_no > 0 GROUP BY ALL
    )
)"""
FEATURE_RANKING = f"WITH {_RANKED} SELECT * FROM ranked"

WARNING_INDICATORS = f"""
WITH {_RANKED}
SELECT segment, place, feature, iv, strength, cut_points, (MAP {THEMES})[feature] AS theme
FROM ranked LEFT JOIN (SELECT grp AS segment, feature, cut_points FROM cut_lists) USING (segment, feature)
WHERE place <= 5
"""

IV_OVER_ALL_LEVELS = f"""
WITH {sql.levels(sql.cells(sql.LABELLED, "0 AS grp, completed"))}, {sql.evidence("levels")}
SELECT feature, count(level_no) AS n_levels, coalesce(sum(iv_part), 0) AS iv,
    coalesce(sum(iv_part) FILTER (level_no > 0), 0) AS iv_without_baseline, {sql.IV_STRENGTH} AS strength
FROM (SELECT DISTINCT feature FROM vals) LEFT JOIN evidence USING (feature) GROUP BY feature
"""

_LABELLED_WITH_YEAR = f"(SELECT * FROM {sql.LABELLED} WHERE start_year IS NOT NULL)"
YEARLY_IV = f"""
WITH {sql.value_counts_cte(sql.apply_pooled_cuts(sql.cells(_LABELLED_WITH_YEAR, "start_year AS grp, completed")))},
{sql.evidence("vals")}
SELECT grp AS start_year, feature, count(category) AS n_levels, sum(if(category IS NULL, 0, iv_part)) AS iv
FROM evidence GROUP BY ALL
"""

_TIME_CELLS = sql.cells(sql.LABELLED, "0 AS grp, completed", TIME_COLUMNS, TIME_COLUMNS)
TIME_COLUMN_LEAKAGE = f"""
WITH {sql.value_counts_cte(_TIME_CELLS)}, {sql.evidence("vals")},
scores AS (SELECT feature, number AS score, completed FROM {_TIME_CELLS} WHERE number IS NOT NULL),
{sql.aucs("feature")}
SELECT feature AS column_name, count(category) AS n_levels, sum(if(category IS NULL, 0, iv_part)) AS iv,
    {sql.IV_STRENGTH} AS strength, auc
FROM evidence LEFT JOIN aucs USING (feature) GROUP BY feature, auc
"""
