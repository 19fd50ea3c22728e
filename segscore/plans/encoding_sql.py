"""DuckDB reference queries for the binning and encoding jobs."""

from segscore.plans import common_sql as sql
from segscore.sources.students import CONTINUOUS_FEATURES

_COHORT_CELLS = sql.cells(sql.COHORT, "member_id, segment AS grp, completed")
COHORT_LEVELS = sql.levels(_COHORT_CELLS)

BIN_RULES = f"""
WITH {COHORT_LEVELS}
SELECT grp AS segment, feature, level_no::INT AS bin_no,
    cut_points[level_no] AS lower_cut, cut_points[level_no + 1] AS upper_cut,
    from_median, n AS n_rows, pos AS n_completed,
    concat_ws(' ', lower_cut::DECIMAL(38, 2) || ' <', feature, '<= ' || upper_cut::DECIMAL(38, 2))
        AS rule_text
FROM bins
"""

_LABELLED_WITH_MARKET = f"(SELECT * FROM {sql.LABELLED} WHERE market IS NOT NULL)"
CUTS_BY_MARKET = f"""
WITH {sql.value_counts_cte(sql.cells(_LABELLED_WITH_MARKET, "market AS grp, completed", CONTINUOUS_FEATURES))},
{sql.greedy_cuts_ctes("true")}
SELECT grp AS market, feature, sum(if(number IS NULL, 0, n))::BIGINT AS n_rows,
    coalesce(cut_points, []) AS cut_points, coalesce(from_median, false) AS from_median
FROM vals LEFT JOIN cut_lists USING (grp, feature) GROUP BY ALL
"""

_MEDIAN_FLAG_TEMPLATE = "if({name} >= median({name}) OVER (PARTITION BY segment), 1, 0) AS {name}_above_median"
MEDIAN_FLAGS = f"SELECT member_id, segment, {sql.format_each(_MEDIAN_FLAG_TEMPLATE, CONTINUOUS_FEATURES)} FROM {sql.COHORT}"

CATEGORY_RULES = f"""
WITH {sql.value_counts_cte(_COHORT_CELLS)}
SELECT grp AS segment, feature, category, n AS n_rows,
    row_number() OVER (PARTITION BY grp, feature ORDER BY number, category) = 1 AS is_baseline,
    CASE WHEN NOT is_baseline THEN feature || '_' || category END AS variable_name,
    CASE WHEN NOT is_baseline THEN feature || ' == ' || category END AS rule_text
FROM vals WHERE NOT is_continuous AND category IS NOT NULL
"""

INDICATOR_ROWS = f"""
WITH typed_cells AS MATERIALIZED (
    SELECT *, count(DISTINCT number) OVER (PARTITION BY feature) >= 10 AS is_continuous
    FROM {sql.cells("enrolments", "enrolment_id")}
),
indicators AS (
    SELECT feature, category, (row_number() OVER (ORDER BY feature_no, number, category) - 1)::INT AS position
    FROM (SELECT DISTINCT * EXCLUDE (enrolment_id) FROM typed_cells)
    WHERE NOT is_continuous AND category IS NOT NULL
)
SELECT enrolment_id, (SELECT count(*) FROM indicators)::INT AS n_indicators,
    coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS hot_positions,
    coalesce(list(category::BIGINT ORDER BY feature_no) FILTER (is_continuous), []) AS continuous_values
FROM (
    SELECT * REPLACE (CASE WHEN is_continuous THEN category END AS category)
    FROM typed_cells LEFT JOIN indicators USING (feature, category)
)
GROUP BY enrolment_id
"""

_MEMBER_VARIABLES = f"""{COHORT_LEVELS},
members AS (
    SELECT member_id, grp AS segment, completed,
        coalesce(list(variable_name ORDER BY variable_name) FILTER (variable_name IS NOT NULL), [])
            AS variable_names
    FROM (
        SELECT member_id, grp, completed, feature,
            if(cut_points IS NULL OR number IS NULL, category, 'Bin_' || {sql.BIN_NO}) AS category
        FROM {_COHORT_CELLS} LEFT JOIN cut_lists USING (grp, feature)
    ) LEFT JOIN levels USING (grp, feature, category)
    GROUP BY ALL
)"""
VARIABLES_PER_MEMBER = f"WITH {_MEMBER_VARIABLES} SELECT * FROM members"

STACKED_FLAGS = f"""
WITH {_MEMBER_VARIABLES}
SELECT member_id, completed, list_transform(all_names, lambda name: (name IN variable_names)::INT) AS flags
FROM (SELECT *, (SELECT list_sort(list_distinct(list(variable_name))) FROM levels) AS all_names FROM members)
"""
