"""DuckDB SQL equivalents of the profiling and cleaning jobs."""

from segscore.plans import common_sql as sql
from segscore.sources.students import (
    FEATURES,
    NON_FEATURE_COLUMNS,
    NUMERIC_FEATURES,
    STATUS,
    TEXT_FEATURES,
)

CLEANED_ENROLMENTS = f"SELECT * FROM {sql.CLEANED}"

_NULL_COUNT_TEMPLATE = "SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing FROM enrolments"
MISSING_VALUES = f"""
SELECT *, 100 * n_missing / (SELECT count(*) FROM enrolments) AS pct_missing
FROM (
    {sql.union(_NULL_COUNT_TEMPLATE, FEATURES)}
    UNION ALL SELECT 'service_status', count(*) - count({sql.LABEL}) FROM enrolments
)
WHERE n_missing > 0
"""

_COLUMN_PROFILE_TEMPLATE = """SELECT '{name}' AS column_name, {number} AS column_no, typeof(first({name})) AS data_type,
    count(DISTINCT {name}) AS n_distinct FROM enrolments"""
COLUMN_ROLES = f"""
SELECT column_name, column_no,
    CASE data_type WHEN 'VARCHAR' THEN 'text' WHEN 'DATE' THEN 'date' ELSE 'numeric' END AS data_kind,
    n_distinct,
    CASE WHEN column_name = 'service_status' THEN 'target'
        WHEN column_name IN {NON_FEATURE_COLUMNS} THEN 'dropped'
        WHEN data_kind = 'numeric' AND n_distinct >= 10 THEN 'continuous'
        ELSE 'categorical' END AS column_role
FROM ({sql.union(_COLUMN_PROFILE_TEMPLATE, [*NON_FEATURE_COLUMNS, STATUS, *FEATURES])})
"""

STATUS_SHARES = f"""
SELECT *, n_rows / sum(n_rows) OVER () AS share_of_all,
    CASE WHEN completed IS NOT NULL THEN n_rows / sum(n_rows) OVER (PARTITION BY completed IS NULL) END
        AS share_of_labelled
FROM (SELECT service_status, {sql.LABEL} AS completed, count(*) AS n_rows FROM enrolments GROUP BY ALL)
"""

_FEATURE_NULL_COUNT_TEMPLATE = (
    "SELECT '{name}' AS feature, count(*) - count({name}) AS n_missing"
)
FILL_VALUES = f"""
{sql.union(f"{_FEATURE_NULL_COUNT_TEMPLATE}, {sql.MEDIAN} AS fill_number, NULL AS fill_text FROM enrolments", NUMERIC_FEATURES)}
UNION ALL {sql.union(f"{_FEATURE_NULL_COUNT_TEMPLATE}, NULL, {sql.MODE} FROM enrolments", TEXT_FEATURES)}
"""

FEATURE_TYPES_BY_SEGMENT = f"""
SELECT segment, feature, count(DISTINCT category) AS n_distinct,
    if(count(DISTINCT number) >= 10, 'continuous', 'categorical') AS feature_type
FROM {sql.cells(sql.COHORT, "segment")} GROUP BY ALL
"""
