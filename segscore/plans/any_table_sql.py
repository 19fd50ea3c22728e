"""DuckDB reference query for feature screening on order lines."""

from segscore.plans import common_sql as sql
from segscore.plans.any_table import ORDER_LINE_FEATURES

_ORDER_LINE_NUMERIC_FEATURES = [
    name for name in ORDER_LINE_FEATURES if name != "l_linestatus"
]
_ORDER_LINES = f"""(
    SELECT (l_returnflag = 'R')::INT AS completed, l_linestatus,
        {sql.format_each("CASE WHEN isfinite({name}::DOUBLE) THEN {name} END AS {name}", _ORDER_LINE_NUMERIC_FEATURES)}
    FROM lineitem WHERE l_returnflag IS NOT NULL
)"""
RETURN_PREDICTORS = f"""
WITH {sql.levels(sql.cells(_ORDER_LINES, "0 AS grp, completed", ORDER_LINE_FEATURES, _ORDER_LINE_NUMERIC_FEATURES))},
{sql.evidence("levels")}
SELECT feature, cut_points, count(level_no) AS n_levels, coalesce(sum(iv_part), 0) AS iv
FROM (SELECT DISTINCT feature FROM vals)
LEFT JOIN evidence USING (feature) LEFT JOIN cut_lists USING (feature)
GROUP BY ALL
"""
