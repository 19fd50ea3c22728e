"""DuckDB SQL equivalents of the exact decision tree jobs."""

from segscore.plans import common_sql as sql


def _allowed_splits(counts: str) -> str:
    """Return SQL for the splits of ``counts`` per ``grp`` and feature with positive gain and enough rows per leaf."""
    return f"""(
    SELECT *, {sql.IMPURITY_DROP} AS impurity_drop FROM (
        SELECT grp, feature_no, feature, number,
            CASE WHEN is_continuous THEN (number + lead(number) OVER rising) / 2 END AS cut_point,
            CASE WHEN NOT is_continuous THEN category END AS category,
            if(is_continuous, sum(n) OVER rising, sum(n) OVER whole - n) AS nl,
            if(is_continuous, sum(pos) OVER rising, sum(pos) OVER whole - pos) AS pl,
            sum(n) OVER whole - nl AS nr,
            sum(pos) OVER whole - pl AS pr
        FROM {counts} c WHERE c.category IS NOT NULL
        WINDOW whole AS (PARTITION BY grp, feature), rising AS (PARTITION BY grp, feature ORDER BY number)
    )
    WHERE {sql.IS_ALLOWED_SPLIT}
)"""


BEST_SPLITS = f"""
WITH {sql.value_counts_cte(sql.cells(sql.LABELLED, "0 AS grp, completed"))}
SELECT feature, cut_point, category, nl::BIGINT AS n_left, nr::BIGINT AS n_right,
    impurity_drop / (nl + nr) AS gain
FROM {_allowed_splits("vals")}
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY impurity_drop DESC, number, category) = 1
"""


def _tree_level(depth: int) -> str:
    counts = f"""(
        SELECT node_path AS grp, feature_no, feature, is_continuous, number, category,
            count(*) AS n, sum(completed) AS pos
        FROM placed{depth} JOIN typed_cells USING (enrolment_id) GROUP BY ALL
    )"""
    return f"""tests{depth} AS MATERIALIZED (
    SELECT grp AS node_path, feature, cut_point, category FROM {_allowed_splits(counts)}
    QUALIFY row_number() OVER (PARTITION BY grp ORDER BY impurity_drop DESC, feature_no, number, category) = 1
),
placed{depth + 1} AS MATERIALIZED (
    SELECT enrolment_id, completed,
        node_path || if(number > cut_point OR c.category = test.category, 'R', 'L') AS node_path
    FROM placed{depth} JOIN tests{depth} test USING (node_path)
    JOIN typed_cells c USING (enrolment_id, feature)
)"""


TOP_TREE_LEVELS = f"""
WITH cleaned AS MATERIALIZED {sql.CLEANED},
typed_cells AS MATERIALIZED (
    SELECT *, count(DISTINCT number) OVER (PARTITION BY feature) >= 10 AS is_continuous
    FROM {sql.cells("cleaned", "enrolment_id")}
),
placed0 AS (SELECT enrolment_id, completed, 'T' AS node_path FROM cleaned),
{", ".join(_tree_level(depth) for depth in range(3))}
SELECT node_path, feature, cut_point, category, count(*) AS n_rows, sum(completed)::BIGINT AS n_completed
FROM ({sql.union("SELECT * FROM placed{name}", "0123")})
LEFT JOIN ({sql.union("SELECT * FROM tests{name}", "012")}) USING (node_path)
GROUP BY ALL
"""

NODE_AUDIT = f"""
WITH RECURSIVE {sql.routing_ctes(sql.LABELLED)},
nodes AS (
    SELECT node_path, probability AS stored_proba, count(row_no) AS n_rows,
        count(*) FILTER (completed = 1) AS n_completed, avg(completed) AS observed_rate
    FROM model_nodes LEFT JOIN walk USING (node_path) LEFT JOIN prepared USING (row_no) GROUP BY ALL
)
SELECT node.*, coalesce(
    2 * l.n_rows * r.n_rows * (l.observed_rate - r.observed_rate) ** 2 / (l.n_rows + r.n_rows), 0
) AS impurity_drop
FROM nodes node
LEFT JOIN nodes l ON l.node_path = node.node_path || 'L'
LEFT JOIN nodes r ON r.node_path = node.node_path || 'R'
"""

RESPLIT_ROWS = f"""
WITH RECURSIVE {sql.routing_ctes(sql.LABELLED)}
SELECT enrolment_id, leaf_path, segment AS old_segment, avg(completed) OVER leaf AS dt_proba,
    if(sum(completed) OVER leaf * count(*) OVER () >= sum(completed) OVER () * count(*) OVER leaf,
        'High', 'Low') AS segment
FROM routed WINDOW leaf AS (PARTITION BY leaf_path)
"""
