"""Shared SQL fragments for the DuckDB reference queries.

They implement each rule directly, using full-table windows and recursion, as an independent check on
the distributed operators. Most helpers return common table expressions (CTEs) for a ``WITH`` clause.
"""

from collections.abc import Sequence

from segscore.sources.students import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

LABEL = "CASE service_status WHEN 'Complete' THEN 1 WHEN 'Quit' THEN 0 END"
LABELLED = f"(SELECT *, {LABEL} AS completed FROM enrolments WHERE service_status IN ('Complete', 'Quit'))"
COHORT = "(SELECT * FROM split_cohort WHERE segment IN ('High', 'Low') AND completed IN (0, 1))"
DISTINCT_APPLICATIONS = "(SELECT DISTINCT * FROM applicants)"
# Check NaN explicitly: DuckDB skips range filters that Parquet statistics satisfy, and those statistics ignore NaN.
SEGMENT_SCORES = """(
    SELECT * FROM past_scores
    WHERE segment IN ('High', 'Low') AND completed IN (0, 1) AND lr_proba BETWEEN 0 AND 1 AND NOT isnan(lr_proba)
)"""
COMPARABLE_SCORES = f"(SELECT * FROM {SEGMENT_SCORES} WHERE single_proba BETWEEN 0 AND 1 AND NOT isnan(single_proba))"

# nl and nr are the left and right row counts of a split; pl and pr are the corresponding positive counts.
IMPURITY_DROP = "2 * ((pl * nr - pr * nl) * (pl * nr - pr * nl))::DOUBLE / (nl * nr * (nl + nr))::DOUBLE"
IS_ALLOWED_SPLIT = "nl >= 50 AND nr >= 50 AND pl * nr <> pr * nl"

IV_STRENGTH = """CASE WHEN iv < 0.02 THEN 'Useless' WHEN iv < 0.1 THEN 'Weak' WHEN iv < 0.3 THEN 'Medium'
    WHEN iv < 0.5 THEN 'Strong' ELSE 'Very Strong' END"""
AUC_BAND = """CASE WHEN auc >= 0.8 THEN 'Excellent' WHEN auc >= 0.7 THEN 'Good' WHEN auc >= 0.6 THEN 'Fair'
    WHEN auc < 0.6 THEN 'Poor' END"""
METRICS = """(tp + tn) / (tp + fp + tn + fn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
    coalesce(5 * tp / nullif(5 * tp + fp + 4 * fn, 0), 0) AS f2_score"""
CONFUSION_COUNTS = """count(*) FILTER (score >= threshold AND completed = 1) AS tp,
    count(*) FILTER (score >= threshold AND completed = 0) AS fp,
    count(*) FILTER (score < threshold AND completed = 0) AS tn,
    count(*) FILTER (score < threshold AND completed = 1) AS fn"""


def format_each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Format ``template`` with each ``{name}`` and its 1-based ``{number}``, and join the results."""
    return separator.join(
        template.format(name=name, number=i) for i, name in enumerate(names, start=1)
    )


def union(template: str, names: Sequence[str]) -> str:
    """Render one query per name with ``format_each`` and combine them with ``UNION ALL``."""
    return format_each(template, names, "\n    UNION ALL ")


MEDIAN = "(SELECT median({name}::DOUBLE) FROM enrolments)"
MODE = "(SELECT {name} FROM enrolments WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
_IMPUTED_FEATURES = ", ".join(
    f"coalesce({name}, {(MODE if name in TEXT_FEATURES else MEDIAN).format(name=name)}) AS {name}"
    for name in FEATURES
)
CLEANED = f"""(
    SELECT enrolment_id,
        coalesce({LABEL}, (SELECT (avg({LABEL}) > 0.5)::INT FROM enrolments), 0) AS completed,
        ({LABEL}) IS NULL AS label_filled,
        {_IMPUTED_FEATURES}
    FROM enrolments
)"""


def cells(
    source: str,
    id_cols: str,
    features: Sequence[str] = FEATURES,
    numeric_features: Sequence[str] = NUMERIC_FEATURES,
) -> str:
    """Build a subquery that unpivots features into ``feature_no``, ``feature``, ``number`` and ``category``."""
    queries = []
    for feature_no, name in enumerate(features):
        number_sql, category_sql = "NULL", name
        if name in numeric_features:
            number_sql = name
            category_sql = rf"regexp_replace({name}::VARCHAR, '\.0$', '')"
        queries.append(
            f"SELECT {id_cols}, {feature_no} AS feature_no, '{name}' AS feature, "
            f"{number_sql}::DOUBLE AS number, {category_sql} AS category FROM {source}"
        )
    return "(\n    " + "\n    UNION ALL ".join(queries) + "\n)"


def value_counts_cte(unpivoted_sql: str) -> str:
    """Build the ``vals`` CTE with the row count ``n`` and positive count ``pos`` per group and feature value.

    The input must include the ``grp`` and ``completed`` columns.
    """
    return f"""vals AS MATERIALIZED (
    SELECT *, count(number) OVER (PARTITION BY grp, feature) >= 10 AS is_continuous
    FROM (
        SELECT grp, feature_no, feature, number, category, count(*) AS n, sum(completed)::BIGINT AS pos
        FROM {unpivoted_sql} GROUP BY ALL
    )
)"""


_NEXT_CUT = """cuts{after} AS MATERIALIZED (
    SELECT * FROM cuts{before}
    UNION ALL
    SELECT grp, feature, cut FROM (
        SELECT grp, feature, (number + lead(number) OVER rising) / 2 AS cut,
            sum(n) OVER rising AS nl, sum(n) OVER whole - sum(n) OVER rising AS nr,
            sum(pos) OVER rising AS pl, sum(pos) OVER whole - sum(pos) OVER rising AS pr
        FROM (
            SELECT *, (
                SELECT count(*) FROM cuts{before} c
                WHERE c.grp = v.grp AND c.feature = v.feature AND c.cut < v.number
            ) AS bin
            FROM binned v
        )
        WINDOW whole AS (PARTITION BY grp, feature, bin),
            rising AS (PARTITION BY grp, feature, bin ORDER BY number)
    )
    WHERE {allowed}
    QUALIFY row_number() OVER (PARTITION BY grp, feature ORDER BY {drop} DESC, cut) = 1
)"""


def greedy_cuts_ctes(binning_filter: str = "is_continuous") -> str:
    """Build CTEs ending in ``cut_lists``, with ``cut_points`` and ``from_median`` per binned feature in ``vals``."""
    step_ctes = [
        _NEXT_CUT.format(
            before=step, after=step + 1, allowed=IS_ALLOWED_SPLIT, drop=IMPURITY_DROP
        )
        for step in range(4)
    ]
    return f"""binned AS (SELECT * FROM vals WHERE number IS NOT NULL AND {binning_filter}),
cuts0 AS (SELECT grp, feature, number AS cut FROM binned WHERE false),
{", ".join(step_ctes)},
cut_lists AS MATERIALIZED (
    SELECT grp, feature, coalesce(found, [middle]) AS cut_points, found IS NULL AS from_median
    FROM (
        SELECT grp, feature, median(number) AS middle
        FROM (SELECT grp, feature, number, unnest(range(n)) FROM binned) GROUP BY ALL
    )
    LEFT JOIN (SELECT grp, feature, list(cut ORDER BY cut) AS found FROM cuts4 GROUP BY ALL)
        USING (grp, feature)
)"""


BIN_NO = "len(list_filter(cut_points, lambda cut: cut < number))"


def levels(unpivoted_sql: str) -> str:
    """Build CTEs ending in ``levels``, with the ``level_no``, counts and ``variable_name`` per bin or category."""
    return f"""{value_counts_cte(unpivoted_sql)},
{greedy_cuts_ctes()},
bins AS (
    SELECT grp, feature, level_no, cut_points, from_median,
        coalesce(n, 0)::BIGINT AS n, coalesce(pos, 0)::BIGINT AS pos
    FROM (SELECT *, unnest(range(len(cut_points) + 1)) AS level_no FROM cut_lists)
    LEFT JOIN (
        SELECT grp, feature, {BIN_NO} AS level_no, sum(n) AS n, sum(pos) AS pos
        FROM binned JOIN cut_lists USING (grp, feature) GROUP BY ALL
    ) USING (grp, feature, level_no)
),
levels AS MATERIALIZED (
    SELECT *, CASE WHEN level_no > 0 THEN feature || '_' || category END AS variable_name
    FROM (
        SELECT grp, feature, level_no, 'Bin_' || level_no AS category, n, pos FROM bins
        UNION ALL
        SELECT grp, feature, row_number() OVER (PARTITION BY grp, feature ORDER BY number, category) - 1,
            category, n, pos
        FROM vals WHERE NOT is_continuous AND category IS NOT NULL
    )
)"""


def evidence(counts: str) -> str:
    """Build the ``evidence`` CTE, adding class shares ``a`` and ``b``, ``woe`` and ``iv_part`` to ``counts``."""
    return f"""evidence AS (
    SELECT *, (a - b) * woe AS iv_part
    FROM (
        SELECT *, all_pos > 0 AND all_neg > 0 AS has_both,
            if(pos = 0, 0.0001, pos / all_pos) AS a,
            if(pos = n, 0.0001, (n - pos) / all_neg) AS b,
            if(has_both, ln(a / b), 0) AS woe
        FROM {counts}
        JOIN (SELECT grp, feature, sum(pos) AS all_pos, sum(n - pos) AS all_neg FROM vals GROUP BY ALL)
            USING (grp, feature)
    )
)"""


def apply_pooled_cuts(unpivoted_sql: str) -> str:
    """Build a subquery that bins values using the stored cut points pooled across all segments.

    The bin index replaces ``category``. Features without stored cut points keep their original category.
    """
    return f"""(
    SELECT * REPLACE (
        NULL::DOUBLE AS number,
        CASE WHEN cut_points IS NULL OR number IS NULL THEN category ELSE {BIN_NO}::VARCHAR END AS category
    )
    FROM {unpivoted_sql}
    LEFT JOIN (
        SELECT feature, list_distinct(flatten(list(cut_points))) AS cut_points FROM model_bins GROUP BY ALL
    ) USING (feature)
)"""


def routing_ctes(source: str) -> str:
    """Build CTEs ending in ``routed``, which adds ``leaf_path``, ``dt_proba`` and ``segment``.

    Requires ``WITH RECURSIVE``.
    """
    return f"""prepared AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no,
        * REPLACE (coalesce(payment_method, 'Other') AS payment_method, coalesce(gender, 'F') AS gender)
    FROM {source}
),
row_cells AS MATERIALIZED {cells("prepared", "row_no")},
walk AS (
    SELECT row_no, 'T' AS node_path FROM prepared
    UNION ALL
    SELECT row_no, node_path || CASE
        WHEN c.category IS NULL THEN coalesce(null_side, 'L')
        WHEN cut_point IS NOT NULL THEN if(number > cut_point, 'R', 'L')
        WHEN c.category = node.category THEN 'R' ELSE 'L' END
    FROM walk JOIN model_nodes node USING (node_path) JOIN row_cells c USING (row_no, feature)
),
routed AS MATERIALIZED (
    SELECT prepared.*, node_path AS leaf_path, probability AS dt_proba,
        if(probability >= (SELECT probability FROM model_nodes WHERE node_path = 'T'), 'High', 'Low')
            AS segment
    FROM prepared JOIN walk USING (row_no) JOIN model_nodes USING (node_path) WHERE feature IS NULL
)"""


def scoring_ctes(source: str) -> str:
    """Extend the routing CTEs with ``factors`` (each row's active variables) and ``scored`` (adds ``lr_proba``)."""
    return f"""{routing_ctes(source)},
factors AS MATERIALIZED (
    SELECT row_no, segment, variable_name, coefficient
    FROM (
        SELECT row_no, segment,
            feature || '_' || if(cut_points IS NULL, category, 'Bin_' || {BIN_NO}) AS variable_name
        FROM routed JOIN row_cells USING (row_no) LEFT JOIN model_bins USING (segment, feature)
        WHERE category IS NOT NULL
    ) JOIN model_weights USING (segment, variable_name)
),
scored AS MATERIALIZED (
    SELECT routed.*, 1 / (1 + exp(-(coefficient + coalesce(added, 0)))) AS lr_proba
    FROM routed JOIN model_weights USING (segment)
    LEFT JOIN (SELECT row_no, sum(coefficient) AS added FROM factors GROUP BY ALL) USING (row_no)
    WHERE variable_name = 'Intercept'
)"""


def prediction_ctes(source: str) -> str:
    """Extend the scoring CTEs with ``predicted``, which adds ``prediction`` using the stored best-F1 thresholds."""
    return f"""{scoring_ctes(source)},
predicted AS (
    SELECT scored.*, (lr_proba >= threshold)::INT AS prediction
    FROM scored JOIN model_thresholds USING (segment) WHERE threshold_type = 'best_f1'
)"""


def aucs(group_cols: str) -> str:
    """Build the ``aucs`` CTE with the rank-sum AUC per group.

    Requires a ``scores`` table with ``score`` and ``completed`` columns.
    """
    return f"""aucs AS (
    SELECT {group_cols}, count(*) AS n_rows, sum(completed)::BIGINT AS n_completed, avg(score) AS mean_proba,
        (sum(completed * mid_rank) - n_completed * (n_completed + 1) / 2)
            / nullif(n_completed * (n_rows - n_completed), 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mid_rank
        FROM scores
    )
    GROUP BY {group_cols}
)"""


def tuning_ctes(group_cols: str) -> str:
    """Build the threshold tuning CTEs.

    ``sweep`` evaluates ``scores`` at every candidate threshold, and ``tuned`` selects the default,
    best-F1 and best-F2 thresholds.
    """
    best_thresholds_sql = union(
        f"SELECT 'best_{{name}}', * FROM sweep "
        f"QUALIFY row_number() OVER (PARTITION BY {group_cols} ORDER BY {{name}}_score DESC, threshold) = 1",
        ["f1", "f2"],
    )
    return f"""sweep AS MATERIALIZED (
    SELECT *, {METRICS}
    FROM (
        SELECT {group_cols}, threshold_pct, threshold, {CONFUSION_COUNTS}
        FROM (
            SELECT *, threshold_pct / 100 AS threshold
            FROM (SELECT {group_cols}, score, completed, unnest(range(10, 90))::INT AS threshold_pct FROM scores)
        )
        GROUP BY ALL
    )
),
tuned AS (
    SELECT 'default' AS threshold_type, * FROM sweep WHERE threshold_pct = 50
    UNION ALL {best_thresholds_sql}
)"""
