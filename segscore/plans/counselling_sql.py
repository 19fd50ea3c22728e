"""DuckDB reference queries for the counselling jobs."""

from segscore.plans import common_sql as sql
from segscore.sources.students import FEATURES

SEGMENT_STATS = f"""
SELECT segment, n_rows, n_rows / sum(n_rows) OVER () AS row_share, completion_rate,
    abs(completion_rate - coalesce(lead(completion_rate) OVER pair, lag(completion_rate) OVER pair))
        AS rate_gap,
    n_at_risk, n_at_risk / nullif(sum(n_at_risk) OVER (), 0) AS resource_share,
    CASE WHEN segment = 'Low' THEN 0.3::DOUBLE * n_at_risk END AS recoverable
FROM (
    SELECT segment, count(*) AS n_rows, avg(completed) AS completion_rate,
        count(*) FILTER (completed = 0) AS n_at_risk
    FROM {sql.COHORT} GROUP BY ALL
)
WINDOW pair AS (ORDER BY segment)
"""

STRONGEST_WEIGHTS = """(
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY abs(coefficient) DESC, variable_name) AS place
    FROM model_weights WHERE segment IN ('High', 'Low') AND variable_name <> 'Intercept' QUALIFY place <= 5
)"""

STRONGEST_FACTORS = f"""
WITH RECURSIVE {sql.scoring_ctes(sql.DISTINCT_APPLICATIONS)}
SELECT segment, place::INT AS place, variable_name,
    list_filter({list(FEATURES)}, lambda name: starts_with(variable_name, name || '_'))[1] AS feature,
    coefficient, if(coefficient > 0, 'protective', 'risk') AS factor_kind,
    coalesce(n_carriers, 0) AS n_applicants, n_applicants / n_in_segment AS applicant_share
FROM {STRONGEST_WEIGHTS}
LEFT JOIN (SELECT segment, variable_name, count(*) AS n_carriers FROM factors GROUP BY ALL)
    USING (segment, variable_name)
LEFT JOIN (SELECT segment, count(*) AS n_in_segment FROM routed GROUP BY ALL) USING (segment)
"""

FACTORS_PER_APPLICANT = f"""
WITH RECURSIVE {sql.scoring_ctes(sql.DISTINCT_APPLICATIONS)}
SELECT enrolment_id, segment, lr_proba,
    count(*) FILTER (coefficient < 0)::INT AS n_risk_factors,
    count(*) FILTER (coefficient > 0)::INT AS n_protective_factors,
    coalesce(list(variable_name ORDER BY coefficient, variable_name) FILTER (coefficient < 0), [])[:3]
        AS main_risks
FROM scored LEFT JOIN factors USING (row_no, segment) GROUP BY ALL
"""

APPLICANTS_BY_RISK = f"""
WITH RECURSIVE {sql.scoring_ctes(sql.DISTINCT_APPLICATIONS)}
SELECT enrolment_id, cust_id, market, lr_proba,
    row_number() OVER (ORDER BY round(lr_proba, 12), enrolment_id) AS place,
    row_number() OVER (PARTITION BY market ORDER BY round(lr_proba, 12), enrolment_id) AS market_place
FROM scored WHERE segment = 'Low'
"""

RESOURCES_BY_MARKET = f"""
WITH RECURSIVE {sql.scoring_ctes(sql.DISTINCT_APPLICATIONS)}
SELECT *, expected_quits / nullif(sum(expected_quits) OVER (), 0) AS resource_share,
    CASE WHEN segment = 'Low' THEN 0.3 * expected_quits END AS recoverable
FROM (
    SELECT market, segment, count(*) AS n_applicants, sum(1 - lr_proba) AS expected_quits
    FROM scored GROUP BY ALL
)
"""
