"""DuckDB reference queries for the scoring streams' results once all input is processed."""

from segscore.plans import common_sql as sql

APPLICATION_SCORES = f"""
WITH RECURSIVE {sql.prediction_ctes(sql.DISTINCT_APPLICATIONS)}
SELECT enrolment_id, cust_id, segment, dt_proba, lr_proba, prediction FROM predicted
"""

DAILY_COUNTS = f"""
WITH RECURSIVE {sql.prediction_ctes(sql.DISTINCT_APPLICATIONS)}
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on, segment, count(*) AS n_applicants,
    count(*) FILTER (prediction = 0) AS n_predicted_quit, avg(lr_proba) AS mean_proba
FROM predicted WHERE submitted_at IS NOT NULL GROUP BY ALL
"""
