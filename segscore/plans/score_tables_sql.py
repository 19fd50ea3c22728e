"""DuckDB SQL for the final state of the incrementally maintained score tables."""

from segscore.plans import common_sql as sql

CURRENT_PREDICTIONS = f"""
WITH RECURSIVE {sql.prediction_ctes("applicants")}
SELECT cust_id, enrolment_id, submitted_at, segment, lr_proba, prediction
FROM predicted WHERE cust_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY submitted_at DESC NULLS LAST, enrolment_id DESC) = 1
"""

HISTORY_BY_MONTH = f"""
WITH RECURSIVE {sql.prediction_ctes("enrolments")}
SELECT start_year, start_month, segment, count(*) AS n_rows,
    sum(prediction)::BIGINT AS n_predicted_complete, avg(lr_proba) AS mean_proba
FROM predicted GROUP BY ALL
"""
