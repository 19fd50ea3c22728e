"""DuckDB SQL equivalents of the scoring jobs."""

from segscore.plans import common_sql as sql

APPLICANT_SCORES = f"""
WITH RECURSIVE {sql.prediction_ctes("applicants")}
SELECT enrolment_id, segment, dt_proba, lr_proba, prediction FROM predicted
"""

CUSTOM_PREDICTIONS = f"""
WITH RECURSIVE {sql.scoring_ctes("applicants")}
SELECT enrolment_id, (lr_proba >= if(segment = 'High', 0.26, 0.11))::INT AS prediction FROM scored
"""

FIRST_ROW_SCORES = f"""
WITH RECURSIVE {sql.prediction_ctes(f"(SELECT * FROM {sql.CLEANED} ORDER BY enrolment_id LIMIT 100)")}
SELECT enrolment_id, completed, segment, dt_proba, lr_proba, prediction FROM predicted
"""

ALIGNED_FLAGS = f"""
WITH RECURSIVE {sql.scoring_ctes(sql.DISTINCT_APPLICATIONS)}
SELECT enrolment_id, leaf_path, segment, coalesce(
    list((factors.coefficient IS NOT NULL)::INT ORDER BY variable_name) FILTER (variable_name <> 'Intercept'),
    []
) AS flags
FROM routed JOIN model_weights USING (segment) LEFT JOIN factors USING (row_no, segment, variable_name)
GROUP BY ALL
"""

PREDICTION_COUNTS = f"""
WITH RECURSIVE {sql.prediction_ctes("applicants")},
counts AS (
    SELECT scope, prediction, count(row_no) AS n_rows
    FROM (SELECT scope, unnest([0, 1]) AS prediction FROM (SELECT unnest(['High', 'Low', 'All']) AS scope))
    LEFT JOIN (SELECT row_no, prediction, unnest([segment, 'All']) AS scope FROM predicted)
        USING (scope, prediction)
    GROUP BY ALL
)
SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY scope), 0) AS share_of_scope,
    n_rows / nullif((SELECT count(*) FROM applicants), 0) AS share_of_all
FROM counts
"""

PREDICTIONS_BY_POLICY = f"""
WITH RECURSIVE {sql.prediction_ctes("applicants")},
policies AS (
    SELECT threshold_type AS policy_name, segment, threshold FROM model_thresholds
    UNION ALL
    VALUES ('uniform', 'High', 0.3), ('uniform', 'Low', 0.3), ('custom', 'High', 0.26), ('custom', 'Low', 0.11)
)
SELECT policy_name, segment, threshold,
    count(*) FILTER (lr_proba >= threshold) AS n_predicted_complete,
    count(*) FILTER (lr_proba < threshold) AS n_predicted_quit,
    count(*) FILTER ((lr_proba >= threshold)::INT <> prediction) AS n_changed
FROM predicted JOIN policies USING (segment) GROUP BY ALL
"""

RETUNED_PREDICTIONS = f"""
WITH scores AS (WITH RECURSIVE {sql.scoring_ctes(sql.LABELLED)} SELECT segment, lr_proba AS score, completed FROM scored),
{sql.tuning_ctes("segment")},
applications AS (WITH RECURSIVE {sql.prediction_ctes(sql.DISTINCT_APPLICATIONS)} FROM predicted)
SELECT enrolment_id, segment, lr_proba, coalesce(best.threshold, 0.5) AS threshold,
    (lr_proba >= coalesce(best.threshold, 0.5))::INT AS prediction, applications.prediction AS stored_prediction
FROM applications LEFT JOIN (FROM tuned WHERE threshold_type = 'best_f1') AS best USING (segment)
"""
