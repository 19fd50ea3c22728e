"""DuckDB SQL for the upload jobs."""

from segscore.plans import common_sql as sql
from segscore.plans.uploads import KNOWN_EXTRA_COLUMNS
from segscore.sources.schemas import FEATURE_TYPES
from segscore.sources.students import FEATURES, NUMERIC_FEATURES

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_SPLIT_LINES = f"""split_lines AS MATERIALIZED (
    SELECT upload_id, line_no,
        CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        ) END AS fields
    FROM upload_lines WHERE line_text <> ''
),
headers AS (
    SELECT upload_id, coalesce(fields, []) AS names
    FROM (SELECT DISTINCT upload_id, 1 AS line_no FROM upload_lines)
    LEFT JOIN split_lines USING (upload_id, line_no)
)"""

HEADER_CHECKS = f"""
WITH {_SPLIT_LINES}
SELECT upload_id,
    list_sort(list_filter({list(FEATURES)}, lambda name: NOT list_contains(names, name))) AS missing_columns,
    list_sort(list_filter(list_distinct(names), lambda name: name NOT IN {FEATURES})) AS extra_columns,
    len(missing_columns) = 0 AS accepted,
    (SELECT count(*) FROM split_lines s WHERE s.upload_id = h.upload_id AND line_no <> 1) AS n_data_lines
FROM headers h
"""

_TYPED_FEATURES = ", ".join(
    f"CASE WHEN verdict = 'ok' THEN {name}::{data_type} END AS {name}"
    for name, data_type in FEATURE_TYPES.items()
)
_HAS_BAD_NUMBER = sql.format_each(
    "NOT regexp_full_match({name}, '-?[0-9]{{1,18}}')", NUMERIC_FEATURES, " OR "
)
LINE_VALIDATION_RESULTS = f"""
WITH {_SPLIT_LINES}
SELECT upload_id, line_no, verdict, {_TYPED_FEATURES}
FROM (
    SELECT upload_id, line_no, {sql.format_each("fields[list_position(names, '{name}')] AS {name}", FEATURES)},
        CASE WHEN NOT list_has_all(names, {list(FEATURES)}) THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
            WHEN {_HAS_BAD_NUMBER} THEN 'bad_number'
            ELSE 'ok' END AS verdict
    FROM split_lines JOIN headers USING (upload_id) WHERE line_no <> 1
)
"""

LINE_SCORES = f"""
WITH RECURSIVE {sql.prediction_ctes(f"(SELECT * FROM ({LINE_VALIDATION_RESULTS}) WHERE verdict = 'ok')")}
SELECT upload_id, line_no, segment, dt_proba, lr_proba, prediction FROM predicted
"""

DELIVERED_LINES = f"""
WITH {_SPLIT_LINES}
SELECT upload_id, line_no, file_name, {sql.format_each("fields[list_position(names, '{name}')] AS {name}", KNOWN_EXTRA_COLUMNS)},
    {", ".join(FEATURES)}, segment, dt_proba, lr_proba, prediction
FROM ({LINE_SCORES}) JOIN ({LINE_VALIDATION_RESULTS}) USING (upload_id, line_no) JOIN split_lines USING (upload_id, line_no)
JOIN upload_lines USING (upload_id, line_no) JOIN headers USING (upload_id)
"""
