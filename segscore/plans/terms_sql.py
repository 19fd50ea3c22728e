"""DuckDB SQL for refreshing the training table."""

from segscore.plans import common_sql as sql
from segscore.sources.students import FEATURES

LATEST_UPDATES = """(
    SELECT enrolment_id, update_id, service_status FROM status_updates WHERE service_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY enrolment_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)"""

_UPSERT_COLUMNS = ", ".join(
    ("enrolment_id", "cust_id", "service_start_date", *FEATURES)
)
_CHANGE_DETECTION_COLUMNS = (
    "cust_id",
    "service_start_date",
    "service_status",
    *FEATURES,
)
REFRESHED_ENROLMENTS = f"""
WITH upserted AS (
    SELECT {_UPSERT_COLUMNS} FROM {sql.DISTINCT_APPLICATIONS}
    UNION ALL SELECT {_UPSERT_COLUMNS} FROM enrolments ANTI JOIN applicants USING (enrolment_id)
),
merged AS (
    SELECT upserted.*, coalesce(latest.service_status, known.service_status) AS service_status
    FROM upserted
    LEFT JOIN enrolments known USING (enrolment_id) LEFT JOIN {LATEST_UPDATES} latest USING (enrolment_id)
)
SELECT enrolment_id,
    CASE WHEN known.enrolment_id IS NULL THEN 'inserted'
        WHEN {sql.format_each("merged.{name} IS DISTINCT FROM known.{name}", _CHANGE_DETECTION_COLUMNS, " OR ")} THEN 'updated'
        ELSE 'unchanged' END AS change_kind,
    {sql.format_each("merged.{name}", _CHANGE_DETECTION_COLUMNS)}
FROM merged LEFT JOIN enrolments known USING (enrolment_id)
"""
