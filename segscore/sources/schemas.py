"""Declared schemas of the school's tables."""

# The order of the features is used to break ties between them.
FEATURE_TYPES = {
    "service_type": "string",
    "credit": "bigint",
    "age": "bigint",
    "government": "string",
    "market": "string",
    "new_customer": "string",
    "payment_method": "string",
    "gender": "string",
    "dependents": "string",
    "marital_status": "string",
    "classification1": "bigint",
    "classification2": "bigint",
    "annual_income": "bigint",
}

_FEATURE_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items()
)
SCHEMAS = {
    "enrolments": (
        "enrolment_id bigint, cust_id bigint, service_start_date date, weeks_with_service bigint, "
        f"start_year bigint, start_month bigint, service_status string, {_FEATURE_FIELDS}"
    ),
    "applicants": (
        "enrolment_id bigint, cust_id bigint, submitted_at timestamp, received_at timestamp, "
        f"service_start_date date, {_FEATURE_FIELDS}, remarks string"
    ),
    "status_updates": (
        "update_id bigint, enrolment_id bigint, service_status string, changed_at timestamp, "
        "received_at timestamp"
    ),
    "past_scores": (
        "score_id bigint, scored_at timestamp, market string, segment string, lr_proba double, "
        "single_proba double, completed int"
    ),
    "split_cohort": f"member_id bigint, segment string, completed int, {_FEATURE_FIELDS}",
    "upload_lines": "upload_id bigint, line_no bigint, file_name string, line_text string",
}
