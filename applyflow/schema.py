"""Column names, Spark types and defaults of the tables the jobs read."""

from __future__ import annotations

from pyspark.sql import types as T

# The stored table, in its declared column order.
APPLICATIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("linkedin_url", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("date_applied", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("seniority_level", T.StringType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("job_function", T.StringType()),
        T.StructField("industries", T.StringType()),
        T.StructField("salary", T.StringType()),
        T.StructField("starred", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
APPLICATION_COLUMNS = tuple(f.name for f in APPLICATIONS_SCHEMA.fields)

# Columns the stored table requires to be non-NULL.
REQUIRED_COLUMNS = ("id", "linkedin_url", "job_title", "company", "date_applied", "status")

# Columns added after the first generation of the table, with their defaults.
LATER_COLUMNS = {
    "seniority_level": "",
    "employment_type": "",
    "job_function": "",
    "industries": "",
    "salary": "",
    "starred": 0,
}

# Declared defaults of the stored table; created_at defaults to the time of insert.
COLUMN_DEFAULTS = {
    "job_title": "Unknown",
    "company": "Unknown",
    "location": "",
    "description": "",
    "status": "Applied",
    "notes": "",
    **LATER_COLUMNS,
}

# The five known statuses, in pipeline order.
KNOWN_STATUSES = ("Applied", "Interviewing", "Offer", "Rejected", "Withdrawn")

# The statuses that count as an answer from the employer in the response rate.
RESPONSE_STATUSES = ("Interviewing", "Offer")

# The nine fields extracted from a posting page, in output order.
POSTING_FIELDS = (
    "title",
    "company",
    "location",
    "description",
    "seniority_level",
    "employment_type",
    "job_function",
    "industries",
    "salary",
)

# Where each posting field lands in the stored table.
POSTING_TO_COLUMN = {f: ("job_title" if f == "title" else f) for f in POSTING_FIELDS}

LEGACY_SCHEMA = T.StructType(
    [f for f in APPLICATIONS_SCHEMA.fields if f.name not in LATER_COLUMNS]
)

SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("linkedin_url", T.StringType()),
        T.StructField("date_applied", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

POSTING_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

STATUS_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

STAR_TOGGLES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

EDITS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

REFRESH_REQUESTS_SCHEMA = STAR_TOGGLES_SCHEMA
DELETIONS_SCHEMA = STAR_TOGGLES_SCHEMA

TABLE_SCHEMAS = {
    "applications": APPLICATIONS_SCHEMA,
    "legacy_applications": LEGACY_SCHEMA,
    "submissions": SUBMISSIONS_SCHEMA,
    "posting_pages": POSTING_PAGES_SCHEMA,
    "status_changes": STATUS_CHANGES_SCHEMA,
    "star_toggles": STAR_TOGGLES_SCHEMA,
    "edits": EDITS_SCHEMA,
    "refresh_requests": REFRESH_REQUESTS_SCHEMA,
    "deletions": DELETIONS_SCHEMA,
}

# The five kinds of change request, by table, with the name used in reports.
REQUEST_KINDS = {
    "status_changes": "status_change",
    "star_toggles": "star_toggle",
    "edits": "edit",
    "refresh_requests": "refresh",
    "deletions": "deletion",
}
