"""Declared schemas of the raw and curated recruitment tables."""

from __future__ import annotations

from pyspark.sql import types as T

CANDIDATES = T.StructType(
    [
        T.StructField("candidate_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

WORK_EXPERIENCE = T.StructType(
    [
        T.StructField("experience_id", T.LongType()),
        T.StructField("candidate_id", T.LongType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("description", T.StringType()),
    ]
)

EDUCATION = T.StructType(
    [
        T.StructField("education_id", T.LongType()),
        T.StructField("candidate_id", T.LongType()),
        T.StructField("degree", T.StringType()),
        T.StructField("institution", T.StringType()),
        T.StructField("start_year", T.DateType()),
        T.StructField("completion_year", T.DateType()),
    ]
)

APPLICATIONS = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("candidate_id", T.LongType()),
        T.StructField("job_role", T.StringType()),
        T.StructField("application_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "candidates": CANDIDATES,
    "work_experience": WORK_EXPERIENCE,
    "education": EDUCATION,
    "applications": APPLICATIONS,
}

REQUISITIONS = T.StructType(
    [
        T.StructField("requisition_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("job_role", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("openings", T.LongType()),
    ]
)

APPLICATION_REQUISITIONS = T.StructType(
    [T.StructField("application_id", T.LongType()), T.StructField("requisition_id", T.LongType())]
)

STATUS_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("application_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_at", T.DateType()),
    ]
)

APPLICATION_CHANNELS = T.StructType(
    [T.StructField("application_id", T.LongType()), T.StructField("channel", T.StringType())]
)

HIRES = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("started_on", T.DateType()),
        T.StructField("left_on", T.DateType()),
    ]
)

CHANNEL_COSTS = T.StructType(
    [
        T.StructField("cost_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("requisition_id", T.LongType()),
        T.StructField("billed_on", T.DateType()),
        T.StructField("amount_cents", T.LongType()),
    ]
)

# Tables of the hiring process beside the four that curation reads.
HIRING_SCHEMAS: dict[str, T.StructType] = {
    "requisitions": REQUISITIONS,
    "application_requisitions": APPLICATION_REQUISITIONS,
    "status_changes": STATUS_CHANGES,
    "application_channels": APPLICATION_CHANNELS,
    "hires": HIRES,
    "channel_costs": CHANNEL_COSTS,
}

# The key of every raw table is its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

# Tables whose rows point to a candidate through candidate_id.
CHILD_TABLES = ("work_experience", "education", "applications")

# Column sizes declared by the source database, in characters.
VARCHAR_LIMITS: dict[str, dict[str, int]] = {
    "candidates": {
        "full_name": 255,
        "email": 255,
        "phone": 20,
        "address": 255,
        "city": 100,
        "state": 100,
        "postal_code": 20,
        "country": 100,
    },
    "work_experience": {"job_title": 255, "company_name": 255},
    "education": {"degree": 255, "institution": 255},
    "applications": {"job_role": 255, "status": 50},
}

# TEXT columns, limited in UTF-8 bytes.
TEXT_BYTE_LIMITS: dict[str, dict[str, int]] = {"work_experience": {"description": 65535}}

# YEAR columns and the range the source database accepts.
YEAR_COLUMNS: dict[str, tuple[str, ...]] = {"education": ("start_year", "completion_year")}
YEAR_RANGE = (1901, 2155)

WORK_EXPERIENCE_FINAL = T.StructType(
    WORK_EXPERIENCE.fields
    + [
        T.StructField("number_of_years", T.DoubleType()),
        T.StructField("prev_end_date", T.DateType()),
        T.StructField("gap_days_between_jobs", T.IntegerType()),
    ]
)

CANDIDATES_FINAL = T.StructType(
    CANDIDATES.fields
    + [
        T.StructField("total_years_experience", T.DoubleType()),
        T.StructField("current_role", T.StringType()),
        T.StructField("is_currently_employed", T.IntegerType()),
        T.StructField("job_changes", T.LongType()),
        T.StructField("average_time_per_role", T.DoubleType()),
    ]
)

APPLICATIONS_FINAL = T.StructType(
    APPLICATIONS.fields + [T.StructField("days_since_application", T.IntegerType())]
)

EDUCATION_FINAL = T.StructType(
    [
        T.StructField("candidate_id", T.LongType()),
        T.StructField("education_id", T.LongType()),
        T.StructField("degree", T.StringType()),
        T.StructField("institution", T.StringType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("completion_year", T.IntegerType()),
        T.StructField("time_to_degree_completion", T.IntegerType()),
        T.StructField("first_degree_start_year", T.IntegerType()),
        T.StructField("highest_degree_completion_year", T.IntegerType()),
    ]
)

CURATED_SCHEMAS: dict[str, T.StructType] = {
    "work_experience_final": WORK_EXPERIENCE_FINAL,
    "candidates_final": CANDIDATES_FINAL,
    "applications_final": APPLICATIONS_FINAL,
    "education_final": EDUCATION_FINAL,
}
