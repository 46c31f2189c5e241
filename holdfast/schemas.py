"""Declared schemas of the landed tables and of the hold-time target."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REPORT_DEFS = StructType([
    StructField("report_id", StringType()),
    StructField("report_name", StringType()),
    StructField("category", StringType()),
    StructField("file_type", StringType()),
    StructField("include_headers", BooleanType()),
    StructField("delete_after_days", IntegerType()),
    StructField("timeout_minutes", IntegerType()),
    StructField("active", BooleanType()),
    StructField("created_at", TimestampNTZType()),
])

REPORT_JOBS = StructType([
    StructField("request_id", LongType()),
    StructField("job_id", StringType()),
    StructField("report_id", StringType()),
    StructField("business_unit", LongType()),
    StructField("run_ts", TimestampNTZType()),
    StructField("started_at", TimestampNTZType()),
    StructField("request_body", StringType()),
    StructField("http_status", IntegerType()),
    StructField("response", StringType()),
])

JOB_POLLS = StructType([
    StructField("job_id", StringType()),
    StructField("poll_seq", LongType()),
    StructField("polled_at", TimestampNTZType()),
    StructField("http_status", IntegerType()),
    StructField("state", StringType()),
    StructField("response", StringType()),
    StructField("report_id", StringType()),
])

ENVELOPES = StructType([
    StructField("report_id", StringType()),
    StructField("business_unit", LongType()),
    StructField("job_id", StringType()),
    StructField("run_ts", TimestampNTZType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("body", StringType()),
])

HOLD_TIME_TARGET = StructType([
    StructField("LOAD_DATE", TimestampNTZType()),
    StructField("REPORT_START_DATE", StringType()),
    StructField("AGENT_NAME", StringType()),
    StructField("DIRECTION", StringType()),
    StructField("MEDIA_TYPE_NAME", StringType()),
    StructField("CONTACT_ID", LongType()),
    StructField("HOLD_TIME", DoubleType()),
    StructField("HOLDS", LongType()),
])

TABLES = {
    "report_defs": REPORT_DEFS,
    "report_jobs": REPORT_JOBS,
    "job_polls": JOB_POLLS,
    "envelopes": ENVELOPES,
    "hold_time_warehouse": HOLD_TIME_TARGET,
}
