"""Loads that choose envelopes or change the warehouse: the deduplicated
load, the plain append, the idempotent week replacement and the cleanup of
reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.text import week_text
from holdfast.plans.hold_time import conform, hold_time_load, validated_reports
from holdfast.schemas import HOLD_TIME_TARGET
from holdfast.sources.envelopes import LANDING_KEY, distinct_landings, keep_keys
from holdfast.sources.week_table import WEEK, read_week_table, replace_weeks


def job_order(job_id):
    """Sort key that orders digit strings as integers, at any length."""
    digits = F.regexp_replace(job_id, r"^0+(?=.)", "")
    return F.struct(F.length(digits).alias("_len"), digits.alias("_digits"))


def latest_envelope_per_report_week(envelopes: DataFrame) -> DataFrame:
    """One loadable landing per business unit, report and week: that of the
    latest run, ties to the greater job id, at the job's earliest ok landing.

    Validation runs where the rows lie; only keys and times are grouped."""
    ok = validated_reports(envelopes).where(F.col("status") == "ok")
    per_job = ok.groupBy("business_unit", "report_id", "job_id").agg(
        F.min("run_ts").alias("run_ts"), F.min("landed_at").alias("landed_at")
    ).withColumn("report_start_date", week_text(F.col("run_ts")))
    choice = F.struct("job_id", "landed_at", "run_ts")
    order = F.struct(F.col("run_ts"), job_order(F.col("job_id")))
    grouped = per_job.groupBy("business_unit", "report_id", "report_start_date").agg(
        F.max_by(choice, order).alias("_c"), F.count(F.lit(1)).alias("candidate_jobs")
    )
    return grouped.select(
        "business_unit", "report_id", "report_start_date",
        F.col("_c.job_id").alias("job_id"), F.col("_c.landed_at").alias("landed_at"),
        F.col("_c.run_ts").alias("run_ts"), "candidate_jobs",
    )


def dedup_hold_time_load(envelopes: DataFrame) -> DataFrame:
    """The hold-time rows of the chosen landing of each business unit, report
    and week, loaded once however often it landed."""
    chosen = latest_envelope_per_report_week(envelopes).select(*LANDING_KEY)
    return hold_time_load(keep_keys(distinct_landings(envelopes), chosen, LANDING_KEY))


def warehouse_append(rows: DataFrame, format: str = "parquet", path: str | None = None, **options) -> DataFrame:
    """Appends rows to a warehouse table without de-duplication and returns the
    table as read back.  The target is a path or, for a connector, what its options
    name.  They reach the writer and the reader unchanged; nothing truncates the
    table."""
    conform(rows).write.format(format).options(**options).mode("append").save(path)
    reader = rows.sparkSession.read.format(format).options(**options)
    if path is not None:  # connectors know their columns
        reader = reader.schema(HOLD_TIME_TARGET)
    return conform(reader.load(path))


def week_replace_merge(new_rows: DataFrame, path: str) -> DataFrame:
    """Replaces every week present in new_rows in the week table at path with
    new_rows' rows of that week; other weeks are kept.  All weeks switch at once,
    and a rerun with the same rows gives the same table."""
    replace_weeks(conform(new_rows), path)
    return read_week_table(new_rows.sparkSession, path)


def warehouse_rerun_cleanup(spark: SparkSession, path: str) -> DataFrame:
    """Removes the rows that reruns doubled from the week table at path and
    returns the table as read back.

    Of each week and contact, the rows of the latest load stay.  Rows without a
    contact all stay, as nothing shows that two of them are the same.  Only weeks
    that lose rows are written again, so a second run changes nothing."""
    table = read_week_table(spark, path)
    loads = table.where("CONTACT_ID IS NOT NULL").groupBy(WEEK, "CONTACT_ID").agg(
        F.min("LOAD_DATE").alias("first"), F.max("LOAD_DATE").alias("latest")
    )
    doubled = loads.where("first < latest").select(WEEK, "CONTACT_ID", "latest").checkpoint()
    weeks = [r[0] for r in doubled.select(WEEK).distinct().collect()]
    if weeks:
        rows = table.where(F.col(WEEK).isin(weeks)).join(doubled, [WEEK, "CONTACT_ID"], "left")
        replace_weeks(rows.where("latest IS NULL OR LOAD_DATE = latest"), path)
    return read_week_table(spark, path)


WAREHOUSE_RERUN_CLEANUP_SQL = """
SELECT * FROM hold_time_warehouse
QUALIFY CONTACT_ID IS NULL
    OR LOAD_DATE = max(LOAD_DATE) OVER (PARTITION BY REPORT_START_DATE, CONTACT_ID)
"""
