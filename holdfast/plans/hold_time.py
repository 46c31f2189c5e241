"""The hold-time load: landed envelopes to the warehouse's eight columns.

The whole chain is narrow: scan, decode, parse, validate, explode and cast
run in one stage per input split, with no shuffle and no Python.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.text import replace_second_comma, week_range, week_text, whole_seconds
from holdfast.operators.parse import classify, decode_envelopes, decoded_text, field, nulled, parse_reports
from holdfast.schemas import HOLD_TIME_TARGET
from holdfast.sources.csv_parts import read_csv_parts

ENVELOPE_KEYS = ["report_id", "business_unit", "job_id", "run_ts", "landed_at"]


def validated_reports(envelopes: DataFrame, keep_body: bool = False, keep_text: bool = False) -> DataFrame:
    """Envelope rows with their parsed header, records and status."""
    return classify(
        parse_reports(decode_envelopes(envelopes, keep_body=keep_body), keep_text=keep_text, keep_body=keep_body)
    )


STAMPS = ["_load_date", "_week"]


def stamped(runs: DataFrame) -> DataFrame:
    """Adds the stamps of a run's rows, which depend on its clock reading alone."""
    return runs.withColumns(dict(zip(STAMPS, [whole_seconds("run_ts"), week_text("run_ts")])))


def report_records(reports: DataFrame, extra: list[str] | None = None, keep_empty: bool = False) -> DataFrame:
    """One row per record of each report row, numbered record_no 1, 2, ...,
    with the six hold-time fields as raw text (before null words) under
    lower-case names.  Only keys and the fields cross the explode.  With
    keep_empty, a report without records keeps one row of null fields."""
    if "run_ts" in reports.columns:  # once for a report, not for each record
        reports = stamped(reports)
    keep = [c for c in ENVELOPE_KEYS + STAMPS + ["column_positions"] + (extra or []) if c in reports.columns]
    exploded = reports.select(*keep, F.posexplode_outer("records").alias("_pos", "_r"))
    if not keep_empty:
        exploded = exploded.where(F.col("_r").isNotNull())
    cols = [F.col(c) for c in keep if c != "column_positions"]
    return exploded.select(
        *cols,
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        field(F.col("_r"), "AGENT_NAME").alias("raw_agent_name"),
        field(F.col("_r"), "DIRECTION").alias("raw_direction"),
        field(F.col("_r"), "MEDIA_TYPE_NAME").alias("raw_media_type_name"),
        field(F.col("_r"), "CONTACT_ID").alias("raw_contact_id"),
        field(F.col("_r"), "HOLD_TIME").alias("raw_hold_time"),
        field(F.col("_r"), "HOLDS").alias("raw_holds"),
    )


def target_rows(records: DataFrame) -> DataFrame:
    """Cleans parsed records into the target schema: rows without an agent
    name are dropped, the name's second comma becomes a space, the media type
    is '' and the stamps come from the run's clock reading."""
    agent = nulled(F.col("raw_agent_name"))
    return records.where(agent.isNotNull()).select(*[expr.alias(name) for name, expr in target_rows_columns()])


def split_load(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The load rows of the 'ok' envelopes, and the quarantine: every other
    envelope row with its keys, status and body."""
    reports = validated_reports(envelopes, keep_body=True)
    quarantine = reports.where(F.col("status") != "ok").select(*ENVELOPE_KEYS, "status", "body")
    rows = target_rows(report_records(reports.where(F.col("status") == "ok").drop("body")))
    return rows, quarantine


LOAD_KIND = "kind"


def write_load(envelopes: DataFrame, path: str, mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Runs the load and the quarantine in one pass over the envelopes and
    writes both to path; returns (rows, quarantine) as read back.

    Each report is decoded and validated once: a loadable report yields its
    target rows, any other report a single quarantine row with its keys,
    status and body, and both kinds go to one table partitioned by kind.
    The body travels only on quarantine rows, never on loaded records.
    """
    reports = validated_reports(envelopes, keep_body=True)
    ok = F.col("status") == "ok"
    keys = [c for c in ENVELOPE_KEYS if c in reports.columns]
    prepared = reports.select(
        *keys, "column_positions", "status",
        F.when(~ok, F.col("body")).alias("body"),
        F.when(ok, F.col("records")).alias("records"),
    )
    records = report_records(prepared, extra=["status", "body"], keep_empty=True)
    agent = nulled(F.col("raw_agent_name"))
    kept = records.where((F.col("status") != "ok") | agent.isNotNull())
    is_row = F.col("status") == "ok"
    target = target_rows_columns()
    out = kept.select(
        F.when(is_row, "load").otherwise("quarantine").alias(LOAD_KIND),
        *[F.when(is_row, expr).alias(name) for name, expr in target],
        *keys, "status", "body",
    )
    out.write.mode(mode).partitionBy(LOAD_KIND).parquet(path)
    stored = envelopes.sparkSession.read.schema(out.schema).parquet(path)
    rows = conform(stored.where(F.col(LOAD_KIND) == "load"))
    quarantine = stored.where(F.col(LOAD_KIND) == "quarantine").select(*keys, "status", "body")
    return rows, quarantine


def target_rows_columns() -> list[tuple[str, Column]]:
    """The target columns of one parsed record, by name."""
    agent = nulled(F.col("raw_agent_name"))
    return [
        ("LOAD_DATE", F.col("_load_date")),
        ("REPORT_START_DATE", F.col("_week")),
        ("AGENT_NAME", replace_second_comma(agent)),
        ("DIRECTION", nulled(F.col("raw_direction"))),
        ("MEDIA_TYPE_NAME", F.lit("")),
        ("CONTACT_ID", nulled(F.col("raw_contact_id")).cast("bigint")),
        ("HOLD_TIME", nulled(F.col("raw_hold_time")).cast("double")),
        ("HOLDS", nulled(F.col("raw_holds")).cast("bigint")),
    ]


def hold_time_load(envelopes: DataFrame) -> DataFrame:
    """Cleaned hold-time rows of every loadable envelope row; repeated rows and
    reruns load again.  Columns and types are those of HOLD_TIME_TARGET."""
    rows, _ = split_load(envelopes)
    return conform(rows)


def conform(rows: DataFrame) -> DataFrame:
    """Selects the target columns in order with their declared types."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HOLD_TIME_TARGET.fields])


def hold_time_backfill(envelopes: DataFrame, first_week: str, last_week: str) -> DataFrame:
    """The load rows of report weeks first_week to last_week, both included.

    The week is a function of run_ts alone, so the range becomes bounds on it, which
    the file scan applies: most reports outside them are never read.
    """
    start, end = week_range(date.fromisoformat(first_week), date.fromisoformat(last_week))
    run_ts = F.col("run_ts")
    return hold_time_load(envelopes.where((run_ts >= F.lit(start).cast("timestamp_ntz")) & (run_ts < F.lit(end).cast("timestamp_ntz"))))


def plain_csv_hold_time_load(parts: DataFrame, manifest: DataFrame) -> DataFrame:
    """The hold-time load of reports landed as plain CSV files.

    parts has the files' text as read_csv_parts gives it; manifest maps each file
    name to its job_id and run_ts.  Parts are parsed, validated and cleaned like the
    reports in envelopes, each in its own task; a defect in one part refuses the
    whole file.  Only small columns and loaded rows meet the manifest.
    """
    reports = classify(parse_reports(decoded_text(parts)))
    refused = reports.where(F.col("status") != "ok").select("file_name").distinct()
    chosen = manifest.join(refused, "file_name", "left_anti")
    records = report_records(reports.where(F.col("status") == "ok"), extra=["file_name"])
    return conform(target_rows(records.join(stamped(chosen), "file_name")))


def read_plain_csv_landing(spark: SparkSession, folder: str, manifest_path: str) -> DataFrame:
    """Reads a plain CSV landing folder and its manifest and loads it."""
    manifest = spark.read.parquet(manifest_path).select("file_name", "job_id", "run_ts")
    return plain_csv_hold_time_load(read_csv_parts(spark, folder), manifest)
