"""Ready-to-run jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed
Parquet tables (`envelopes.parquet`, `job_polls.parquet`, ...), reads what
it needs with the declared schemas and returns the result as a lazy
DataFrame.  Jobs that write (appends, merges, archives, streams) put their
output under the session's shared checkpoint folder, `spark.checkpoint.dir`,
in a fresh sub-folder per run, and return what they read back.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import diagnostics as diag
from holdfast.plans import hold_time as load
from holdfast.plans import jobs as joblog
from holdfast.plans import history, ingest, merge, recovery
from holdfast.plans import warehouse as wh
from holdfast.sources.tables import read_table
from holdfast.sources.week_table import create_week_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's output under spark.checkpoint.dir.

    The folder is shared storage that every executor can reach; a job never
    falls back to a machine-local temporary folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


# Warehouse analytics


def weekly_agent_hold_totals(spark, tables_dir):
    return wh.weekly_agent_hold_totals(_t(spark, tables_dir, "hold_time_warehouse"))


def top_hold_agents_per_week(spark, tables_dir):
    return wh.top_hold_agents_per_week(_t(spark, tables_dir, "hold_time_warehouse"))


def agent_hold_trend(spark, tables_dir):
    return wh.agent_hold_trend(_t(spark, tables_dir, "hold_time_warehouse"))


def weekly_hold_time_percentiles(spark, tables_dir):
    return wh.weekly_hold_time_percentiles(_t(spark, tables_dir, "hold_time_warehouse"))


def approx_distinct_contacts_per_week(spark, tables_dir):
    return wh.approx_distinct_contacts_per_week(_t(spark, tables_dir, "hold_time_warehouse"))


def warehouse_rerun_batches(spark, tables_dir):
    return wh.warehouse_rerun_batches(_t(spark, tables_dir, "hold_time_warehouse"))


def warehouse_exact_duplicates(spark, tables_dir):
    return wh.warehouse_exact_duplicates(_t(spark, tables_dir, "hold_time_warehouse"))


def warehouse_load_batches(spark, tables_dir):
    return wh.warehouse_load_batches(_t(spark, tables_dir, "hold_time_warehouse"))


def repeated_contacts(spark, tables_dir):
    return wh.repeated_contacts(_t(spark, tables_dir, "hold_time_warehouse"))


def agent_seen_range(spark, tables_dir):
    return wh.agent_seen_range(_t(spark, tables_dir, "hold_time_warehouse"))


def already_loaded_weeks(spark, tables_dir):
    new_rows = load.hold_time_load(_t(spark, tables_dir, "envelopes"))
    return wh.already_loaded_weeks(new_rows, _t(spark, tables_dir, "hold_time_warehouse"))


# Job and poll logs


def job_response_fields(spark, tables_dir):
    return joblog.job_response_fields(_t(spark, tables_dir, "job_polls"))


def result_url_parts(spark, tables_dir):
    return joblog.result_url_parts(_t(spark, tables_dir, "job_polls"))


def result_url_hosts(spark, tables_dir):
    return joblog.result_url_hosts(_t(spark, tables_dir, "job_polls"))


def job_outcome(spark, tables_dir):
    return joblog.job_outcome(_t(spark, tables_dir, "job_polls"), 300)


def job_state_changes(spark, tables_dir):
    return joblog.job_state_changes(_t(spark, tables_dir, "job_polls"))


def timeout_sweep(spark, tables_dir):
    return joblog.timeout_sweep(_t(spark, tables_dir, "job_polls"))


def job_latency(spark, tables_dir):
    return joblog.job_latency(
        _t(spark, tables_dir, "report_jobs"), _t(spark, tables_dir, "job_polls"), _t(spark, tables_dir, "envelopes")
    )


def missing_downloads(spark, tables_dir):
    return joblog.missing_downloads(_t(spark, tables_dir, "job_polls"), _t(spark, tables_dir, "envelopes"))


def failed_job_starts(spark, tables_dir):
    return joblog.failed_job_starts(_t(spark, tables_dir, "report_jobs"))


def poll_http_errors(spark, tables_dir):
    return joblog.poll_http_errors(_t(spark, tables_dir, "job_polls"))


def poll_rate_by_job(spark, tables_dir):
    return joblog.poll_rate_by_job(_t(spark, tables_dir, "job_polls"))


def unfinished_jobs(spark, tables_dir):
    return joblog.unfinished_jobs(_t(spark, tables_dir, "report_jobs"), _t(spark, tables_dir, "job_polls"))


def api_error_rates(spark, tables_dir):
    return joblog.api_error_rates(_t(spark, tables_dir, "report_jobs"), _t(spark, tables_dir, "job_polls"))


def job_start_requests(spark, tables_dir):
    return joblog.job_start_requests(_t(spark, tables_dir, "report_defs"))


def report_week_reruns(spark, tables_dir):
    return joblog.report_week_reruns(_t(spark, tables_dir, "report_jobs"))


def missed_weekly_runs(spark, tables_dir):
    return joblog.missed_weekly_runs(_t(spark, tables_dir, "report_jobs"), _t(spark, tables_dir, "report_defs"))


# Landed reports


def envelope_scan(spark, tables_dir):
    return diag.envelope_fields(_t(spark, tables_dir, "envelopes"))


def report_text_decode(spark, tables_dir):
    return diag.report_text(_t(spark, tables_dir, "envelopes"))


def report_rows_parsed(spark, tables_dir):
    return diag.parsed_rows(_t(spark, tables_dir, "envelopes"))


def envelope_validation(spark, tables_dir):
    """The status of each landing.  The other ones than 'ok' are written to a
    quarantine with their bodies."""
    validated = diag.write_validation(_t(spark, tables_dir, "envelopes"), run_folder(spark, "validation"))
    return validated.select("job_id", "landed_at", "report_id", "status")


def quarantine_summary(spark, tables_dir):
    """What the quarantine holds for each week, status, report and tenant."""
    return diag.quarantine_summary(diag.write_validation(_t(spark, tables_dir, "envelopes"), run_folder(spark, "validation")))


def report_headers(spark, tables_dir):
    return diag.report_headers(_t(spark, tables_dir, "envelopes"))


def report_column_types(spark, tables_dir):
    return diag.report_column_types(_t(spark, tables_dir, "envelopes"))


def report_empty_columns(spark, tables_dir):
    return diag.report_empty_columns(_t(spark, tables_dir, "envelopes"))


def dropped_report_rows(spark, tables_dir):
    return diag.dropped_report_rows(_t(spark, tables_dir, "envelopes"))


def load_reconciliation(spark, tables_dir):
    return diag.load_reconciliation(_t(spark, tables_dir, "envelopes"))


def report_schema_drift(spark, tables_dir):
    return diag.report_schema_drift(_t(spark, tables_dir, "envelopes"))


def report_week_stamp(spark, tables_dir):
    return diag.report_week_stamp(_t(spark, tables_dir, "envelopes"))


def archive_file_name(spark, tables_dir):
    return diag.archive_file_name(_t(spark, tables_dir, "envelopes"))


def archive_name_collisions(spark, tables_dir):
    return diag.archive_name_collisions(_t(spark, tables_dir, "envelopes"))


def null_word_counts(spark, tables_dir):
    return diag.null_word_counts(_t(spark, tables_dir, "envelopes"))


def agent_name_repair(spark, tables_dir):
    return diag.agent_name_repair(_t(spark, tables_dir, "envelopes"))


def agent_name_quality(spark, tables_dir):
    return diag.agent_name_quality(_t(spark, tables_dir, "envelopes"))


def duplicate_envelopes(spark, tables_dir):
    return diag.duplicate_envelopes(_t(spark, tables_dir, "envelopes"))


def report_size_profile(spark, tables_dir):
    return diag.report_size_profile(_t(spark, tables_dir, "envelopes"), _t(spark, tables_dir, "report_defs"))


def latest_envelope_per_report_week(spark, tables_dir):
    return merge.latest_envelope_per_report_week(_t(spark, tables_dir, "envelopes"))


def weekly_run_status(spark, tables_dir):
    return diag.weekly_run_status(
        _t(spark, tables_dir, "report_jobs"), _t(spark, tables_dir, "job_polls"), _t(spark, tables_dir, "envelopes")
    )


def expired_downloads(spark, tables_dir):
    return diag.expired_downloads(
        _t(spark, tables_dir, "envelopes"), _t(spark, tables_dir, "report_jobs"), _t(spark, tables_dir, "report_defs")
    )


def orphan_envelopes(spark, tables_dir):
    return diag.orphan_envelopes(
        _t(spark, tables_dir, "envelopes"), _t(spark, tables_dir, "report_jobs"), _t(spark, tables_dir, "job_polls")
    )


# Faults of the loads


def cross_week_reruns(spark, tables_dir):
    return recovery.cross_week_reruns(_t(spark, tables_dir, "envelopes"))


def lost_last_rows(spark, tables_dir):
    return recovery.lost_last_rows(_t(spark, tables_dir, "envelopes"))


def report_recovery_list(spark, tables_dir):
    return recovery.report_recovery_list(
        *[_t(spark, tables_dir, name) for name in ("report_defs", "report_jobs", "job_polls", "envelopes")]
    )


# Loads


def hold_time_load(spark, tables_dir):
    """The hold-time load; non-ok envelopes go to a quarantine table under
    the run folder."""
    rows, _ = load.write_load(_t(spark, tables_dir, "envelopes"), run_folder(spark, "load"))
    return rows


def hold_time_backfill(spark, tables_dir, first_week: str = "2024-03-03", last_week: str = "2024-06-30"):
    return load.hold_time_backfill(_t(spark, tables_dir, "envelopes"), first_week, last_week)


def dedup_hold_time_load(spark, tables_dir):
    return merge.dedup_hold_time_load(_t(spark, tables_dir, "envelopes"))


def _plain_warehouse_copy(spark: SparkSession, tables_dir: str) -> str:
    table = run_folder(spark, "warehouse")
    _t(spark, tables_dir, "hold_time_warehouse").write.mode("errorifexists").parquet(table)
    return table


def report_fetch(spark, tables_dir):
    return ingest.logged_fetches(*[_t(spark, tables_dir, name) for name in ("report_jobs", "job_polls", "envelopes")])


def weekly_hold_time_ingest(spark, tables_dir):
    """Copies the warehouse into a fresh table and appends the reports of the latest
    week to it, as far as its jobs finished in time."""
    logs = [_t(spark, tables_dir, name) for name in ("report_jobs", "job_polls", "envelopes")]
    return ingest.weekly_hold_time_ingest(*logs, _plain_warehouse_copy(spark, tables_dir))


def warehouse_append(spark, tables_dir):
    """Copies the warehouse into a fresh table, appends the hold-time load to
    it and returns the table as read back."""
    table = _plain_warehouse_copy(spark, tables_dir)
    return merge.warehouse_append(load.hold_time_load(_t(spark, tables_dir, "envelopes")), path=table)


def _warehouse_copy(spark: SparkSession, tables_dir: str) -> str:
    table = run_folder(spark, "warehouse")
    create_week_table(_t(spark, tables_dir, "hold_time_warehouse"), table)
    return table


def week_replace_merge(spark, tables_dir):
    """Copies the warehouse into a fresh week table and replaces the weeks of the
    deduplicated load in it."""
    return merge.week_replace_merge(merge.dedup_hold_time_load(_t(spark, tables_dir, "envelopes")), _warehouse_copy(spark, tables_dir))


def warehouse_rerun_cleanup(spark, tables_dir):
    """Copies the warehouse into a fresh week table and removes the rows that
    reruns doubled from it."""
    return merge.warehouse_rerun_cleanup(spark, _warehouse_copy(spark, tables_dir))


def hold_time_archive(spark, tables_dir):
    """Writes the weekly CSV archive of every landed report to a fresh folder
    and returns it as read back, one row per archive file."""
    from holdfast.plans import archive

    folder = run_folder(spark, "archive")
    archive.write_archive(archive.archive_files(_t(spark, tables_dir, "envelopes")), folder)
    return archive.read_archive(spark, folder)


def report_history_tables(spark, tables_dir):
    """Writes one typed table per report template and returns what each column holds."""
    return history.write_report_tables(
        _t(spark, tables_dir, "envelopes"), _t(spark, tables_dir, "report_defs"), run_folder(spark, "history")
    )
