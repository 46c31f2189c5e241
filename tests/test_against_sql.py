"""Each job with a DuckDB statement returns the same rows as the statement."""

import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast import entrypoints as ep
from holdfast.plans import diagnostics, jobs, warehouse
from holdfast.sources.tables import read_table

TABLES = ["envelopes", "job_polls", "report_jobs", "hold_time_warehouse", "report_defs"]

CASES = {
    "weekly_agent_hold_totals": warehouse.WEEKLY_AGENT_HOLD_TOTALS_SQL,
    "top_hold_agents_per_week": warehouse.TOP_HOLD_AGENTS_PER_WEEK_SQL,
    "agent_hold_trend": warehouse.AGENT_HOLD_TREND_SQL,
    "warehouse_rerun_batches": warehouse.WAREHOUSE_RERUN_BATCHES_SQL,
    "warehouse_exact_duplicates": warehouse.WAREHOUSE_EXACT_DUPLICATES_SQL,
    "warehouse_load_batches": warehouse.WAREHOUSE_LOAD_BATCHES_SQL,
    "repeated_contacts": warehouse.REPEATED_CONTACTS_SQL,
    "agent_seen_range": warehouse.AGENT_SEEN_RANGE_SQL,
    "job_response_fields": jobs.JOB_RESPONSE_FIELDS_SQL,
    "result_url_parts": jobs.RESULT_URL_PARTS_SQL,
    "result_url_hosts": jobs.RESULT_URL_HOSTS_SQL,
    "job_outcome": jobs.JOB_OUTCOME_SQL,
    "job_state_changes": jobs.JOB_STATE_CHANGES_SQL,
    "timeout_sweep": jobs.TIMEOUT_SWEEP_SQL,
    "job_latency": jobs.JOB_LATENCY_SQL,
    "missing_downloads": jobs.MISSING_DOWNLOADS_SQL,
    "failed_job_starts": jobs.FAILED_JOB_STARTS_SQL,
    "poll_http_errors": jobs.POLL_HTTP_ERRORS_SQL,
    "poll_rate_by_job": jobs.POLL_RATE_BY_JOB_SQL,
    "unfinished_jobs": jobs.UNFINISHED_JOBS_SQL,
    "api_error_rates": jobs.API_ERROR_RATES_SQL,
    "job_start_requests": jobs.JOB_START_REQUESTS_SQL,
    "report_week_reruns": jobs.REPORT_WEEK_RERUNS_SQL,
    "missed_weekly_runs": jobs.MISSED_WEEKLY_RUNS_SQL,
    "report_week_stamp": diagnostics.REPORT_WEEK_STAMP_SQL,
    "envelope_scan": diagnostics.ENVELOPE_SCAN_SQL,
    "archive_file_name": diagnostics.ARCHIVE_FILE_NAME_SQL,
    "duplicate_envelopes": diagnostics.DUPLICATE_ENVELOPES_SQL,
    "orphan_envelopes": diagnostics.ORPHAN_ENVELOPES_SQL,
}


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_canon(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    folder = request.getfixturevalue(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name):
    folder, con = tables
    expected = _rows(con.sql(CASES[name]).fetchall())
    got = _rows(tuple(r) for r in getattr(ep, name)(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("bucket_size", [1, 2, 3, 7])
def test_state_changes_do_not_depend_on_buckets(spark, small, bucket_size):
    polls = read_table(spark, small, "job_polls")
    whole = _rows(tuple(r) for r in jobs.job_state_changes(polls).collect())
    assert _rows(tuple(r) for r in jobs.job_state_changes(polls, bucket_size).collect()) == whole


@pytest.mark.parametrize("bucket_size", [1, 3, 50])
def test_job_outcomes_do_not_depend_on_buckets(spark, tables, bucket_size):
    folder, con = tables
    polls = read_table(spark, folder, "job_polls")
    assert _rows(tuple(r) for r in jobs.job_outcome(polls, 300, bucket_size).collect()) == _rows(con.sql(jobs.JOB_OUTCOME_SQL).fetchall())
    finished = con.sql("SELECT job_id, min(polled_at), count(*) FROM (SELECT DISTINCT job_id, poll_seq, polled_at, state, "
                       "min(CASE WHEN state = 'Finished' THEN poll_seq END) OVER (PARTITION BY job_id) AS f FROM job_polls) "
                       "WHERE poll_seq <= f GROUP BY 1").fetchall()
    found = jobs._first_finished(polls, bucket_size).select("job_id", "polls").collect()
    assert _rows(tuple(r) for r in found) == _rows((r[0], r[2]) for r in finished)


def test_a_job_with_most_polls_is_spread_over_tasks(spark):
    # Made-up polls: job 0 has as many as all others together.
    polls = spark.range(40_000).selectExpr("IF(id % 2 = 0, '0', CAST(id % 500 AS STRING)) AS job_id", "id AS poll_seq")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # small partitions would be merged
    spark.conf.set(merging, "false")
    try:
        tasks = jobs.bucketed_polls(polls, 1000).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(merging)
    assert max(r["count"] for r in tasks) < 10_000 and sum(r["count"] for r in tasks) == 40_000
