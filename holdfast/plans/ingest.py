"""The weekly ingest over the logs of the reporting API: what fetching each run
gave, and the load of one week's reports into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.text import week_text
from holdfast.plans.diagnostics import with_jobs
from holdfast.plans.hold_time import hold_time_load
from holdfast.plans.jobs import job_outcome
from holdfast.plans.merge import warehouse_append
from holdfast.schemas import ENVELOPES
from holdfast.sources.envelopes import LANDING_KEY, distinct_landings


def logged_fetches(jobs: DataFrame, polls: DataFrame, envelopes: DataFrame, timeout_s: int = 300) -> DataFrame:
    """One row per logged run, with the columns of a fetch: how its job started, what
    the wait loop saw before its deadline, and for a finished job the first download.

    Only keys are joined with the downloads, so bodies move no further than the
    join's own choice by size makes them."""
    waits = job_outcome(polls, timeout_s).select("job_id", "state", "finished", "polls", F.col("outcome_at").alias("last_polled_at"))
    first = envelopes.groupBy("job_id").agg(F.min("landed_at").alias("landed_at"))
    runs = with_jobs(
        jobs.select("report_id", "business_unit", "job_id", "run_ts", F.col("http_status").alias("start_status")),
        waits.join(first, "job_id", "left"),
    )
    facts = runs.select(
        "report_id", "business_unit", "job_id", "run_ts", "start_status", "state", F.coalesce("finished", F.lit(False)).alias("finished"),
        F.coalesce("polls", F.lit(0)).alias("polls"), "last_polled_at", F.when(F.col("finished"), F.col("landed_at")).alias("landed_at"),
    ).checkpoint()
    bodies = distinct_landings(envelopes).select(*LANDING_KEY, "body")
    downloaded = facts.where("landed_at IS NOT NULL").join(bodies, LANDING_KEY)
    return facts.where("landed_at IS NULL").withColumn("body", F.lit(None).cast("string")).unionByName(downloaded)


def weekly_hold_time_ingest(jobs: DataFrame, polls: DataFrame, envelopes: DataFrame, warehouse_path: str, week: str | None = None) -> DataFrame:
    """Loads the reports fetched for one report week (the latest unless given),
    appends them to the warehouse table at warehouse_path and returns the table."""
    week = week or jobs.agg(F.max(week_text(F.col("run_ts")))).first()[0]
    fetched = logged_fetches(jobs.where(week_text(F.col("run_ts")) == week), polls, envelopes)
    landed = fetched.where("body IS NOT NULL").select(*ENVELOPES.names)
    return warehouse_append(hold_time_load(landed), path=warehouse_path)
