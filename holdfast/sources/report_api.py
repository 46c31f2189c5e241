"""Fetching reports from the reporting API as a Spark data source.

A read with format "report_api" starts one report job per requested
(report, business unit), polls its state until it is Finished, Failed or
Cancelled or the deadline passes, and downloads the finished result file.
A task handles hundreds of requests at once: it keeps their jobs in a queue by
the time of their next poll, so one core waits for all of them, with a pause
between the polls of each.

The API is reached through a transport object, built on the executor from
the JSON in `transport_options` by a class that is either named by import
path in the `transport` option or, through fetch_reports, shipped with
the job.  It has three methods, one for each request the job makes:

- start(request) -> dict with job_id (None when the start failed),
  http_status and the raw response; request holds report_id,
  business_unit, form_body and run_ts;
- status(job_id) -> dict with polled_at (a datetime), http_status, state,
  file_name and result_url;
- download(url) -> dict with landed_at and the envelope body (None when
  the download failed).

A retried task starts its remote jobs again, so land the result once (for
example to a Parquet table) and keep speculation off.
"""

import base64
import heapq
import importlib
import json
import sys
import time
from collections.abc import Generator, Iterator
from datetime import datetime, timedelta

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FETCH_SCHEMA = StructType([
    StructField("report_id", StringType()),
    StructField("business_unit", LongType()),
    StructField("job_id", StringType()),
    StructField("run_ts", TimestampNTZType()),
    StructField("start_status", IntegerType()),
    StructField("state", StringType()),
    StructField("finished", BooleanType()),
    StructField("polls", LongType()),
    StructField("last_polled_at", TimestampNTZType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("body", StringType()),
])

FINAL_STATES = ("Finished", "Failed", "Cancelled")


def _load_transport(o: dict):
    if "transport_class" in o:
        factory = cloudpickle.loads(base64.b64decode(o["transport_class"]))
    else:
        module, _, name = o["transport"].partition(":")
        factory = getattr(importlib.import_module(module), name)
    return factory(**json.loads(o.get("transport_options") or "{}"))


def fetch_one(transport, request: dict, timeout_s: float, pause_s: float, max_pause_s: float) -> Generator[float, None, tuple]:
    """Starts, waits for and downloads one report; yields the seconds to wait before
    each further poll and returns one FETCH_SCHEMA row.

    The deadline counts from the first poll, on the clock the transport
    reports, and a poll counts only strictly before it.  HTTP errors on a
    poll do not end the wait; the pause between polls doubles up to
    max_pause_s.
    """
    run_ts = datetime.fromisoformat(request["run_ts"])
    started = transport.start(request)
    job_id = started.get("job_id")
    base = (request["report_id"], int(request["business_unit"]), job_id, run_ts, started.get("http_status"))
    if job_id is None:
        return base + (None, False, 0, None, None, None)
    polls, state, last, deadline, result = 0, None, None, None, None
    while True:
        status = transport.status(job_id)
        now = status.get("polled_at") or datetime.now()
        if deadline is None:
            deadline = now + timedelta(seconds=timeout_s)
        elif now >= deadline:
            break
        polls, last, result = polls + 1, now, status
        if status.get("state") is not None:
            state = status["state"]
        if status.get("state") in FINAL_STATES:
            break
        yield pause_s
        pause_s = min(pause_s * 2, max_pause_s)
    if result.get("state") != "Finished":
        return base + (state, False, polls, last, None, None)
    landed = transport.download(result.get("result_url"))
    return base + (state, True, polls, last, landed.get("landed_at"), landed.get("body"))


def fetch_all(transport, requests: list[dict], timeout_s: float, pause_s: float, max_pause_s: float) -> Iterator[tuple]:
    """Fetches all requests together; each row comes when its report is there."""
    due = [(0.0, number, fetch_one(transport, r, timeout_s, pause_s, max_pause_s)) for number, r in enumerate(requests)]
    while due:
        at, number, fetch = heapq.heappop(due)
        time.sleep(max(0.0, at - time.monotonic()))
        try:
            heapq.heappush(due, (next(fetch) + time.monotonic(), number, fetch))
        except StopIteration as done:
            yield done.value


class ReportApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        requests, together = json.loads(self.options["requests"]), int(self.options.get("requests_per_task", "200"))
        return [InputPartition(json.dumps(requests[i : i + together])) for i in range(0, len(requests), together)]

    def read(self, partition):
        o = self.options
        limits = [float(o.get(name, default)) for name, default in (("timeout_s", "300"), ("pause_s", "1"), ("max_pause_s", "30"))]
        return fetch_all(_load_transport(o), json.loads(partition.value), *limits)


class ReportApiSource(DataSource):
    """The "report_api" data source: one row per requested report run."""

    @classmethod
    def name(cls):
        return "report_api"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return ReportApiReader(self.options)


def fetch_reports(
    spark: SparkSession,
    requests: DataFrame,
    transport,
    transport_options: dict | None = None,
    timeout_s: float = 300,
    pause_s: float = 1,
    requests_per_task: int = 200,
) -> DataFrame:
    """Fetches one report per row of requests (report_id, business_unit,
    form_body, run_ts).

    transport is the transport class, or its import path as
    "module:Class"; a class is shipped with the job, so executors need not
    have its module installed.  The request list is the control-plane list
    of report templates and tenants to run, one small row each; it is
    handed to the source, which spreads the fetches over executors.  pause_s is
    the first pause between two polls of a report.
    """
    # Ship this module's source and reader classes by value, so executors
    # run them without the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ReportApiSource)
    rows = [
        {"report_id": r.report_id, "business_unit": r.business_unit, "form_body": r.form_body,
         "run_ts": r.run_ts.isoformat()}
        for r in requests.select("report_id", "business_unit", "form_body", "run_ts").toLocalIterator()
    ]
    reader = spark.read.format("report_api")
    if isinstance(transport, str):
        reader = reader.option("transport", transport)
    else:
        cloudpickle.register_pickle_by_value(sys.modules[transport.__module__])
        reader = reader.option("transport_class", base64.b64encode(cloudpickle.dumps(transport)).decode("ascii"))
    return (
        reader
        .option("requests", json.dumps(rows))
        .option("transport_options", json.dumps(transport_options or {}))
        .option("timeout_s", str(timeout_s))
        .option("pause_s", str(pause_s))
        .option("requests_per_task", str(requests_per_task))
        .load()
    )


def landed_envelopes(fetched: DataFrame) -> DataFrame:
    """The downloaded reports of a fetch, in the landed envelope layout."""
    return fetched.where("body IS NOT NULL").select("report_id", "business_unit", "job_id", "run_ts", "landed_at", "body")
