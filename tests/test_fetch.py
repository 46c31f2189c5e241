"""Fetching reports from a made-up API, and the same from the API's logs."""

import collections
import datetime as dt
import time

import duckdb
import pytest

from report_model import report_week

from holdfast import entrypoints as ep
from holdfast.schemas import HOLD_TIME_TARGET
from holdfast.sources.report_api import fetch_all, fetch_reports

RUN = dt.datetime(2024, 5, 6, 6)


class MadeUpApi:
    """Reports finish after as many polls as their number says; 7 fails to start,
    8 fails later and 9 never ends."""

    def __init__(self, seconds_a_poll=10):
        self.seconds, self.polls = seconds_a_poll, collections.Counter()

    def start(self, request):
        return {"job_id": None if request["report_id"] == "7" else request["report_id"], "http_status": 202}

    def status(self, job_id):
        self.polls[job_id] += 1
        n = self.polls[job_id]
        state = "Failed" if job_id == "8" and n == 3 else "Finished" if n == int(job_id) and job_id not in "89" else "Running" if n % 2 else None
        return {"polled_at": RUN + dt.timedelta(seconds=self.seconds * n), "state": state, "result_url": f"made-up://{job_id}"}

    def download(self, url):
        return {"landed_at": RUN, "body": url}


def test_reports_are_fetched_on_executors(spark):
    rows = [(str(i), i, "form", RUN) for i in range(1, 10)]
    requests = spark.createDataFrame(rows, "report_id string, business_unit long, form_body string, run_ts timestamp_ntz")
    fetched = fetch_reports(spark, requests, MadeUpApi, {"seconds_a_poll": 60}, pause_s=0.01, requests_per_task=4)
    assert fetched.rdd.getNumPartitions() == 3
    found = {r.report_id: (r.state, r.finished, r.polls, r.body) for r in fetched.collect()}
    expected = {str(i): ("Finished", True, i, f"made-up://{i}") for i in range(1, 6)}
    # The sixth poll comes at the deadline, five minutes after the first.
    expected |= {"6": ("Running", False, 5, None), "7": (None, False, 0, None), "8": ("Failed", False, 3, None), "9": ("Running", False, 5, None)}
    assert found == expected


def test_one_task_waits_for_hundreds_of_reports_with_pauses():
    requests = [{"report_id": "4", "business_unit": i, "run_ts": RUN.isoformat()} for i in range(300)]

    class Timed(MadeUpApi):
        """Each of the 300 runs has a job of its own."""

        times = collections.defaultdict(list)

        def start(self, request):
            return {"job_id": str(request["business_unit"]), "http_status": 202}

        def status(self, job_id):
            self.times[job_id].append(time.monotonic())
            state = "Finished" if len(self.times[job_id]) == 4 else "Queued"
            return {"polled_at": RUN, "state": state, "result_url": job_id}

    began = time.monotonic()
    rows = list(fetch_all(Timed(), requests, 300, 0.1, 0.2))
    assert len(rows) == 300 and all(r[6] for r in rows)
    assert time.monotonic() - began < 10, "one after another, the pauses alone take 150 seconds"
    for times in Timed.times.values():
        assert all(b - a >= pause for a, b, pause in zip(times, times[1:], [0.1, 0.2, 0.2]))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_logged_fetches_follow_the_wait_rule(spark, request, tables):
    folder = request.getfixturevalue(tables)
    outcomes = {r.job_id: r for r in ep.job_outcome(spark, folder).collect()}
    con = duckdb.connect()
    first = dict(con.sql(f"SELECT job_id, (min(landed_at), arg_min(body, landed_at)) FROM '{folder}/envelopes.parquet' GROUP BY 1").fetchall())
    runs = con.sql(f"SELECT job_id, http_status FROM '{folder}/report_jobs.parquet'").fetchall()
    expected = []
    for job_id, http_status in runs:
        wait = outcomes.get(job_id)
        finished = bool(wait and wait.finished)
        landed = first.get(job_id, (None, None)) if finished else (None, None)
        expected.append((job_id, http_status, wait and wait.state, finished, wait.polls if wait else 0, *landed))
    found = [(r.job_id, r.start_status, r.state, r.finished, r.polls, r.landed_at, r.body) for r in ep.report_fetch(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_the_weekly_ingest_adds_the_latest_week(spark, small):
    before = collections.Counter(duckdb.sql(f"SELECT * FROM '{small}/hold_time_warehouse.parquet'").fetchall())
    latest = report_week(duckdb.sql(f"SELECT max(run_ts) FROM '{small}/report_jobs.parquet'").fetchall()[0][0])
    after = ep.weekly_hold_time_ingest(spark, small)
    assert after.schema == HOLD_TIME_TARGET
    rows = collections.Counter(map(tuple, after.collect()))
    added = rows - before
    assert not before - rows and added and {r[1] for r in added} == {latest}
