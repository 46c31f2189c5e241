"""The keyed streams over the poll log, on made-up polls."""

import collections
import datetime
import random
import time

import pytest

from holdfast.plans.jobs import job_outcome, job_state_changes
from holdfast.schemas import JOB_POLLS
from holdfast.streaming import job_state

START = datetime.datetime(2024, 5, 6, 6)


def made_up_polls():
    """Jobs that finish early, late or never; one is polled without a pause."""
    draw, rows = random.Random(4), []
    for job in range(30):
        gap = 0.5 if job == 0 else draw.choice([5, 40, 170])
        finish = draw.choice([3, 9, 2000])
        for seq in range(1, 1500 if job == 0 else draw.randrange(2, 14)):
            state = "Finished" if seq >= finish else draw.choice(["Queued", "Running", None, "finished"])
            at = START + datetime.timedelta(seconds=seq * gap)
            rows += [(str(job), seq, at, 200 if state else 503, state, "", "1001")] * draw.choice([1, 1, 1, 2])
    draw.shuffle(rows)
    return rows


def bag(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("start, read, batch", [
    (job_state.incremental_job_outcomes, lambda *a: job_state.read_job_outcomes(*a).drop("waiting"), job_outcome),
    (job_state.incremental_state_changes, job_state.read_state_changes, job_state_changes),
])
def test_late_and_repeated_polls_give_the_batch_result(spark, tmp_path, start, read, batch):
    rows = made_up_polls()
    for wave in range(3):
        part = spark.createDataFrame(rows[wave::3], JOB_POLLS)
        part.repartition(3).write.mode("append").parquet(f"{tmp_path}/polls")
        start(spark, f"{tmp_path}/polls", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
        seen = spark.createDataFrame([r for w in range(wave + 1) for r in rows[w::3]], JOB_POLLS)
        assert bag(read(spark, f"{tmp_path}/table")) == bag(batch(seen))
    batches = len(list((tmp_path / "table").iterdir()))
    start(spark, f"{tmp_path}/polls", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert len(list((tmp_path / "table").iterdir())) == batches
    # One more poll changes the rows of its own job only.
    spark.createDataFrame([("7", 99, START, 200, "Finished", "", "1001")], JOB_POLLS).write.mode("append").parquet(f"{tmp_path}/polls")
    start(spark, f"{tmp_path}/polls", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert {r.job_id for r in spark.read.parquet(f"{tmp_path}/table/batch={batches}").collect()} == {"7"}


def test_a_timer_ends_the_wait_of_a_silent_job(spark, tmp_path):
    now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    polls = [("1", 1, now, 200, "Running", "", "1001"), ("2", 1, now, 200, "Finished", "", "1001")]
    spark.createDataFrame(polls, JOB_POLLS).coalesce(1).write.parquet(f"{tmp_path}/polls")
    query = job_state.incremental_job_outcomes(
        spark, f"{tmp_path}/polls", f"{tmp_path}/table", f"{tmp_path}/checkpoint", timeout_s=15, every="1 second"
    )
    seen = []
    try:
        for _ in range(120):
            time.sleep(0.5)
            if query.exception() is not None or (tmp_path / "table/batch=0/_SUCCESS").exists():
                found = {r.job_id: (r.state, r.waiting) for r in job_state.read_job_outcomes(spark, f"{tmp_path}/table").collect()}
                seen += [found] if not seen or seen[-1] != found else []
                if not found["1"][1]:
                    break
    finally:
        query.stop()
    assert seen == [{"1": ("Running", True), "2": ("Finished", False)}, {"1": ("Running", False), "2": ("Finished", False)}]
