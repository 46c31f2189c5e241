"""Job outcomes and state changes kept up to date from the poll log as it grows.

Spark's keyed state holds what later polls can still change, so a micro-batch
reads and writes only the state of its own jobs, never the log so far.  Polls may
come late, repeatedly and in any order; once all have arrived, both tables equal
the batch jobs over the whole log.

Each micro-batch writes its changed rows to a folder of its own, which a replay
overwrites, and readers take the latest version of each row.  A table therefore
belongs to one checkpoint: a new checkpoint needs a new table.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from holdfast.functions.text import seconds_text
from holdfast.plans.jobs import FINISHED
from holdfast.schemas import JOB_POLLS

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

EPOCH = datetime(1970, 1, 1)
OUTCOME = "job_id string, outcome_seq long, outcome_at timestamp_ntz, state string, finished boolean, polls long, waiting boolean"
CHANGE = "job_id string, bucket long, poll_seq long, polled_at_text string, http_status int, state string, is_first boolean, last_state string"


class OutcomeProcessor(StatefulProcessor):
    """Keeps each job's polls of the first timeout_s seconds.

    The deadline counts from the earliest poll, so a late poll can only bring it
    forward: polls behind it are never needed again.  A timer at the deadline ends
    the wait of a job that is not polled any more."""

    def __init__(self, timeout_s: int):
        self.timeout = timeout_s * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.polls = handle.getValueState("polls", "seqs array<long>, micros array<long>, states array<string>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        polls = self._stored()
        polls |= {r.poll_seq: (r.micros, r.state) for r in rows}
        deadline, first = min(at for at, _ in polls.values()) + self.timeout, min(polls)
        polls = {seq: polls[seq] for seq in sorted(polls) if seq == first or polls[seq][0] < deadline}
        self.polls.update((list(polls), [at for at, _ in polls.values()], [state for _, state in polls.values()]))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        outcome = self._outcome(key, polls, deadline, timerValues)
        if outcome.waiting:
            self.handle.registerTimer(deadline // 1000 + 1)
        yield outcome

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        polls = self._stored()
        yield self._outcome(key, polls, min(at for at, _ in polls.values()) + self.timeout, timerValues)

    def close(self) -> None:
        pass

    def _stored(self) -> dict[int, tuple[int, str | None]]:
        if not self.polls.exists():
            return {}
        seqs, micros, states = self.polls.get()
        return dict(zip(seqs, zip(micros, states)))

    def _outcome(self, key, polls: dict[int, tuple[int, str | None]], deadline: int, timerValues) -> Row:
        finished = [seq for seq in polls if polls[seq][1] == FINISHED]
        chosen = min(finished) if finished else max(polls)
        at, state = polls[chosen]
        now = timerValues.getCurrentProcessingTimeInMs() * 1000
        return Row(
            job_id=key[0], outcome_seq=chosen, outcome_at=EPOCH + timedelta(microseconds=at), state=state,
            finished=bool(finished), polls=sum(seq <= chosen for seq in polls), waiting=not finished and now < deadline,
        )


class ChangeProcessor(StatefulProcessor):
    """Keeps the polls of one run of consecutive numbers of a job, and gives its
    first poll, those whose state differs from the poll before, and its last state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.polls = handle.getValueState("polls", "seqs array<long>, times array<string>, codes array<int>, states array<string>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        polls = {p[0]: p for p in zip(*self.polls.get())} if self.polls.exists() else {}
        polls |= {r.poll_seq: (r.poll_seq, r.polled_at_text, r.http_status, r.state) for r in rows}
        ordered = [polls[seq] for seq in sorted(polls)]
        self.polls.update(tuple(map(list, zip(*ordered))))
        for before, (seq, text, code, state) in zip([None, *ordered], ordered):
            if before is None or before[3] != state:
                yield Row(
                    job_id=key[0], bucket=key[1], poll_seq=seq, polled_at_text=text, http_status=code, state=state,
                    is_first=before is None, last_state=ordered[-1][3],
                )

    def close(self) -> None:
        pass


def _micros(at: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), at)


def _before_deadline(timeout_s: int):
    """Drops polls that are behind the deadline by what a task has seen of their
    job, so that a job polled for hours sends only minutes of it to its state."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for polls in batches:
            jobs = polls.groupby("job_id")
            early = polls.micros < jobs.micros.transform("min") + timeout_s * 1_000_000
            yield polls[early | (polls.poll_seq == jobs.poll_seq.transform("min"))]

    return run


def _start(spark: SparkSession, rows: DataFrame, table_dir: str, checkpoint_dir: str, every: str | None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    writer = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    # A query keeps the settings it starts with.  Timers need batches without new
    # rows, which a run over the files at hand must not wait for.
    settings = {PROVIDER: ROCKSDB, EMPTY_BATCHES: str(every is not None).lower()}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    if not every:
        query.awaitTermination()
    return query


def incremental_job_outcomes(
    spark: SparkSession, polls_dir: str, table_dir: str, checkpoint_dir: str, timeout_s: int = 300, every: str | None = None
) -> StreamingQuery:
    """Keeps a table of job outcomes at table_dir up to date as poll files land in
    polls_dir; read it with read_job_outcomes.  The query runs `every` so often, or,
    when that is not given, returns once every file present has been read."""
    polls = spark.readStream.schema(JOB_POLLS).parquet(polls_dir)
    timed = polls.select("job_id", "poll_seq", _micros(F.col("polled_at")).alias("micros"), "state")
    rows = timed.mapInPandas(_before_deadline(timeout_s), timed.schema).groupBy("job_id").transformWithState(
        OutcomeProcessor(timeout_s), OUTCOME, "Update", "ProcessingTime"
    )
    return _start(spark, rows, table_dir, checkpoint_dir, every)


def read_job_outcomes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current outcome of each job.  waiting tells that the job had neither
    finished nor reached its deadline, by a clock in UTC, when it was last seen."""
    versions = spark.read.schema(f"{OUTCOME}, batch long").parquet(table_dir)
    latest = F.max_by(F.struct(*[c for c in versions.columns if c not in ("job_id", "batch")]), "batch")
    return versions.groupBy("job_id").agg(latest.alias("latest")).select("job_id", "latest.*")


def incremental_state_changes(
    spark: SparkSession, polls_dir: str, table_dir: str, checkpoint_dir: str, bucket_size: int = 500, every: str | None = None
) -> StreamingQuery:
    """Keeps a table of job state changes at table_dir up to date as poll files
    land in polls_dir; read it with read_state_changes.  A job's polls are kept in
    buckets of bucket_size consecutive numbers, so a job with very many polls is
    spread over tasks, and a batch rewrites only the buckets it adds to."""
    polls = spark.readStream.schema(JOB_POLLS).parquet(polls_dir)
    keyed = polls.select(
        "job_id", F.floor(F.col("poll_seq") / bucket_size).alias("bucket"), "poll_seq",
        seconds_text("polled_at").alias("polled_at_text"), "http_status", "state",
    )
    rows = keyed.groupBy("job_id", "bucket").transformWithState(ChangeProcessor(), CHANGE, "Update", "None")
    return _start(spark, rows, table_dir, checkpoint_dir, every)


def read_state_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current state changes of each job.  Whether a bucket's first poll is
    one depends on the last state of the bucket before it."""
    versions = spark.read.schema(f"{CHANGE}, batch long").parquet(table_dir)
    latest = versions.groupBy("job_id", "bucket").agg(F.max("batch").alias("batch"))
    current = versions.join(latest, ["job_id", "bucket", "batch"])
    before = F.lag("last_state", 1, "").over(Window.partitionBy("job_id").orderBy("bucket"))
    firsts = current.where("is_first").withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before")))
    changes = ["job_id", "poll_seq", "polled_at_text", "http_status", "state"]
    return current.where("NOT is_first").select(*changes).unionByName(firsts.select(*changes))
