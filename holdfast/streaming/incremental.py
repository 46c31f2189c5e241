"""The hold-time load as a stream over a folder of landed envelopes.

The query reads its folder with a declared schema, runs on the availableNow
trigger (all files present, then stop) or on a processing-time trigger, and keeps
its progress in a checkpoint folder, so a restart resumes after the last
committed batch.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.plans.hold_time import LOAD_KIND, conform, write_load
from holdfast.schemas import ENVELOPES, HOLD_TIME_TARGET


def incremental_hold_time_load(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Runs the hold-time load on envelope files as they land in landing_dir.

    The load keeps no state between rows, so each micro-batch is the batch load of
    its new rows.  It decodes them once and writes loadable rows and the quarantine
    to table_dir, under a folder named by checkpoint and batch: a replayed batch
    replaces what it wrote before, and a new checkpoint replaces nothing.  With
    available_now the call returns once every file present has been loaded.
    """
    reader = spark.readStream.schema(ENVELOPES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    origin = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:12]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        write_load(batch, f"{table_dir}/batch={origin}-{batch_id}", mode="overwrite")

    writer = reader.parquet(landing_dir).writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _written(spark: SparkSession, table_dir: str, kind: str, columns: str) -> DataFrame:
    """The quarantine's columns have other names than the target's."""
    return spark.read.schema(f"{columns}, {LOAD_KIND} string").parquet(table_dir).where(F.col(LOAD_KIND) == kind).drop(LOAD_KIND)


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows an incremental load has written so far."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HOLD_TIME_TARGET.fields)
    return conform(_written(spark, table_dir, "load", columns))


def read_quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    """The envelopes that an incremental load has set aside so far."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENVELOPES.fields)
    return _written(spark, table_dir, "quarantine", f"{columns}, status string")
