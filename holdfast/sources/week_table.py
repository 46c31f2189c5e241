"""A warehouse table on plain files that switches between whole versions.

Rows lie in `<path>/rows/load=<id>/REPORT_START_DATE=<week>`.  A version says which
load each week is read from, and is one small file in `<path>/versions`.  A change
first writes the weeks it replaces as a new load and then adds one such file, so
readers see the table before the change or after it, and a change that fails at
any point leaves the table as it was.  Rows of earlier versions stay on disk for
readers that began with them; the storage's own retention removes them.

One writer at a time may change a table.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.schemas import HOLD_TIME_TARGET

WEEK = "REPORT_START_DATE"
VERSION = f"version long, {WEEK} string, load string"


def _latest(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The number of the current version and the load of each of its weeks."""
    versions = spark.read.schema(VERSION).parquet(f"{path}/versions")
    number = versions.agg(F.max("version")).first()[0]
    return number, {r[WEEK]: r.load for r in versions.where(F.col("version") == number).collect() if r[WEEK] is not None}


def _write(rows: DataFrame, path: str) -> dict[str, str]:
    """Writes rows as a new load.  A large week is spread over several tasks."""
    spark, load = rows.sparkSession, uuid.uuid4().hex
    columns = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HOLD_TIME_TARGET.fields])
    columns.hint("rebalance", WEEK).write.partitionBy(WEEK).parquet(f"{path}/rows/load={load}")
    written = spark.read.schema(HOLD_TIME_TARGET).parquet(f"{path}/rows/load={load}")
    return {r[WEEK]: load for r in written.select(WEEK).distinct().collect()}


def _publish(spark: SparkSession, path: str, number: int, loads: dict[str, str]) -> None:
    # An empty table still needs a version of its own.
    rows = [(number, week, load) for week, load in sorted(loads.items())] or [(number, None, None)]
    spark.createDataFrame(rows, VERSION).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def create_week_table(rows: DataFrame, path: str) -> None:
    """Writes rows with the hold-time columns as the first version of a new table."""
    _publish(rows.sparkSession, path, 1, _write(rows, path))


def replace_weeks(rows: DataFrame, path: str) -> None:
    """Replaces every week that occurs in rows with its rows, all at once.  Other
    weeks are neither read nor written.  rows may come from the table itself."""
    number, loads = _latest(rows.sparkSession, path)
    replaced = _write(rows, path)
    if replaced:
        _publish(rows.sparkSession, path, number + 1, loads | replaced)


def read_week_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as of now; later changes don't affect the result."""
    _, loads = _latest(spark, path)
    if not loads:
        return spark.createDataFrame([], HOLD_TIME_TARGET)
    folders = [f"{path}/rows/load={load}" for load in sorted(set(loads.values()))]
    rows = spark.read.schema(f"{_columns()}, load string").option("basePath", f"{path}/rows").parquet(*folders)
    current = F.concat_ws("/", "load", WEEK).isin([f"{load}/{week}" for week, load in loads.items()])
    return rows.where(current).select(*HOLD_TIME_TARGET.names)


def _columns() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HOLD_TIME_TARGET.fields)
