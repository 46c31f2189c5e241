"""The weekly CSV archive of landed reports.

Each report is archived under a name made from its envelope's file name and
its report week.  The archive keeps the report's own columns, with spaces
in names turned into '_', drops the columns that are empty in every
record, puts Report_Start_Date first, and writes values by the type
inferred for their column.  The file content of a report is built on the
report's own row.  Business units and report templates have folders of their own, so
equal names do not clash; when several jobs of one report map to one name, the
latest run wins, whatever order they are archived in.
"""

import re
import uuid
from collections.abc import Iterator
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.text import dated_file_name, underscore_file_name, week_text
from holdfast.operators.parse import is_null_word
from holdfast.plans.diagnostics import column_stats
from holdfast.plans.hold_time import validated_reports
from holdfast.sources.envelopes import LANDING_KEY, distinct_landings

ARCHIVE_NAME = "archive_name"
ARCHIVE_KEY = ["business_unit", "report_id", ARCHIVE_NAME]


def csv_field(v: Column) -> Column:
    """A value as one CSV field: quoted, with quotes doubled, when it holds a
    comma, a quote, CR or LF."""
    needs = v.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)


def double_text(t: Column) -> Column:
    """A number's shortest decimal that reads back as the same double: 2.0,
    61000183242.0, and an exponent (1e+16, 1e-05) only from 1e16 or below
    0.0001."""
    d = t.try_cast("double")
    short = d.cast("string")
    plain = F.regexp_replace(short.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0*$", "$1")
    digits = F.regexp_replace(F.substring_index(short, "E", 1), r"\.0$", "")
    power = F.substring_index(short, "E", -1).try_cast("int")
    exponent = F.format_string("%s%02d", F.when(power < 0, "-").otherwise("+"), F.abs(power))
    return F.when((d == 0) | ~short.contains("E"), short).when(
        (F.abs(d) >= 1e-4) & (F.abs(d) < 1e16), plain
    ).otherwise(F.concat(digits, F.lit("e"), exponent))


def _format(v: Column, kind: Column) -> Column:
    """A field's text in the archive by its column's inferred type; missing
    values are empty."""
    t = F.trim(v)
    text = (
        F.when(kind == "bigint", t.try_cast("bigint").cast("string"))
        .when(kind == "double", double_text(t))
        .when(kind == "boolean", F.when(F.lower(v) == "true", "True").otherwise("False"))
        .otherwise(v)
    )
    return F.when(is_null_word(v), F.lit("")).otherwise(csv_field(text))


def _named_reports(envelopes: DataFrame) -> DataFrame:
    """Parsed reports with text and a file name, with their archive_name and, if they
    are refused, the reason."""
    reports = validated_reports(distinct_landings(envelopes)).where(F.col("has_text") & F.col("file_name").isNotNull())
    refused = (
        F.when(F.coalesce(F.size("header"), F.lit(0)) < 1, "no_header")
        .when(F.col("duplicate_header"), "duplicate_column")
        .when(F.col("long_row"), "long_row")
    )
    name = dated_file_name(underscore_file_name(F.col("file_name")), week_text(F.col("run_ts")))
    return reports.withColumn(ARCHIVE_NAME, name).withColumn("refused", refused)


def archived_landings(envelopes: DataFrame) -> DataFrame:
    """The landings whose files the archive holds: job_id and landed_at."""
    winner = F.max_by(F.struct(*LANDING_KEY), _order()).alias("winner")
    return _named_reports(envelopes).where("refused IS NULL").groupBy(*ARCHIVE_KEY).agg(winner).select("winner.*")


def archive_files(envelopes: DataFrame) -> DataFrame:
    """One row per report with text and a file name: keys, archive_name and the
    archive file's content, or the reason why it is refused: no_header,
    duplicate_column or long_row."""
    joined = _named_reports(envelopes).withColumn("_week", week_text(F.col("run_ts"))).withColumn("_cols", column_stats())
    kept = F.filter("_cols", lambda c: c.getField("non_null") > 0)

    def line(r: Column) -> Column:
        values = F.transform(
            kept, lambda c: _format(F.get(r, c.getField("position") - 1), c.getField("inferred_type"))
        )
        return F.array_join(F.concat(F.array(F.col("_week")), values), ",", "")

    header_names = F.transform(
        kept, lambda c: csv_field(F.translate(F.get(F.col("header"), c.getField("position") - 1), " ", "_"))
    )
    header = F.array_join(F.concat(F.array(F.lit("Report_Start_Date")), header_names), ",")
    lines = F.array_join(F.concat(F.array(header), F.transform("records", line)), "\n")
    return joined.select(*ARCHIVE_KEY, *LANDING_KEY, "run_ts", "refused", F.when(F.col("refused").isNull(), lines).alias("content"))


def _order() -> Column:
    return F.struct("run_ts", F.col("job_id").try_cast("decimal(38,0)"), "landed_at")


_ESCAPED = re.compile(r"""[\x00-\x1f\x7f-\xff"#%'*/:=?\\{\[\]^]""")


def _put_files(rows: DataFrame, keys: list[str], folder: str) -> None:
    """Writes each row's content as a text file in the folder of its keys, as
    Spark's text writer does, but from plain Python.  On a local or mounted path that
    writer starts several processes for each file, to set its permissions."""
    name = f"part-{uuid.uuid4().hex}.txt"

    def value(v: object) -> str:
        text = "" if v is None else str(v)
        return _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", text) or "__HIVE_DEFAULT_PARTITION__"

    def put(part: Iterator[Row]) -> None:
        for row in part:
            to = Path(folder, *(f"{k}={value(row[k])}" for k in keys))
            to.mkdir(parents=True, exist_ok=True)
            begun = to / f".{uuid.uuid4().hex}"  # readers skip it, also if the task fails
            begun.write_bytes(f"{row.content or ''}\n".encode())
            begun.replace(to / name)

    rows.foreachPartition(put)


def write_archive(files: DataFrame, path: str) -> None:
    """Writes the latest run of each report and name under `<path>/files`, each
    into a folder of its own landing, and the refused reports with their reason
    under `<path>/refused`.  A rerun adds to both; read_archive takes the newest
    files and read_refused each refused report once.

    Tasks put all files in place themselves, also on other stores than mounted ones
    (the second commit algorithm), since the driver would move them one by one."""
    files = files.persist(StorageLevel.DISK_ONLY)
    commit = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    try:
        files.where("refused is not null").drop("content").write.mode("append").options(**commit).parquet(f"{path}/refused")
        latest = files.where("refused is null").groupBy(*ARCHIVE_KEY).agg(F.max_by(F.struct(*LANDING_KEY), _order()).alias("w")).select(*ARCHIVE_KEY, "w.*")
        landing = F.concat_ws("|", F.col("run_ts").cast("string"), "job_id", F.col("landed_at").cast("string"))
        chosen = files.join(latest, [*ARCHIVE_KEY, *LANDING_KEY], "left_semi").select(*ARCHIVE_KEY, landing.alias("landing"), "content")
        keys = [*ARCHIVE_KEY, "landing"]
        # A path without a scheme is on the store that the session's settings name.
        beside = files.sparkSession.read.schema("refused string").parquet(f"{path}/refused").inputFiles()
        if beside and beside[0].startswith("file:"):
            _put_files(chosen, keys, re.sub("^file:/+", "/", f"{path}/files"))
        else:  # the text writer ends the last line
            chosen.write.mode("append").options(**commit).partitionBy(*keys).text(f"{path}/files")
    finally:
        files.unpersist()


def read_refused(spark: SparkSession, path: str) -> DataFrame:
    """The refused reports, one row per landing, with their reason."""
    return spark.read.parquet(f"{path}/refused").dropDuplicates(LANDING_KEY)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive as one row per business unit, report and name: the landing of
    the latest run and its file's full text."""
    kinds = "value string, business_unit bigint, report_id string, archive_name string, landing string"
    part = F.split("landing", r"\|")
    files = spark.read.schema(kinds).text(f"{path}/files", wholetext=True).select(
        *ARCHIVE_KEY, F.get(part, 0).cast("timestamp_ntz").alias("run_ts"), F.get(part, 1).alias("job_id"),
        F.get(part, 2).cast("timestamp_ntz").alias("landed_at"), F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("written"),
    )
    newest = F.struct(_order(), "written")
    latest = files.groupBy(*ARCHIVE_KEY).agg(F.max_by(F.struct("job_id", "landed_at", "content"), newest).alias("w"))
    return latest.select(*ARCHIVE_KEY, "w.*")


def incremental_archive(
    spark: SparkSession, landing_dir: str, path: str, checkpoint_dir: str, files_per_batch: int | None = None
):
    """Archives envelopes as their files land in landing_dir, on the
    availableNow trigger.  Each micro-batch writes the archive files of its
    reports beside those of earlier batches, and readers take the latest run,
    so a late older run replaces nothing; a restart resumes after the last
    committed batch, and a replayed batch adds its files again, of which readers
    take one."""
    from holdfast.schemas import ENVELOPES

    reader = spark.readStream.schema(ENVELOPES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        write_archive(archive_files(batch), path)

    query = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(archive_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
