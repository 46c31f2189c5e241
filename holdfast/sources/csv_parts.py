"""Reading plain CSV reports of any size in parts that parse on their own.

Spark splits a large file into ranges of lines, but a line break inside quotes
doesn't end a record, and whether a range begins inside quotes depends on all text
before it.  Each part therefore notes how it would end if it began outside and if
it began inside quotes.  A running combination of these notes, one small row for
each part, tells where each part really begins.  What belongs to a record of an
earlier part is then moved there.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.text import normalize_newlines, strip_footer

_FIELD = rb'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|(?!")[^,\n]*+)'
_ENDS_IN_QUOTES = re.compile(rb'(?:%b[,\n])*+"[^"]*+(?:""[^"]*+)*+\Z' % _FIELD)
_RECORD = re.compile(rb"((?:%b,)*+%b)\n" % (_FIELD, _FIELD))
_BLANK_LINES = re.compile(rb"(?:\r?\n)*+")

_PART = """file_name string, start long, number int, file_bytes long, text binary, first_record binary,
    open_from_outside boolean, open_from_inside boolean, lead_outside int, lead_inside int"""
_KEY = ["file_name", "start", "number"]


def _part(text: bytes) -> tuple[bytes | None, bool, bool, int, int]:
    """The last five columns of a part: its first record (all of the part if that
    has no end there) if it begins outside quotes, whether it ends inside quotes,
    and how much of it comes before its first record; the latter two for a start
    outside and inside quotes."""
    blank = _BLANK_LINES.match(text).end()
    first = _RECORD.match(text, blank)
    quoted = b'"' + text
    continued = _RECORD.match(quoted)
    lead = _BLANK_LINES.match(quoted, continued.end()).end() - 1 if continued else len(text)
    record = first[1].removesuffix(b"\r") if first else text[blank:] or None
    return record, bool(_ENDS_IN_QUOTES.match(text)), bool(_ENDS_IN_QUOTES.match(quoted)), blank, lead


def _join_lines(part_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Joins consecutive lines of a range into parts."""
        at, number, lines, size = None, 0, [], 0

        def part() -> pa.RecordBatch:
            text = b"\n".join(lines) + b"\n"
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, (at[0], at[1], number, at[2], text, *_part(text))))], schema)

        for batch in batches:
            places = zip(*[batch.column(c).to_pylist() for c in ("file_name", "start", "file_bytes")])
            for place, line in zip(places, batch.column("line").to_pylist()):
                if lines and (place != at or size >= part_bytes):
                    yield part()
                    number, lines, size = number + 1 if place == at else 0, [], 0
                at = place
                lines.append(line)
                size += len(line) + 1
        if lines:
            yield part()

    schema = pa.schema([
        ("file_name", pa.string()), ("start", pa.int64()), ("number", pa.int32()), ("file_bytes", pa.int64()), ("text", pa.binary()),
        ("first_record", pa.binary()), ("open_from_outside", pa.bool_()), ("open_from_inside", pa.bool_()),
        ("lead_outside", pa.int32()), ("lead_inside", pa.int32()),
    ])
    return run


def _places(parts: DataFrame) -> DataFrame:
    """For each part in which a record begins: how many bytes of it belong to an
    earlier part, what later parts add to it, and what it must know of its file."""
    in_file = Window.partitionBy("file_name").orderBy("start", "number")
    before, whole = in_file.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("file_name")
    # A part ends in the same state however it begins, keeps the state or swaps it.
    swaps = (F.col("open_from_outside") & ~F.col("open_from_inside")).cast("int")
    settled = F.when(F.col("open_from_outside") == F.col("open_from_inside"), F.struct(F.col("open_from_outside").cast("int").alias("open"), "swapped"))
    notes = parts.select(
        *_KEY, "file_bytes", "first_record", "open_from_outside", "open_from_inside", F.octet_length("text").alias("bytes"),
        F.substring("text", F.lit(1), F.col("lead_outside")).alias("outside"), F.substring("text", F.lit(1), F.col("lead_inside")).alias("inside"),
    )
    known = notes.withColumn("swapped", F.sum(swaps).over(in_file)).withColumn("last", F.last(settled, ignorenulls=True).over(before))
    since = F.coalesce(F.lag("swapped").over(in_file), F.lit(0)) - F.coalesce("last.swapped", F.lit(0)) + F.coalesce("last.open", F.lit(0))
    lead = known.withColumn("lead", F.when(since % 2 == 1, F.col("inside")).otherwise(F.col("outside")))
    begins = F.octet_length("lead") < F.col("bytes")
    owned = lead.withColumn("begins", begins).withColumn(
        "owner", F.last(F.when(F.col("begins"), F.struct("start", "number")), ignorenulls=True).over(before)
    )
    # Hadoop's line reader skips a byte-order mark and doesn't tell whether the last
    # line is ended; the file's size does.
    missing = F.sum("bytes").over(whole) - F.col("file_bytes")
    own = owned.withColumn("unended", missing.isin(1, -2)).withColumn(
        "is_last", F.max(F.when(F.col("begins"), F.struct("start", "number"))).over(whole) == F.struct("start", "number")
    )
    added = owned.where("octet_length(lead) > 0 AND owner IS NOT NULL").groupBy("file_name", "owner.start", "owner.number").agg(
        F.array_sort(F.collect_list(F.struct(owned.start.alias("at"), owned.number.alias("n"), "lead"))).alias("added")
    )
    joined = F.aggregate("added", F.lit(b""), lambda text, more: F.concat(text, more["lead"]))
    complete = own.where("begins").join(added, _KEY, "left").withColumn("added", F.coalesce(joined, F.lit(b"")))
    is_first = F.col("owner").isNull()
    unfinished = F.octet_length("first_record") == F.col("bytes") - F.octet_length("lead")
    header = F.when(unfinished, F.concat("first_record", "added")).otherwise(F.col("first_record"))
    return complete.select(
        *_KEY, F.octet_length("lead").alias("skipped"), "added", "is_last", "unended", is_first.alias("is_first"),
        F.max(F.when(is_first, header)).over(whole).alias("header"),
    )


def _text(binary: Column) -> Column:
    """Strictly decoded UTF-8 with normalized line ends; null if it is not valid."""
    text = binary.cast("string")
    return normalize_newlines(F.when(F.call_function("is_valid_utf8", text), text))


def read_csv_parts(spark: SparkSession, folder: str, part_bytes: int = 4 << 20) -> DataFrame:
    """The CSV reports in folder as rows (file_name, text) that each hold whole
    records below the report's header.

    Together, a file's rows have the records of its whole text after line ends are
    normalized and the footer is cut.  text is null where it is not valid UTF-8.  A
    record can be longer than part_bytes.  Files without a record give no row.  The
    parts are kept in the session's checkpoint folder, so the files are read once.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.csv").text(folder).select(
        F.regexp_extract("_metadata.file_path", r"([^/]*)$", 1).alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("file_bytes"), F.col("value").cast("binary").alias("line"),
    )
    parts = lines.mapInArrow(_join_lines(part_bytes), _PART).checkpoint()
    placed = parts.select(*_KEY, "text").join(_places(parts), _KEY)
    whole = F.concat(F.substring("text", F.col("skipped") + 1, F.octet_length("text")), F.col("added"))
    ended = F.when(F.col("is_last") & F.col("unended"), F.substring(whole, F.lit(1), F.octet_length(whole) - 1)).otherwise(whole)
    decoded = placed.select("file_name", "is_first", "is_last", _text(F.col("header")).alias("header"), _text(ended).alias("text"))
    cut = strip_footer(F.col("text"))
    # A last part without a line break is the footer itself.
    kept = F.when(~F.col("is_last"), F.col("text")).when(cut.getField("removed").isNull() & ~F.col("is_first"), F.substring("text", 1, 0)).otherwise(cut.getField("text"))
    return decoded.select("file_name", F.when(F.col("is_first"), kept).otherwise(F.concat("header", F.lit("\n"), kept)).alias("text"))
