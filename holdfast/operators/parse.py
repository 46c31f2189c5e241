"""Decoding and parsing of CSV reports held inside a column.

A report is one row.  Its CSV text is split into records and fields with
two possessive regular expressions, so that a field is quoted only when it
starts with a double quote, two quotes inside it mean one, and commas and
line feeds inside it are literal.  Records are kept as an array of field
arrays on the report's row: validation that needs every record of a report
(long rows, populated media types, bad values) then runs without a shuffle,
and the records are exploded only at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.text import (
    NULL_WORDS,
    base64_decode,
    footer,
    normalize_newlines,
    unwrapped,
    utf8_bom_decode,
    without_end,
)
from holdfast.operators.materialize import materialize
from holdfast.sources.envelopes import envelope_scan

# One field: a quoted part ("..." with "" for a quote, possibly unclosed)
# followed by any unquoted rest, or an unquoted run.  Possessive quantifiers
# over character classes keep the Java matcher iterative on long values.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"?'
_RECORD = rf'(?:{_QUOTED}[^,\n]*+|[^,\n]*+)(?:,(?:{_QUOTED}[^,\n]*+|[^,\n]*+))*+'
_FIELD = rf'(?<=^|,)(?:{_QUOTED}[^,]*+|[^,]*+)'
_QUOTED_INNER = r'(?s)^"([^"]*+(?:""[^"]*+)*+)'
_QUOTED_REST = r'(?s)^"[^"]*+(?:""[^"]*+)*+"(.*)$'

# The six hold-time columns, in warehouse form, and the five a report must have.
TARGET_COLUMNS = ["AGENT_NAME", "DIRECTION", "MEDIA_TYPE_NAME", "CONTACT_ID", "HOLD_TIME", "HOLDS"]
REQUIRED_COLUMNS = ["AGENT_NAME", "DIRECTION", "CONTACT_ID", "HOLD_TIME", "HOLDS"]

# Value tests.  Integers and decimals are tested untrimmed for loading; type
# inference allows the edge spaces that number parsing skips.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_SPACED_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_SPACED_NUMBER = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
BOOLEAN_WORDS = ["True", "TRUE", "true", "False", "FALSE", "false"]


def unquote(f: Column) -> Column:
    """The value of one raw CSV field: a quoted field loses its quotes and has
    each doubled quote turned into one, with any text after the closing quote
    appended; an unquoted field is kept as it is."""
    inner = F.replace(F.regexp_extract(f, _QUOTED_INNER, 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_extract(f, _QUOTED_REST, 1)
    return F.when(f.startswith('"'), F.concat(inner, rest)).otherwise(f)


def split_fields(record: Column) -> Column:
    """Array of field values of one CSV record."""
    return F.transform(F.regexp_extract_all(record, F.lit(_FIELD), 0), unquote)


def split_records(text: Column) -> Column:
    """Array of non-blank records of a CSV text, split at LF outside quotes."""
    return F.filter(F.regexp_extract_all(text, F.lit(_RECORD), 0), lambda r: r != F.lit(""))


def is_null_word(v: Column) -> Column:
    return v.isNull() | v.isin(NULL_WORDS)


def nulled(v: Column) -> Column:
    """v with null words read as missing."""
    return F.when(~v.isin(NULL_WORDS), v)


def is_bigint_text(v: Column) -> Column:
    return v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull()


def is_decimal_text(v: Column) -> Column:
    return v.rlike(_DECIMAL)


def normalized_name(raw: Column) -> Column:
    """Header name in warehouse form: upper-cased, each space turned into '_'."""
    return F.upper(F.translate(raw, " ", "_"))


def decode_envelopes(envelopes: DataFrame, keep_body: bool = True) -> DataFrame:
    """Adds is_object, file_name, payload_missing, bad_base64, text and
    removed.

    text is the payload with line breaks removed, base64-decoded, decoded as
    strict UTF-8 without one leading byte-order mark, with CRLF normalised and
    the footer line cut; removed is the cut suffix.  text is null when the
    payload is missing, not base64 or not UTF-8; the flags tell which.  Each
    intermediate form (payload, bytes, uncut text) is dropped as soon as the
    next is made, and the body too unless keep_body, so a report's bytes
    are carried once per step.
    """
    scanned = envelope_scan(envelopes)
    keep = [c for c in scanned.columns if c != "payload" and (keep_body or c != "body")]
    # Each step's result is used more than once by the next.
    unwrapped_payload = materialize(scanned, keep, payload_missing=F.col("payload").isNull(), _base64=unwrapped("payload"))
    keep = keep + ["payload_missing"]
    binary = materialize(unwrapped_payload, keep, _bin=base64_decode("_base64"))
    decoded = materialize(binary, keep, bad_base64=F.col("_bin").isNull(), _text=normalize_newlines(utf8_bom_decode("_bin")))
    keep = keep + ["bad_base64"]
    cut = materialize(decoded, [*keep, "_text"], _footer=footer("_text"))
    removed = F.when(F.col("_footer") != "", F.col("_footer"))
    return cut.select(*keep, without_end("_text", "_footer").alias("text"), removed.alias("removed"))


def decoded_text(reports: DataFrame) -> DataFrame:
    """Adds the status columns of decode_envelopes to reports that come as text, so
    that the same parsing and validation apply."""
    return reports.select("*", F.lit(True).alias("is_object"), F.lit(False).alias("payload_missing"), F.lit(False).alias("bad_base64"))


def parse_reports(decoded: DataFrame, keep_text: bool = False, keep_body: bool = False) -> DataFrame:
    """Parses the decoded text of each report row into its header and records.

    Adds has_text, header (raw names, quotes removed), target_names
    (warehouse form) and records (array of raw field arrays after the header,
    before null words).  The payload, and unless asked for the text and the
    body, are dropped after parsing, so that only keys and parsed fields
    travel on.
    """
    dropped = ({"text"} if not keep_text else set()) | ({"body"} if not keep_body else set())
    keep = [c for c in decoded.columns if c not in dropped]
    split = materialize(
        decoded, keep, has_text=F.col("text").isNotNull(), _recs=split_records(F.col("text"))
    )
    keep = keep + ["has_text"]
    # The header and what depends on it alone (warehouse names, the position
    # of each hold-time column) are small and computed once per report, in
    # the same step as the records, so no later step copies the records.
    header = F.get(F.transform(F.slice(F.col("_recs"), 1, 1), split_fields), 0)
    names = F.transform(header, normalized_name)
    positions = F.struct(*[
        (F.coalesce(F.array_position(names, c), F.lit(0)) - 1).cast("int").alias(c) for c in TARGET_COLUMNS
    ])
    return materialize(
        split,
        keep,
        header=header,
        target_names=names,
        column_positions=positions,
        records=F.transform(F.slice(F.col("_recs"), 2, 2147483646), split_fields),
    )


def column_index(name: str) -> Column:
    """0-based index of a hold-time column in the report's header, -1 if
    absent."""
    return F.col("column_positions").getField(name)


def field(record: Column, name: str) -> Column:
    """Raw field of a record under a warehouse-form column name, null when the
    header lacks it or the record is short."""
    return F.get(record, column_index(name))


def classify(parsed: DataFrame) -> DataFrame:
    """Adds status: 'ok', or the first defect that keeps the report out of the
    load, in this order: not_json, no_file, bad_base64, bad_utf8,
    missing_column, duplicate_column, long_row, media_type_populated,
    bad_value.  Also adds the flags duplicate_header and long_row, which
    keep a report's records out of the parsed rows whatever its status."""
    names = F.col("target_names")
    width = F.size(F.col("header"))
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | ~F.coalesce(F.array_contains(names, c), F.lit(False))
    duplicate = F.size(F.array_distinct(names)) < F.size(names)
    long_row = F.exists(F.col("records"), lambda r: F.size(r) > width)
    media = F.exists(F.col("records"), lambda r: ~is_null_word(field(r, "MEDIA_TYPE_NAME")))

    def bad(r):
        def bad_int(v):
            return ~is_null_word(v) & ~is_bigint_text(v)

        t = field(r, "HOLD_TIME")
        return bad_int(field(r, "CONTACT_ID")) | bad_int(field(r, "HOLDS")) | (~is_null_word(t) & ~is_decimal_text(t))

    status = (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("payload_missing"), "no_file")
        .when(F.col("bad_base64"), "bad_base64")
        .when(~F.col("has_text"), "bad_utf8")
        .when(missing, "missing_column")
        .when(F.col("duplicate_header"), "duplicate_column")
        .when(F.col("long_row"), "long_row")
        .when(media, "media_type_populated")
        .when(F.exists(F.col("records"), bad), "bad_value")
        .otherwise("ok")
    )
    flagged = parsed.withColumn("duplicate_header", F.coalesce(duplicate, F.lit(False))).withColumn(
        "long_row", F.coalesce(long_row, F.lit(False))
    )
    return flagged.withColumn("status", status)
