"""Text, date and name functions of the report decoding chain.

All of them are compositions of built-in expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the report reader treats as missing.  Matching is exact
# and case-sensitive; the empty string is one of them.
NULL_WORDS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan",
    "null",
]

_BOM = "﻿".encode()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unwrapped(c) -> Column:
    """Base64 text without line breaks (76-column wrapping)."""
    c = _col(c)
    # Wrapped payloads are rare; the unwrapping copy is made only for them.
    return F.when(c.rlike("[\r\n]"), F.translate(c, "\r\n", "")).otherwise(c)


def base64_decode(c) -> Column:
    """Strict base64 text in one line to bytes; null for text that is not valid
    padded base64."""
    c = _col(c)
    return F.when((F.octet_length(c) % 4 == 0) & ~c.rlike(r"\s"), F.try_to_binary(c, F.lit("base64")))


def utf8_bom_decode(c) -> Column:
    """Strict UTF-8 decode of a binary column with one leading byte-order mark
    removed; null when the bytes are not valid UTF-8."""
    c = _col(c)
    text = F.when(F.substring(c, 1, 3) == F.lit(_BOM), F.substring(c, F.lit(4), F.octet_length(c))).otherwise(c).cast("string")
    return F.when(F.call_function("is_valid_utf8", text), text)


def normalize_newlines(c) -> Column:
    """One left-to-right pass turning each CRLF CRLF pair into CRLF, then every
    CRLF into LF, so a run of n CRLFs becomes ceil(n/2) LFs; lone CR stays."""
    return F.replace(F.replace(_col(c), F.lit("\r\n\r\n"), F.lit("\r\n")), F.lit("\r\n"), F.lit("\n"))


def footer(c) -> Column:
    """Everything from the last LF before the text's final character; empty when
    there is no such LF."""
    # The last line with its own LF, or without one if it isn't empty.
    return F.regexp_extract(_col(c), r"\n(?:[^\n]*+\n|[^\n]++)\z", 0)


def without_end(c, end) -> Column:
    """A text without the suffix `end`.  Bytes are cut, as finding a character's
    place means counting all before it."""
    kept = F.octet_length(_col(c)) - F.octet_length(_col(end))
    return F.substring(_col(c).cast("binary"), F.lit(1), kept).cast("string")


def strip_footer(c) -> Column:
    """Struct of (text, removed): the text without its footer, and the footer (null
    when there is none and the text stays unchanged)."""
    removed = footer(c)
    return F.struct(without_end(c, removed).alias("text"), F.when(removed != "", removed).alias("removed"))


def previous_week_start(c) -> Column:
    """The latest Sunday on or before the date of c, minus seven days."""
    d = F.to_date(_col(c))
    return F.date_sub(d, F.dayofweek(d) + 6)


def week_text(c) -> Column:
    """previous_week_start as yyyy-MM-dd text."""
    return F.date_format(previous_week_start(c), "yyyy-MM-dd")


def underscore_file_name(c) -> Column:
    """Every space in a file name turned into '_'."""
    return F.translate(_col(c), " ", "_")


def dated_file_name(c, week) -> Column:
    """Replaces the last '_'-separated part of a name with '<week>.csv',
    keeping the parts before it; a name without '_' becomes '<week>.csv'."""
    return F.concat(
        F.regexp_extract(_col(c), r"(?s)^(.*_)", 1),
        _col(week),
        F.lit(".csv"),
    )


def replace_second_comma(c) -> Column:
    """Replaces the second comma, counting from the left, with one space;
    everything else, spaces and further commas included, is kept."""
    return F.regexp_replace(_col(c), r"^([^,]*,[^,]*),", "$1 ")


def null_word(c) -> Column:
    """c, or null when it is one of NULL_WORDS."""
    c = _col(c)
    return F.when(~c.isin(NULL_WORDS), c)


def seconds_text(c) -> Column:
    """A TIMESTAMP_NTZ as yyyy-MM-dd HH:mm:ss text.  Its own text form is used, as
    date_format would shift hours that the session's time zone skips."""
    return F.substring(_col(c).cast("string"), 1, 19)


def whole_seconds(c) -> Column:
    """A TIMESTAMP_NTZ truncated to whole seconds, in any session time zone."""
    return seconds_text(c).cast("timestamp_ntz")


def week_range(first_week: date, last_week: date) -> tuple[datetime, datetime]:
    """The inverse of previous_week_start: the times, from the first and before the
    second, whose week lies between first_week and last_week, both included."""
    sunday_after = first_week + timedelta(days=-first_week.isoweekday() % 7)
    sunday_before = last_week - timedelta(days=last_week.isoweekday() % 7)
    return (
        datetime.combine(sunday_after + timedelta(days=7), time()),
        datetime.combine(sunday_before + timedelta(days=14), time()),
    )
