"""Edge cases of the column functions, on rows built here."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.functions import (
    dated_file_name,
    job_response_fields,
    normalize_newlines,
    previous_week_start,
    replace_second_comma,
    split_url,
    strip_footer,
    underscore_file_name,
)
from holdfast.functions.text import seconds_text, week_range, week_text, whole_seconds
from holdfast.operators.parse import split_fields, split_records
from holdfast.sources.envelopes import envelope_scan


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("a\r\nb", "a\nb"),
    ("a\r\n\r\nb", "a\nb"),
    ("a\r\n\r\n\r\nb", "a\n\nb"),
    ("a\rb", "a\rb"),
    ("", ""),
])
def test_normalize_newlines(spark, text, expected):
    assert one(spark, normalize_newlines, text) == expected


@pytest.mark.parametrize("text,kept,removed", [
    ("h\nr1\nTotal,3\n", "h\nr1", "\nTotal,3\n"),
    ("h\nr1\nr2", "h\nr1", "\nr2"),
    ("h\nr1\n\n", "h\nr1", "\n\n"),
    ("h\nr1\nTotal,3\n\n", "h\nr1\nTotal,3", "\n\n"),
    ("one line", "one line", None),
])
def test_strip_footer(spark, text, kept, removed):
    r = one(spark, strip_footer, text)
    assert (r["text"], r["removed"]) == (kept, removed)


@pytest.mark.parametrize("day,week", [
    ("2024-01-08", "2023-12-31"),
    ("2024-01-07", "2023-12-31"),
    ("2024-01-13", "2023-12-31"),
    ("2024-03-03", "2024-02-25"),
    ("2024-03-02", "2024-02-18"),
])
def test_previous_week_start(spark, day, week):
    got = one(spark, previous_week_start, dt.datetime.fromisoformat(day + "T06:00:00"), "timestamp_ntz")
    assert got.isoformat() == week


@settings(max_examples=30, deadline=None)
@given(st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2100, 1, 1)))
def test_previous_week_start_is_a_sunday_7_to_13_days_back(spark, day):
    got = one(spark, previous_week_start, dt.datetime.combine(day, dt.time(12)), "timestamp_ntz")
    assert got.weekday() == 6 and 7 <= (day - got).days <= 13


@pytest.mark.parametrize("name,expected", [
    ("Roe, Sam", "Roe, Sam"),
    ("Roe, Jr, Sam", "Roe, Jr  Sam"),
    ("a,b,c,d", "a,b c,d"),
    ("plain", "plain"),
    (",,", ", "),
])
def test_replace_second_comma(spark, name, expected):
    assert one(spark, replace_second_comma, name) == expected


@pytest.mark.parametrize("name,expected", [
    ("Hold Time_20240108T060000.csv", "Hold_Time_2023-12-31.csv"),
    ("Export.csv", "2023-12-31.csv"),
    ("a_b_c", "a_b_2023-12-31.csv"),
])
def test_archive_name(spark, name, expected):
    df = spark.createDataFrame([(name,)], "v string")
    got = df.select(dated_file_name(underscore_file_name(F.col("v")), F.lit("2023-12-31")).alias("r")).first()["r"]
    assert got == expected


@pytest.mark.parametrize("url,parts", [
    ("https://files.example:8443/a/b?x=1 2#f", ("https", "files.example:8443", "/a/b?x=1 2#f")),
    ("https://host.example", ("https", "host.example", "")),
    ("no scheme here", ("", "", "")),
])
def test_split_url(spark, url, parts):
    r = one(spark, split_url, url)
    assert (r["protocol"], r["domain"], r["path"]) == parts


def test_split_records_and_fields(spark):
    # A made-up report with a quoted comma, a doubled quote and a quoted line break.
    text = 'Agent Name,Holds\n"Roe, Sam",1\n\n"Say ""hi""\nthere",2\nx"y,3'
    df = spark.createDataFrame([(text,)], "t string")
    recs = df.select(F.transform(split_records(F.col("t")), split_fields).alias("r")).first()["r"]
    assert recs == [["Agent Name", "Holds"], ["Roe, Sam", "1"], ['Say "hi"\nthere', "2"], ['x"y', "3"]]


def test_only_whole_json_objects_are_read(spark):
    good = '{"files": {"fileName": "a b", "file": "eA=="}}'
    # Made-up bodies: (is_object, file name, payload) of each.
    bodies = {
        good: (True, "a b", "eA=="),
        f" {good}\n": (True, "a b", "eA=="),
        '{"files": {"fileName": 5, "file": "x"}, "note": {"fileName": "other"}}': (True, None, "x"),
        '{"files": {"file\\u004eame": "escaped", "file": {"a": "b"}}}': (True, "escaped", None),
        '{"files": null}': (True, None, None), '{"files": "text"}': (True, None, None),
        f"{good}] junk": (False, None, None), f"{good},{good}": (False, None, None), f"{good} {{}}": (False, None, None),
        "{'files': {'fileName': 'a'}}": (False, None, None), f"[{good}]": (False, None, None), "null": (False, None, None), "": (False, None, None),
    }
    found = envelope_scan(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert {r.body: (r.is_object, r.file_name, r.payload) for r in found} == bodies


def test_responses_with_more_than_an_object_have_no_fields(spark):
    good = '{"jobResult": {"jobId": "12", "state": "Finished", "fileName": "", "resultFileURL": null}}'
    rows = spark.createDataFrame([(good,), (good + " x",), (good.replace('"', "'"),)], "r string").select(F.inline(F.array(job_response_fields("r")))).collect()
    assert [tuple(r) for r in rows] == [("12", "Finished", "", None), (None,) * 4, (None,) * 4]


def test_times_do_not_depend_on_the_session_time_zone(spark):
    # New York skips this hour.
    at = dt.datetime(2024, 3, 10, 2, 30, 5, 999)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([(at,)], "t timestamp_ntz").select(whole_seconds("t").alias("whole"), seconds_text("t").alias("text")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.whole == at.replace(microsecond=0) and row.text == "2024-03-10 02:30:05"


def test_week_range_inverts_the_report_week(spark):
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=12 * i) for i in range(120)]
    weeks = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz").select("t", week_text("t").alias("week")).collect()
    for first, last in [("2024-01-07", "2024-01-21"), ("2024-01-08", "2024-01-27"), ("2024-01-08", "2024-01-12"), ("2024-01-14", "2024-01-14")]:
        start, end = week_range(dt.date.fromisoformat(first), dt.date.fromisoformat(last))
        assert [r.t for r in weeks if start <= r.t < end] == [r.t for r in weeks if first <= r.week <= last]
