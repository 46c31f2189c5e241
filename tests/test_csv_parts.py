"""Large plain CSV reports, read in parts, have the records of their whole text."""

import collections
import datetime
import random

import pytest
from pyspark.sql import functions as F

from holdfast.functions.text import normalize_newlines, strip_footer, utf8_bom_decode
from holdfast.operators.parse import split_records
from holdfast.plans.hold_time import read_plain_csv_landing
from holdfast.sources.csv_parts import read_csv_parts

# Pieces of made-up reports, with line breaks inside and outside quotes.
PIECES = ["a", "b,", '"x"', '"x, y"', ",", '"l\nm"', '"q""q"', "\r\n", "\n", "\r\n\r\n", '"\r\n\r\n\r\n"', '5"6', '"open', "é", "\r", '"']


@pytest.fixture
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "400", "spark.sql.files.openCostInBytes": "10"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("part_bytes", [1, 90, 4 << 20])
def test_parts_have_the_records_of_the_whole_text(spark, tmp_path, small_splits, part_bytes):
    draw = random.Random(part_bytes)
    for i in range(50):
        rarely_open = [0.02 if p in ('"', '"open') and i % 2 else 1 for p in PIECES]
        text = 'H1,"H\n2"\r\n' + "".join(draw.choices(PIECES, rarely_open, k=draw.choice([0, 1, 3, 30, 400])))
        (tmp_path / f"{i}.csv").write_bytes((("﻿" if i % 3 else "") + text).encode())
    whole = spark.read.format("binaryFile").load(str(tmp_path)).select(
        F.regexp_extract("path", "([^/]*)$", 1).alias("file_name"),
        strip_footer(normalize_newlines(utf8_bom_decode("content"))).getField("text").alias("text"),
    )
    expected = {r.file_name: r.records for r in whole.select("file_name", split_records(F.col("text")).alias("records")).collect()}
    found, parts = collections.defaultdict(list), collections.Counter()
    for r in read_csv_parts(spark, str(tmp_path), part_bytes).select("file_name", split_records(F.col("text")).alias("records")).collect():
        header, *records = r.records
        assert header == expected[r.file_name][0]
        found[r.file_name] += records
        parts[r.file_name] += 1
    assert {f: sorted(r) for f, r in found.items()} == {f: sorted(r[1:]) for f, r in expected.items()}
    assert max(parts.values()) > 3, "several rows hold one file"


def test_a_defect_in_one_part_refuses_the_file(spark, tmp_path, small_splits):
    header = "Agent Name,Direction,Contact ID,Hold Time,Holds\r\n"
    rows = "".join(f'"Doe, {i}",In,{i},1.5,1\r\n' for i in range(60))
    (tmp_path / "good.csv").write_text(header + rows + "Total,60\r\n", newline="")
    (tmp_path / "bad.csv").write_text(header + rows + '"Doe, Jo",In,1,"1:30",1\r\nTotal,61\r\n', newline="")
    (tmp_path / "unlisted.csv").write_text(header + rows, newline="")
    run = datetime.datetime(2024, 5, 6, 6)
    manifest = spark.createDataFrame([("good.csv", "1", run), ("bad.csv", "2", run)], "file_name string, job_id string, run_ts timestamp_ntz")
    manifest.write.parquet(f"{tmp_path}/manifest")
    loaded = read_plain_csv_landing(spark, f"{tmp_path}/*.csv", f"{tmp_path}/manifest").collect()
    assert sorted(r.CONTACT_ID for r in loaded) == list(range(60))
    assert {(r.REPORT_START_DATE, r.HOLD_TIME) for r in loaded} == {("2024-04-28", 1.5)}
