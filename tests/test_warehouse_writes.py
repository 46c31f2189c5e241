"""Loads into a warehouse that others read, on made-up rows."""

import collections
import datetime
import json

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

from holdfast.plans import merge
from holdfast.schemas import HOLD_TIME_TARGET
from holdfast.sources.week_table import create_week_table, read_week_table, replace_weeks


def row(week, load, agent, contact, hold=1.5):
    return datetime.datetime(2024, 3, load, 6), f"2024-{week}", agent, "Inbound", "", contact, hold, 1


OLD = [
    row("02-04", 1, "Doe, Jo", 1), row("02-04", 1, "Doe, Jo", 1), row("02-04", 1, "Roe, Al", None),
    row("02-04", 2, "Doe, J", 1, None), row("02-04", 2, "Fox, Li", 1), row("02-04", 2, "Roe, Al", None),
    row("02-04", 1, "Doe, Jo", 2), row("02-11", 1, "Doe, Jo", 1), row("02-18", 1, "Doe, Jo", 3), row("02-18", 1, "Doe, Jo", 3),
]


def table(spark, rows):
    return spark.createDataFrame(rows, HOLD_TIME_TARGET)


def bag(rows):
    return collections.Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def test_weeks_are_replaced_all_or_none(spark, tmp_path):
    path = str(tmp_path)
    create_week_table(table(spark, OLD), path)
    before = read_week_table(spark, path)
    assert bag(before) == bag(OLD)
    new = [row("02-04", 9, "New, Al", 7), row("02-25", 9, "New, Al", 8)]
    failing = table(spark, new * 500 + [row("02-11", 9, "bad", 9)]).repartition(8).withColumn(
        "HOLDS", F.when(F.col("AGENT_NAME") == "bad", F.raise_error(F.lit("made-up failure")).cast("long")).otherwise(F.col("HOLDS"))
    )
    with pytest.raises(Exception, match="made-up failure"):
        replace_weeks(failing, path)
    assert bag(read_week_table(spark, path)) == bag(OLD)
    merged = merge.week_replace_merge(table(spark, new), path)
    kept = [r for r in OLD if r[1] != "2024-02-04"]
    assert bag(merged) == bag(kept + new)
    assert bag(merge.week_replace_merge(table(spark, new), path)) == bag(kept + new)
    assert bag(before) == bag(OLD), "a reader keeps the version it began with"
    replace_weeks(table(spark, []), path)
    assert bag(read_week_table(spark, path)) == bag(kept + new)


def test_an_empty_week_table_can_be_filled(spark, tmp_path):
    create_week_table(table(spark, []), str(tmp_path))
    assert read_week_table(spark, str(tmp_path)).count() == 0
    assert bag(merge.week_replace_merge(table(spark, OLD), str(tmp_path))) == bag(OLD)


def test_cleanup_keeps_the_latest_load_of_each_contact(spark, tmp_path):
    create_week_table(table(spark, OLD), str(tmp_path))
    gone = [row("02-04", 1, "Doe, Jo", 1)] * 2
    assert bag(merge.warehouse_rerun_cleanup(spark, str(tmp_path))) == bag(OLD) - bag(gone)
    versions = spark.read.parquet(f"{tmp_path}/versions").distinct().count()
    assert bag(merge.warehouse_rerun_cleanup(spark, str(tmp_path))) == bag(OLD) - bag(gone)
    assert spark.read.parquet(f"{tmp_path}/versions").distinct().count() == versions


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_cleanup_of_the_landed_warehouse_equals_sql(spark, request, tables):
    from holdfast import entrypoints as ep

    folder = request.getfixturevalue(tables)
    sql = merge.WAREHOUSE_RERUN_CLEANUP_SQL.replace("hold_time_warehouse", f"'{folder}/hold_time_warehouse.parquet'")
    assert bag(ep.warehouse_rerun_cleanup(spark, folder)) == bag(duckdb.sql(sql).fetchall())


class Recorder(DataSource, DataSourceReader, DataSourceWriter):
    """A connector that notes the options it gets; it holds one row of its own."""

    def __init__(self, options):
        self.options = options

    @classmethod
    def name(cls):
        return "recorder"

    def schema(self):
        return HOLD_TIME_TARGET

    def reader(self, schema):
        return self

    def writer(self, schema, overwrite):
        assert not overwrite
        return self

    def note(self, what):
        with open(self.options["log"], "a") as log:
            log.write(json.dumps([what, dict(self.options)]) + "\n")

    def read(self, partition):
        self.note("read")
        yield OLD[0]

    def write(self, rows):
        list(rows)
        return WriterCommitMessage()

    def commit(self, messages):
        self.note("write")


def test_a_connector_gets_its_options_and_no_path(spark, tmp_path):
    from pyspark import cloudpickle
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(Recorder)
    options = {"log": str(tmp_path / "log"), "dbtable": "weekly holds", "truncate_table": "off"}
    assert bag(merge.warehouse_append(table(spark, OLD), "recorder", **options)) == bag(OLD[:1])
    noted = [json.loads(line) for line in (tmp_path / "log").read_text().splitlines()]
    assert noted == [["write", options], ["read", options]]
