"""Typed history tables, against the plain-Python model over all archived reports."""

import collections

import duckdb
import pytest

import report_model as model
from holdfast import entrypoints as ep
from holdfast.plans.archive import archived_landings
from holdfast.plans.history import column_types
from holdfast.sources.tables import read_table
from test_diagnostics import inferred_type


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_columns_of_all_reports(spark, request, tables):
    folder = request.getfixturevalue(tables)
    envelopes = {(r.job_id, r.landed_at): r for r in read_table(spark, folder, "envelopes").collect()}
    headless = {r[0] for r in duckdb.sql(f"SELECT report_id FROM '{folder}/report_defs.parquet' WHERE NOT include_headers").fetchall()}
    archived = [tuple(r) for r in ep.hold_time_archive(spark, folder).select("job_id", "landed_at").collect()]
    assert sorted(archived) == sorted(map(tuple, archived_landings(read_table(spark, folder, "envelopes")).collect()))
    values, landings, records = collections.defaultdict(list), collections.Counter(), collections.Counter()
    for key in archived:
        r, e = envelopes[key], model.examine(envelopes[key].body)
        if r.report_id in headless:
            continue
        records[r.report_id] += len(e["records"])
        for name in e["names"]:
            landings[r.report_id, name] += 1
            filled = [model.nulled(e["get"](record, name)) for record in e["records"]]
            values[r.report_id, name] += [v for v in filled if v is not None]
    read = {"bigint": int, "double": float, "boolean": str.lower, "string": str}
    expected = set()
    for (report_id, name), n in landings.items():
        filled = values[report_id, name]
        kind = inferred_type(filled) if filled else None
        distinct = len({read[kind](v) for v in filled})
        expected.add((report_id, name, n, records[report_id], len(filled), kind, distinct))
    found = [tuple(r) for r in ep.report_history_tables(spark, folder).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_types_combine_over_reports(spark):
    # Made-up columns: a has gaps, b mixes numbers, c words, d booleans, e nothing.
    rows = [
        ("1", ["A", "B", "C", "D", "E"], [["5", "1", "x", "True", "NA"], ["", "2", "1", "false", ""]]),
        ("1", ["B", "A"], [[" 1e3 ", "05"], ["7"]]), ("1", ["D"], []), ("2", ["A"], [["true"], ["1"]]),
    ]
    reports = spark.createDataFrame(rows, "report_id string, names array<string>, records array<array<string>>")
    assert {tuple(r) for r in column_types(reports).collect()} == {
        ("1", "A", 2, "bigint"), ("1", "B", 2, "double"), ("1", "C", 1, "string"), ("1", "D", 2, "boolean"), ("1", "E", 1, None), ("2", "A", 1, "string"),
    }
