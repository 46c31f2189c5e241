"""Doubled contacts, lost last rows and missing report weeks, against the
plain-Python model of the report rules and a DuckDB statement."""

import base64
import collections
import datetime as dt
import itertools
import json

import duckdb
import pandas as pd
import pytest

import report_model as model
from holdfast import entrypoints as ep
from holdfast.plans import recovery
from holdfast.schemas import ENVELOPES
from holdfast.sources.tables import read_table


def made_up_landings():
    """One report run in four weeks with overlapping contacts, without a footer."""
    header = "Holds,Agent Name,Direction,Contact ID,Hold Time\r\n"
    runs = [(1, "1", 8, [1, 2, 2, 3]), (1, "2", 15, [2, 3, 4]), (1, "3", 22, [3, None]), (1, "4", 29, [9]), (2, "5", 8, [3]), (1, "6", 8, [4])]
    for unit, job, day, contacts in runs:
        last = {"1": '1,"Roe, Al",In,7,2.5', "2": "Total,,,,", "3": "Report generated", "4": '1,"Two\nlines",In,8,1', "5": '2,N/A,,"5",', "6": "Total,,,,"}[job]
        text = header + "".join(f'1,"Doe, Jo",In,{c or ""},1\r\n' for c in contacts) + last + ("\r\n" if job != "1" else "")
        run = dt.datetime(2024, 1, day, 6)
        doc = json.dumps({"files": {"fileName": "x", "file": base64.b64encode(text.encode()).decode()}})
        yield ("0042", unit, job, run, run + dt.timedelta(hours=1), doc)
        yield ("0042", unit, job, run, run + dt.timedelta(hours=1), doc)


@pytest.fixture(params=["made up", "small", "odd"])
def landings(spark, request):
    """The envelopes as a table and as plain rows."""
    if request.param == "made up":
        table = spark.createDataFrame(list(made_up_landings()), ENVELOPES)
    else:
        table = read_table(spark, request.getfixturevalue(request.param), "envelopes")
    return table, table.collect()


def test_contacts_in_two_weeks(landings):
    table, rows = landings
    contacts = collections.defaultdict(set)
    for r in rows:
        for loaded in model.load_rows(r.run_ts, r.body):
            if loaded[5] is not None:
                contacts[r.business_unit, r.report_id, loaded[1]].add(loaded[5])
    expected = set()
    for a, b in itertools.permutations(contacts, 2):
        if a[:2] == b[:2] and a < b and contacts[a] & contacts[b]:
            expected.add((*a, b[2], len(contacts[a] & contacts[b]), len(contacts[a]), len(contacts[b])))
    found = [tuple(r) for r in recovery.cross_week_reruns(table).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_last_rows_cut_off_as_footers(landings):
    table, rows = landings
    expected = {}
    for r in rows:
        report = model.examine(r.body)
        if report["status"] != "ok" or report["removed"] is None:
            continue
        last = model.records(report["removed"][1:].removesuffix("\n"))
        if last and len(last[0]) == len(report["header"]) and last[0][0] != "Total":
            names = ["AGENT_NAME", "DIRECTION", "CONTACT_ID", "HOLD_TIME", "HOLDS"]
            expected[r.job_id, r.landed_at] = (r.report_id, *[model.nulled(report["get"](last[0], n)) for n in names])
    found = [tuple(r) for r in recovery.lost_last_rows(table).collect()]
    assert {r[:2]: r[2:] for r in found} == expected and len(found) == len(expected)


def test_made_up_faults_are_found(spark):
    table = spark.createDataFrame(list(made_up_landings()), ENVELOPES)
    assert {(r.first_week, r.second_week, r.shared_contacts) for r in recovery.cross_week_reruns(table).collect()} == {
        ("2023-12-31", "2024-01-07", 3), ("2023-12-31", "2024-01-14", 1), ("2024-01-07", "2024-01-14", 1),
    }
    assert {r.job_id: (r.agent_name, r.holds) for r in recovery.lost_last_rows(table).collect()} == {"1": ("Roe, Al", "1"), "5": (None, "2")}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_weeks_without_a_loadable_report(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duckdb.connect()
    for name in ("envelopes", "job_polls", "report_jobs", "report_defs"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    landing_status = con.sql("SELECT DISTINCT job_id, landed_at, body FROM envelopes").df()
    landing_status["status"] = [model.examine(body)["status"] for body in landing_status.pop("body")]
    con.register("landing_status", landing_status)
    expected = [tuple(None if pd.isna(v) else v for v in r) for r in con.sql(recovery.REPORT_RECOVERY_LIST_SQL).fetchall()]
    found = [tuple(r) for r in ep.report_recovery_list(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and found
