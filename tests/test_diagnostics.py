"""Report diagnostics and the loads that choose reports, against the plain-Python
model of the report rules."""

import base64
import collections
import datetime as dt
import json
import re

import pytest

import report_model as model
from holdfast.plans import diagnostics, merge
from holdfast.plans.hold_time import hold_time_backfill
from holdfast.schemas import ENVELOPES
from holdfast.sources.tables import read_table


def made_up_landings():
    """Every column type, a doubled header and null words."""
    texts = [
        "Agent Name,Direction,Contact ID,Hold Time,Holds,Team Name,Flag,Rate,Empty\n"
        + "\"Doe, Jo\",In,1,1.5,1,A,True,1e3,\n\"Roe, Al\",,+2,.5, 2,7,false,-3,NA\nN/A,Out,3,4,5,x,TRUE,2.,\nTotal\n",
        "Agent Name,Direction,Contact ID,Hold Time,Holds,holds\n\"Doe, Jo\",NA,1,1.5,,n/a\n\"Doe, Jo\",In,NA,,NULL\nTotal\n",
        "Agent Name,Direction,Contact ID,Hold Time,Holds\nTotal\n",
    ]
    for job, text in enumerate(texts, 10):
        run = dt.datetime(2024, 3, 4 + job, 6, 0, 1, 5)
        doc = json.dumps({"files": {"fileName": "Hold Time_1.csv", "file": base64.b64encode(text.encode()).decode()}})
        yield "0042", 1, str(job), run, run + dt.timedelta(hours=1), doc


@pytest.fixture(scope="module", params=["made up", "small", "odd"])
def landings(spark, request):
    """The envelopes as a table, its rows, and each distinct landing with what the
    model says about it."""
    if request.param == "made up":
        table = spark.createDataFrame(list(made_up_landings()), ENVELOPES)
    else:
        table = read_table(spark, request.getfixturevalue(request.param), "envelopes")
    rows = table.collect()
    distinct = {(r.job_id, r.landed_at): (r, model.examine(r.body)) for r in rows}
    return table, rows, distinct


def bag(rows):
    return collections.Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def with_text(distinct):
    return {key: (r, e) for key, (r, e) in distinct.items() if e["text"] is not None}


def column_values(e, i):
    return [model.nulled(r[i]) if i < len(r) else None for r in e["records"]]


def inferred_type(values):
    filled = [v for v in values if v is not None]
    number = r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *"
    if values and len(filled) == len(values):
        if all(re.fullmatch(r" *[+-]?\d+ *", v) and -(2**63) <= int(v) < 2**63 for v in values):
            return "bigint"
        if all(v in ("True", "TRUE", "true", "False", "FALSE", "false") for v in values):
            return "boolean"
    return "double" if all(re.fullmatch(number, v, re.ASCII) for v in filled) else "string"


def test_column_types_and_empty_columns(landings):
    table, _, distinct = landings
    types, empty = [], []
    for key, (_, e) in with_text(distinct).items():
        for i, name in enumerate(e["header"]):
            values = column_values(e, i)
            filled = sum(v is not None for v in values)
            types.append((*key, i + 1, name, inferred_type(values), filled))
            if not filled:
                empty.append((*key, i + 1, name))
    assert bag(diagnostics.report_column_types(table)) == bag(types)
    assert bag(diagnostics.report_empty_columns(table)) == bag(empty)
    assert len({t[4] for t in types}) >= 2


def test_made_up_columns_have_all_types(spark):
    table = spark.createDataFrame(list(made_up_landings())[:1], ENVELOPES)
    assert [r.inferred_type for r in diagnostics.report_column_types(table).orderBy("position").collect()] == [
        "string", "string", "bigint", "double", "bigint", "string", "boolean", "double", "double",
    ]


def test_headers_and_layouts(landings):
    table, _, distinct = landings
    headers, layouts = [], collections.defaultdict(list)
    for key, (r, e) in with_text(distinct).items():
        headers += [(*key, i + 1, h, h.replace(" ", "_"), model.normalized(h)) for i, h in enumerate(e["header"])]
        layouts[r.report_id, ",".join(e["names"])].append((r.run_ts, r.job_id))
    assert bag(diagnostics.report_headers(table)) == bag(headers)
    expected = [(*k, len({j for _, j in v}), min(v)[0], max(v)[0]) for k, v in layouts.items() if k[1]]
    assert bag(diagnostics.report_schema_drift(table).where("signature != ''")) == bag(expected)


def test_null_words_count_under_every_matching_header(landings):
    table, _, distinct = landings
    expected = collections.Counter()
    for r, e in with_text(distinct).values():
        for i, name in enumerate(e["names"]):
            if name in model.SIX:
                words = [record[i] if i < len(record) else "" for record in e["records"]]
                expected.update((r.report_id, name, w) for w in words if w in model.NULL_WORDS)
    assert bag(diagnostics.null_word_counts(table)) == bag((*k, n) for k, n in expected.items())


def test_records_dropped_rows_and_reconciliation(landings):
    table, _, distinct = landings
    parsed, dropped, sums = [], [], []
    for key, (r, e) in with_text(distinct).items():
        get = e["get"]
        if not e["duplicate"] and not e["long_row"]:
            parsed += [(*key, n, *[model.nulled(get(record, c)) for c in model.SIX]) for n, record in enumerate(e["records"], 1)]
        if e["status"] == "ok":
            nameless = [(n, record) for n, record in enumerate(e["records"], 1) if model.nulled(get(record, "AGENT_NAME")) is None]
            for n, record in nameless:
                contact = model.nulled(get(record, "CONTACT_ID"))
                dropped.append((*key, n, get(record, "AGENT_NAME") or "", None if contact is None else int(contact)))
            total = len(e["records"])
            sums.append((*key, r.report_id, model.report_week(r.run_ts), total, total - len(nameless), len(nameless), e["removed"] is not None))
    assert bag(diagnostics.parsed_rows(table).select("job_id", "landed_at", "record_no", *[c.lower() for c in model.SIX])) == bag(parsed)
    assert bag(diagnostics.dropped_report_rows(table)) == bag(dropped)
    assert bag(diagnostics.load_reconciliation(table)) == bag(sums)


def test_latest_run_of_each_week_is_loaded_once(landings):
    table, _, distinct = landings
    runs = collections.defaultdict(dict)
    for r, e in distinct.values():
        if e["status"] == "ok":
            jobs = runs[r.business_unit, r.report_id, model.report_week(r.run_ts)]
            if r.job_id not in jobs or r.landed_at < jobs[r.job_id].landed_at:
                jobs[r.job_id] = r
    latest = {k: max(jobs.values(), key=lambda r: (r.run_ts, int(r.job_id))) for k, jobs in runs.items()}
    expected = [(*k, r.job_id, r.landed_at, r.run_ts, len(runs[k])) for k, r in latest.items()]
    assert bag(merge.latest_envelope_per_report_week(table)) == bag(expected)
    loaded = [row for r in latest.values() for row in model.load_rows(r.run_ts, r.body)]
    assert bag(merge.dedup_hold_time_load(table)) == bag(loaded)
    names = {row[2] for r, _ in distinct.values() for row in model.load_rows(r.run_ts, r.body)}
    assert {r.repaired_name for r in diagnostics.agent_name_repair(table).collect()} == names


def test_backfill_reads_only_its_weeks(landings, spark, tmp_path, capsys):
    table, rows, _ = landings
    expected = [row for r in rows for row in model.load_rows(r.run_ts, r.body) if "2024-03-03" <= row[1] <= "2024-06-30"]
    assert bag(hold_time_backfill(table, "2024-03-03", "2024-06-30")) == bag(expected)
    table.limit(5).write.parquet(str(tmp_path / "some"))
    hold_time_backfill(spark.read.schema(ENVELOPES).parquet(str(tmp_path / "some")), "2024-03-03", "2024-06-30").explain("formatted")
    pushed = re.search(r"PushedFilters: \[(.*)\]", capsys.readouterr().out)[1]
    assert "GreaterThanOrEqual(run_ts,2024-03-10T00:00)" in pushed and "LessThan(run_ts,2024-07-14T00:00)" in pushed
