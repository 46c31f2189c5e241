"""The report decoding, validation and load agree with a plain-Python
statement of the rules, envelope by envelope."""

import collections

import duckdb
import pandas as pd
import pytest

import report_model as model
from holdfast import entrypoints as ep


def _envelopes(folder):
    return duckdb.connect().sql(f"SELECT * FROM '{folder}/envelopes.parquet'").df()


def _opt(v, kind):
    return None if pd.isna(v) else kind(v)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_validation_status(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = {(r.job_id, pd.Timestamp(r.landed_at)): model.examine(r.body)["status"] for r in _envelopes(folder).itertuples()}
    got = {(r.job_id, pd.Timestamp(r.landed_at)): r.status for r in ep.envelope_validation(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_hold_time_load_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = collections.Counter()
    for r in _envelopes(folder).itertuples():
        expected.update(model.load_rows(pd.Timestamp(r.run_ts).to_pydatetime(), r.body))
    got = collections.Counter(
        (r.LOAD_DATE, r.REPORT_START_DATE, r.AGENT_NAME, r.DIRECTION, r.MEDIA_TYPE_NAME,
         _opt(r.CONTACT_ID, int), _opt(r.HOLD_TIME, float), _opt(r.HOLDS, int))
        for r in ep.hold_time_load(spark, folder).collect()
    )
    assert got == expected


def test_text_decode(spark, small):
    env = _envelopes(small).drop_duplicates(["job_id", "landed_at"])
    expected = {}
    for r in env.itertuples():
        e = model.examine(r.body)
        expected[(r.job_id, pd.Timestamp(r.landed_at))] = (e["text"], e["removed"])
    got = {(r.job_id, pd.Timestamp(r.landed_at)): (r.text, r.removed) for r in ep.report_text_decode(spark, small).collect()}
    assert got == expected
