"""Archive files and envelope checks on made-up envelopes, with results written
out by hand."""

import base64
import datetime as dt
import json
import time
import uuid
from pathlib import Path

from holdfast.plans import archive, diagnostics
from holdfast.schemas import ENVELOPES

RUN = dt.datetime(2024, 1, 8, 6)
GOOD = "Agent Name,Direction,Contact ID,Hold Time,Holds,Team Name\r\n\"Lee, Ann\",In,61000183242,1.5,1,\r\n\"Roe, Bo\",Out,,20000000,2,\r\nTotal,,,,,\r\n"
WEEKLY = "Report_Start_Date,Agent_Name,Direction,Contact_ID,Hold_Time,Holds\n2023-12-31,\"Lee, Ann\",In,61000183242.0,1.5,1\n2023-12-31,\"Roe, Bo\",Out,,20000000.0,2\n"


def body(csv, name="Hold Time_x.csv"):
    return json.dumps({"files": {"fileName": name, "file": base64.b64encode(csv.encode()).decode()}})


def landing(job, content, unit=1, run=RUN, report="0042"):
    values = {"report_id": report, "business_unit": unit, "job_id": job, "run_ts": run, "landed_at": run + dt.timedelta(hours=1), "body": content}
    return tuple(values[f] for f in ENVELOPES.names)


def test_archive_keeps_every_report_and_the_latest_run(spark):
    older = RUN - dt.timedelta(minutes=5)
    rows = [
        landing("10", body(GOOD)),
        landing("11", body(GOOD.replace("Lee", "Kim")), unit=2),
        landing("12", body(GOOD.replace("Lee", "Poe")), report="0043"),
        landing("13", body(GOOD.replace("20000000,2,", "20000000,2,,9")), unit=3),
    ]
    late = [landing("9", body(GOOD.replace("Lee", "Old")), run=older)]
    expected = {(1, "0042"): WEEKLY, (2, "0042"): WEEKLY.replace("Lee", "Kim"), (1, "0043"): WEEKLY.replace("Lee", "Poe")}
    folder = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    for number, waves in enumerate([[rows + late], [rows, late]]):
        for wave in waves:
            archive.write_archive(archive.archive_files(spark.createDataFrame(wave, ENVELOPES)), f"{folder}/{number}")
        found = archive.read_archive(spark, f"{folder}/{number}").collect()
        assert {(r.business_unit, r.report_id): r.content for r in found} == expected
        assert {r.archive_name for r in found} == {"Hold_Time_2023-12-31.csv"}
        refused = spark.read.parquet(f"{folder}/{number}/refused").collect()
        assert [(str(r.job_id), r.refused) for r in refused] == [("13", "long_row")]


def test_a_rerun_keeps_the_files_and_readers_take_the_newest(spark):
    folder = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    written = []
    for csv in (GOOD.replace("Lee", "Old"), GOOD):
        archive.write_archive(archive.archive_files(spark.createDataFrame([landing("10", body(csv))], ENVELOPES)), folder)
        written.append({r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{folder}/files").select("path").collect()})
        time.sleep(0.05)
    assert written[0] < written[1]
    assert [r.content for r in archive.read_archive(spark, folder).collect()] == [WEEKLY]


def test_mounted_folders_get_the_same_files_and_refused_reports_count_once(spark):
    rows = [
        landing("10", body(GOOD, "Übersicht: 50%_x.csv")),
        landing("11", body(GOOD), report="a/b"),
        landing("12", body(GOOD.replace("20000000,2,", "20000000,2,,9")), unit=3),
        landing("13", body(GOOD.replace("20000000,2,", "20000000,2,,9")), unit=4),
    ]
    base = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    spark.conf.set("fs.viewfs.mounttable.archives.link./in", f"file:{base}")
    name, found = uuid.uuid4().hex, {}
    store, mounted, plain = f"viewfs://archives/in/{name}-store", f"file:{base}/{name}", f"{base}/{name}-plain"
    for folder in (store, mounted, mounted, plain):
        archive.write_archive(archive.archive_files(spark.createDataFrame(rows, ENVELOPES)), folder)
        found[folder] = sorted(map(tuple, archive.read_archive(spark, folder).collect()))
    assert found[store] == found[mounted] == found[plain] and [r[-1] for r in found[mounted]] == [WEEKLY] * 2
    assert len(list(Path(base, name).rglob("*.txt"))) == 4 and not list(Path(base, name, "files").rglob("*.crc"))
    assert {r[1] for r in found[mounted]} == {"0042", "a/b"}
    assert sorted((str(r.job_id), r.refused) for r in archive.read_refused(spark, mounted).collect()) == [("12", "long_row"), ("13", "long_row")]


def test_doubles_are_written_plainly(spark):
    texts = ["2", "61000183242", "0.0005", "1e16", "0.00001", "-12345678.25", "0", "1.5e300"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    expected = ["2.0", "61000183242.0", "0.0005", "1e+16", "1e-05", "-12345678.25", "0.0", "1.5e+300"]
    assert [r[0] for r in df.select(archive.double_text(df.t)).collect()] == expected


def test_each_defect_is_named_and_quarantined(spark):
    spaced = json.loads(body(GOOD))
    spaced["files"]["file"] = spaced["files"]["file"][:8] + "    " + spaced["files"]["file"][8:]
    cases = {
        "ok": body(GOOD), "": "not_json", " ": "not_json", body(GOOD) + " x": "not_json", body(GOOD).replace('"', "'"): "not_json",
        '{"files": {"fileName": "a", "file": 5}}': "no_file", '{"files": {"fileName": "a", "file": {"b": 1}}}': "no_file", '{"files": 7}': "no_file",
        json.dumps(spaced): "bad_base64", body(GOOD.replace(",2,", ',"2\n",')): "bad_value",
    }
    cases = {body(GOOD): "ok"} | {k: v for k, v in cases.items() if k != "ok"}
    rows = [landing(str(i), b) for i, b in enumerate(cases)]
    table = diagnostics.write_validation(spark.createDataFrame(rows, ENVELOPES), f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}")
    found = {int(r.job_id): (r.status, r.body) for r in table.collect()}
    assert [found[i][0] for i in range(len(cases))] == list(cases.values())
    assert [found[i][1] for i in range(1, len(cases))] == list(cases)[1:] and found[0][1] is None
    assert {r.status: (r.envelopes, r.open_jobs) for r in diagnostics.quarantine_summary(table).collect()} == {
        "not_json": (4, 4), "no_file": (3, 3), "bad_base64": (1, 1), "bad_value": (1, 1)
    }
