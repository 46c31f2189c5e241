"""A plain-Python statement of the report rules, used as a brute-force
check of the Spark jobs on small tables.

It follows the written rules step by step, on one envelope body at a time,
with the standard library only; it shares no code with the library.
"""

import base64
import binascii
import json
from datetime import datetime, timedelta

NULL_WORDS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan",
    "null",
}
REQUIRED = ["AGENT_NAME", "DIRECTION", "CONTACT_ID", "HOLD_TIME", "HOLDS"]
SIX = ["AGENT_NAME", "DIRECTION", "MEDIA_TYPE_NAME", "CONTACT_ID", "HOLD_TIME", "HOLDS"]


def scan(body):
    """(is_object, file_name, payload)."""
    try:
        doc = json.loads(body)
    except ValueError:
        return False, None, None
    if not isinstance(doc, dict):
        return False, None, None
    files = doc.get("files")
    if not isinstance(files, dict):
        return True, None, None
    name = files.get("fileName")
    payload = files.get("file")
    return True, name if isinstance(name, str) else None, payload if isinstance(payload, str) else None


def decode(payload):
    """(text, removed, failure) where failure is None, 'bad_base64' or 'bad_utf8'."""
    if payload is None:
        return None, None, "no_file"
    s = payload.replace("\n", "").replace("\r", "")
    try:
        raw = base64.b64decode(s, validate=True)
    except (binascii.Error, ValueError):
        return None, None, "bad_base64"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, None, "bad_utf8"
    if text.startswith("﻿"):
        text = text[1:]
    out, i = [], 0
    while i < len(text):
        if text.startswith("\r\n\r\n", i):
            out.append("\r\n")
            i += 4
        else:
            out.append(text[i])
            i += 1
    text = "".join(out).replace("\r\n", "\n")
    head = text[:-1]
    cut = head.rfind("\n")
    if cut < 0:
        return text, None, None
    return text[:cut], text[cut:], None


def records(text):
    """Records as lists of field values; a field is quoted only when it
    starts with a quote."""
    recs, fields, i, n = [], [], 0, len(text)
    field_start = True
    cur = []
    while i <= n:
        if i == n:
            fields.append("".join(cur))
            recs.append(fields)
            break
        c = text[i]
        if field_start and c == '"':
            i += 1
            while i < n:
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                cur.append(text[i])
                i += 1
            field_start = False
            continue
        field_start = False
        if c == ",":
            fields.append("".join(cur))
            cur = []
            field_start = True
        elif c == "\n":
            fields.append("".join(cur))
            recs.append(fields)
            fields, cur = [], []
            field_start = True
        else:
            cur.append(c)
        i += 1
    return [r for r in recs if r != [""]]


def normalized(name):
    return name.upper().replace(" ", "_")


def is_int(v):
    s = v[1:] if v[:1] in "+-" else v
    return s.isascii() and s.isdigit() and -(2**63) <= int(v) < 2**63


def is_decimal(v):
    s = v[1:] if v[:1] in "+-" else v
    if not s or not s.isascii():
        return False
    whole, _, frac = s.partition(".")
    if "." in s:
        return (whole.isdigit() or whole == "") and (frac.isdigit() or frac == "") and (whole or frac) != ""
    return whole.isdigit()


def nulled(v):
    return None if v is None or v in NULL_WORDS else v


def examine(body):
    """Everything the rules say about one envelope body."""
    is_object, name, payload = scan(body)
    out = {"file_name": name, "payload": payload, "text": None, "removed": None}
    if not is_object:
        out["status"] = "not_json"
        return out
    text, removed, failure = decode(payload)
    out["text"], out["removed"] = text, removed
    if failure:
        out["status"] = failure
        return out
    recs = records(text)
    header = recs[0] if recs else []
    body_recs = recs[1:]
    names = [normalized(h) for h in header]
    out["header"], out["names"], out["records"] = header, names, body_recs
    out["duplicate"] = len(set(names)) < len(names)
    out["long_row"] = any(len(r) > len(header) for r in body_recs)

    def get(r, col):
        if col not in names:
            return None
        i = names.index(col)
        return r[i] if i < len(r) else None

    out["get"] = get
    if any(c not in names for c in REQUIRED):
        out["status"] = "missing_column"
    elif out["duplicate"]:
        out["status"] = "duplicate_column"
    elif out["long_row"]:
        out["status"] = "long_row"
    elif any(nulled(get(r, "MEDIA_TYPE_NAME")) is not None for r in body_recs):
        out["status"] = "media_type_populated"
    elif any(
        (nulled(get(r, "CONTACT_ID")) is not None and not is_int(get(r, "CONTACT_ID")))
        or (nulled(get(r, "HOLDS")) is not None and not is_int(get(r, "HOLDS")))
        or (nulled(get(r, "HOLD_TIME")) is not None and not is_decimal(get(r, "HOLD_TIME")))
        for r in body_recs
    ):
        out["status"] = "bad_value"
    else:
        out["status"] = "ok"
    return out


def report_week(run_ts: datetime) -> str:
    d = run_ts.date()
    days_since_sunday = (d.weekday() + 1) % 7
    return (d - timedelta(days=days_since_sunday + 7)).isoformat()


def second_comma_to_space(name: str) -> str:
    first = name.find(",")
    if first < 0:
        return name
    second = name.find(",", first + 1)
    if second < 0:
        return name
    return name[:second] + " " + name[second + 1:]


def load_rows(run_ts: datetime, body: str):
    """Target rows of one envelope row, as tuples in warehouse column order."""
    e = examine(body)
    if e["status"] != "ok":
        return []
    get = e["get"]
    rows = []
    stamp = run_ts.replace(microsecond=0)
    for r in e["records"]:
        agent = nulled(get(r, "AGENT_NAME"))
        if agent is None:
            continue
        cid, ht, holds = nulled(get(r, "CONTACT_ID")), nulled(get(r, "HOLD_TIME")), nulled(get(r, "HOLDS"))
        rows.append((
            stamp, report_week(run_ts), second_comma_to_space(agent), nulled(get(r, "DIRECTION")), "",
            None if cid is None else int(cid), None if ht is None else float(ht), None if holds is None else int(holds),
        ))
    return rows
