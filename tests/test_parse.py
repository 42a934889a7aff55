"""Event parsing: types, nulls, corrupt flags and event times, against a brute-force reader."""

import datetime as dt
import json
import math
import re

from helpers import records, rows

from vitrine.functions.events import EVENT_FIELDS
from vitrine.operators.events import parse_events, quarantine
from vitrine.sources.topic import read_records

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def expected_time(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:].ljust(6, "0")
    zone = m.group(4) or "Z"
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}" + ("+00:00" if zone == "Z" else zone))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc)


def expected_event(payload):
    """The event fields and corrupt flag a payload should give, read with Python's json module."""
    out = {n: None for n, _ in EVENT_FIELDS}
    if payload is None or payload == "":
        return out, True
    try:
        obj = json.loads(payload)
    except ValueError:
        return out, True
    if not isinstance(obj, dict):
        return out, True
    bad = False
    for name, typ in EVENT_FIELDS:
        v = obj.get(name)
        if v is None:
            continue
        kind = typ.simpleString()
        if kind == "int":
            if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
                out[name] = v
            else:
                bad = True
        elif kind == "double":
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                out[name] = float(v)
            else:
                bad = True
        elif isinstance(v, str):
            out[name] = v
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out[name] = json.dumps(v)
        else:
            bad = True
    return out, bad


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def check_against_brute_force(spark, recs):
    got = {r["record_id"]: r for r in rows(parse_events(recs))}
    mismatches = []
    for rec in recs.select("record_id", "payload").collect():
        exp, bad = expected_event(rec.payload)
        g = got[rec.record_id]
        if g["is_corrupt"] != bad:
            mismatches.append((rec.record_id, "is_corrupt"))
        t = g["event_time"].astimezone(dt.timezone.utc) if g["event_time"] else None
        if t != expected_time(exp["timestamp"]):
            mismatches.append((rec.record_id, "event_time"))
        for name, _ in EVENT_FIELDS:
            if name != "timestamp" and not same(g[name], exp[name]):
                mismatches.append((rec.record_id, name))
    assert mismatches == []


# Deliberately malformed and mistyped payloads, made up for the test.
DIRTY = [
    '{"event_id":"a1","timestamp":"2024-01-01T10:00:01","platform":"P","event_type":"stock_update","product_name":"cable","stock_quantity":9}',
    '{"event_id":"a4","timestamp":"2024-01-01T10:00:04","platform":"P","event_type":"stock_update","stock_quantity":3.7}',
    '{"event_id":"b4","timestamp":"2024-01-01T10:00:07","platform":"P","event_type":"sale","total":"4000.5"}',
    '{"event_id":"n1","timestamp":"2024-01-01T10:00:08Z","event_type":"sale","total":NaN}',
    '{"event_id":"n2","timestamp":"2024-01-01 10:00:08-03:00","event_type":"sale","total":"NaN"}',
    '{"event_id":"q1","quantity":2.0,"stock_quantity":99999999999,"platform":7}',
    '{"event_id":"q2","region":true,"referrer":{"x":[1]},"device_type":[1],"warehouse":"true","category":"[x"}',
    '{"event_id":"q3","product_name":"say \\"region\\": true","total":12}',
    '{"event_id":"t1","timestamp":"31/06/2025 10:15","Total":5}',
    '{"event_id":"t2","timestamp":"2025-06-31T10:00:00"}',
    '[{"event_id":"arr"}]',
    '{"event_id":"trunc", "event',
    "<html><body>502 Bad Gateway</body></html>",
    "",
    None,
    '{"event_id":"u1","product_name":"TV 50\\" \\u00e2  ","timestamp":"2025-06-02T10:00:00.5"}',
]


def test_dirty_payloads_match_brute_force(spark):
    check_against_brute_force(spark, records(spark, DIRTY))


def test_parse_small_table_matches_brute_force(spark, small_dir):
    check_against_brute_force(spark, read_records(spark, small_dir))


def test_narrow_parse_keeps_field_values(spark, small_dir):
    recs = read_records(spark, small_dir)
    full = {r["record_id"]: r for r in rows(parse_events(recs))}
    narrow = rows(parse_events(recs, fields=["total", "timestamp", "event_type"]))
    assert len(narrow) == len(full)
    for r in narrow:
        f = full[r["record_id"]]
        assert same(r["total"], f["total"]) and r["event_time"] == f["event_time"] and r["event_type"] == f["event_type"]


def test_quarantine_reasons(spark):
    payloads = [
        None,
        "",
        "[1, 2]",
        '{"event_id": "x", "event',
        '{"event_id":"b","event_type":"sale","total":"12.5"}',
        '{"event_id":"c","event_type":"sale","timestamp":"N/A"}',
        '{"event_id":"d","timestamp":null}',
        '{"event_id":"e","event_type":"SALE"}',
        '{"event_id":"f","event_type":"view"}',
        '{"event_id":"g","event_type":"sale","total":-5,"timestamp":null}',
    ]
    got = {r["record_id"]: r["reason"] for r in rows(quarantine(records(spark, payloads)))}
    assert got == {
        1: "empty",
        2: "empty",
        3: "not_json",
        4: "not_json",
        5: "bad_type",
        6: "bad_time",
        7: "no_type",
        8: "unknown_type",
        9: "unknown_type",
        10: None,
    }
