"""Sales facts, restated revenue and the field profile against plain Python versions."""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from helpers import records, rows
from vitrine.plans import jobs, reports

HISTORY = "event_id string, event_ts timestamp, platform string, product_name string, quantity int, total double, customer_id string, event_type string, ingest_date date"
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(data_root, request):
    if not (data_root / request.param).exists():
        pytest.skip(f"no {request.param} tables")
    return str(data_root / request.param)


def known_sales(history, day):
    """The archive merged over all loads up to ``day``."""
    best = {}
    for r in history:
        if r["event_type"] == "sale" and r["total"] is not None and r["ingest_date"] <= day:
            nan = math.isnan(r["total"])
            rank = (r["ingest_date"], nan, 0 if nan else r["total"], r["event_ts"] or dt.datetime.min)
            if r["event_id"] not in best or rank > best[r["event_id"]][0]:
                best[r["event_id"]] = (rank, r)
    return [r for _, r in best.values()]


def test_restatements_follow_every_load(spark, data_dir):
    history = rows(reports.history(spark, data_dir))
    expected, before = [], {}
    for day in sorted({r["ingest_date"] for r in history}):
        now = dict.fromkeys(before, 0)
        for r in known_sales(history, day):
            if r["event_ts"] is not None:
                cents = 0 if not math.isfinite(r["total"]) else round(r["total"] * 100)
                key = (r["event_ts"].date(), r["platform"])
                now[key] = now.get(key, 0) + cents
        expected += [(*k, day, v / 100, None if k not in before else before[k] / 100) for k, v in now.items() if before.get(k) != v]
        before = now
    found = [tuple(r) for r in jobs.revenue_restatement_job(spark, data_dir).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_sales_facts(spark, data_dir):
    catalog = rows(reports.catalog(spark, data_dir))
    history = rows(reports.history(spark, data_dir))
    fields = ["event_id", "timestamp", "platform", "event_type", "product_name", "quantity", "total", "customer_id"]
    topic = rows(reports.events(spark, data_dir, fields, keep=("record_id", "broker_ts")))

    def fold(text):
        return None if text is None else text.strip(" ").lower()

    platforms, products, categories = defaultdict(set), defaultdict(set), defaultdict(set)
    for c in catalog:
        platforms[fold(c["platform"])].add(c["platform"])
        products[fold(c["product_name"])].add(c["product_id"])
        if c["category"] is not None:
            categories[c["product_id"]].add(c["category"])
    chosen = {}
    for r in sorted(topic, key=lambda r: (r["broker_ts"], r["record_id"])):
        if r["event_type"] == "sale" and r["total"] is not None and r["event_id"] is not None:
            chosen.setdefault(r["event_id"], (r["event_time"], r, "topic"))
    for r in known_sales(history, dt.date.max):
        chosen[r["event_id"]] = (r["event_ts"], r, "archive")
    expected = {}
    for event, (time, r, source) in chosen.items():
        if time is None or math.isnan(r["total"]):
            continue
        platform = min(platforms[fold(r["platform"])], default=r["platform"] and r["platform"].strip(" "))
        product = min(products[fold(r["product_name"])], default=None)
        expected[event] = (time, time.date(), platform, product, min(categories[product], default=None), r["total"], source)
    found = rows(jobs.sales_fact_job(spark, data_dir))
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r[c] for c in ("event_time", "sale_date", "platform", "product_id", "category", "total", "source")) == expected[r["event_id"]]


def json_type(value):
    names = {str: "string", bool: "boolean", type(None): "null", int: "number", float: "number", list: "array"}
    return names.get(type(value), "object")


def plain_profile(log):
    """The profile by Python's JSON reader; an object is a tuple of its pairs, repeated names included."""
    found = defaultdict(list)
    for r in log:
        try:
            value = json.loads(r["payload"] or "", object_pairs_hook=tuple)
        except ValueError:
            continue
        if isinstance(value, tuple):
            for key in {(name, json_type(v)) for name, v in value}:
                found[key].append(r["broker_ts"])
    return {k: (len(v), min(v), max(v)) for k, v in found.items()}


def profile(df):
    return {(r["field"], r["json_type"]): (r["records"], r["first_seen"], r["last_seen"]) for r in rows(df)}


def test_field_profile(spark, data_dir):
    found = reports.payload_field_profile(spark, data_dir)
    assert profile(found) == plain_profile(rows(reports.read_records(spark, data_dir)))
