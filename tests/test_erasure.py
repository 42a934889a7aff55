"""Erasing customers from the tables. All events and customer ids here are made up for the tests."""

import datetime as dt
import json
import re
from pathlib import Path

import pytest
from helpers import records, rows

from vitrine.plans import jobs as plans
from vitrine.sources.tables import TableStore
from vitrine.sources.topic import read_record_stream
from vitrine.streaming import jobs

LISTED = "CUST+7"


def event(number, customer, **more):
    when = f"2025-06-0{1 + number % 3}T10:00:00"
    return json.dumps({"event_id": f"e{number}", "event_type": "sale", "platform": "A", "total": 5.0, "timestamp": when, "customer_id": customer, **more})


PAYLOADS = {
    event(0, LISTED): True,
    event(1, "CUST+70"): False,
    event(2, "XCUST+7"): False,
    event(3, "CUST+8", product_name="for CUST+7!"): True,
    event(4, "éCUST+7"): False,
    '{"broken CUST+7': True,
    "{broken CUST+77": False,
    event(6, LISTED).replace("+", "\\u002b"): True,
    event(7, None): False,
}


@pytest.fixture()
def store(spark, scratch):
    records(spark, [*PAYLOADS, None]).write.parquet(f"{scratch}/in/event_log.parquet")
    store = TableStore(spark, f"{scratch}/tables")
    archive(spark, scratch, store)
    return store


def archive(spark, scratch, store):
    jobs.run_to_end(jobs.start_raw_archive_job(read_record_stream(spark, f"{scratch}/in", "parquet"), store, trigger="availableNow"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_over_a_folder(spark, data_root, folder):
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} tables")
    listed = "CUST+1000042"
    pattern = re.compile(rf"(?<![^\W_]){re.escape(listed)}(?![^\W_])")
    records_before = rows(plans.raw_archive_job(spark, str(data_root / folder)))
    gone = [r["customer_id"] == listed or bool(pattern.search(r["payload"] or "")) for r in records_before]
    expected = [(r["record_id"], r["total"], None if g else r["customer_id"], None if g else r["payload"], g) for r, g in zip(records_before, gone, strict=True)]
    got = [(r["record_id"], r["total"], r["customer_id"], r["payload"], r["erased"]) for r in rows(plans.customer_erasure_job(spark, str(data_root / folder)))]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
