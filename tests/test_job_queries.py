"""The job-backed queries against their batch meaning, bounds and round trips."""

import collections
import datetime as dt
import json
import math
from pathlib import Path

import pytest
from helpers import rows
from pyarrow.parquet import ParquetFile

from vitrine.operators.events import parse_events
from vitrine.plans import jobs as runs
from vitrine.plans import reports


@pytest.fixture(scope="module")
def data_dir(small_dir):
    return small_dir


def closed(windows, sales_rows, delay=dt.timedelta(minutes=2)):
    latest = max(r["event_time"] for r in sales_rows if r["event_time"] is not None)
    return {k: v for k, v in windows.items() if k[2] <= latest - delay}


def window_map(df):
    return {(r["platform"], r["window_start"], r["window_end"]): r["total_revenue"] for r in rows(df)}


def test_sales_stream_closes_exactly_the_windows_behind_the_watermark(spark, data_dir):
    sales_rows = rows(reports.sales(spark, data_dir))
    expected = closed(window_map(reports.minute_revenue(spark, data_dir)), sales_rows)
    assert window_map(runs.sales_stream_job(spark, data_dir)) == expected
    assert window_map(runs.rebuild_sales_realtime(spark, data_dir)) == expected
    sliding = closed(window_map(reports.sliding_revenue(spark, data_dir)), sales_rows)
    assert window_map(runs.stream_sliding_revenue(spark, data_dir)) == sliding


def test_serve_revenue_by_platform(spark, data_dir):
    streamed = rows(runs.sales_stream_job(spark, data_dir))
    by = collections.defaultdict(float)
    for r in streamed:
        if r["platform"] is not None and r["total_revenue"] is not None:
            by[r["platform"]] += r["total_revenue"]
    got = rows(runs.serve_revenue_by_platform(spark, data_dir))
    assert [r["platform"] for r in got] == sorted(by)
    for r in got:
        assert r["revenue"] == pytest.approx(by[r["platform"]], abs=1e-6)


def test_heavy_hitters_within_bounds(spark, data_dir):
    views = [
        r["product_name"]
        for r in rows(reports.events(spark, data_dir, ["event_type", "product_name"], keep=()))
        if r["event_type"] == "product_view" and r["product_name"] is not None
    ]
    n = len(views)
    counts = collections.Counter(views)
    got = {r["product_name"]: r["views_estimate"] for r in rows(runs.stream_heavy_hitter_products(spark, data_dir))}
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, est in got.items():
        assert counts[name] - 0.001 * n <= est <= counts[name] + 0.001 * n


def test_sample_bounds_per_stratum(spark, data_dir):
    sales_rows = rows(reports.sales(spark, data_dir))
    strata = collections.Counter(r["platform"] for r in sales_rows)
    fraction = 0.1
    kept = collections.Counter(r["platform"] for r in rows(reports.sampled_sales(spark, data_dir, fraction, 3)))
    for platform, n in strata.items():
        assert abs(kept[platform] - n * fraction) <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 1


def test_feed_messages_parse_back_to_their_rows(spark, data_dir):
    feed = rows(runs.update_feed_job(spark, data_dir))
    messages = [json.loads(r["message"]) for r in feed if r["kind"] == "revenue"]
    revenue = sorted(((m.get("platform"), m["window_start"], m.get("total_revenue")) for m in messages), key=repr)
    streamed = sorted(
        (
            (r["platform"], r["window_start"].strftime("%Y-%m-%dT%H:%M:%S.%f"), r["total_revenue"])
            for r in rows(runs.sales_stream_job(spark, data_dir))
        ),
        key=repr,
    )
    assert revenue == streamed
    alerts = [json.loads(r["message"]) for r in feed if r["kind"] == "alert"]
    assert len(alerts) == reports.all_alerts(spark, data_dir).count()
    assert all("alert_type" in a and "event_id" in a for a in alerts)


def test_backfill_messages_parse_back(spark, data_dir):
    sent = runs.history_backfill_job(spark, data_dir)
    assert sent.where("key is not null").count() == 0
    parsed = parse_events(sent.withColumnRenamed("value", "payload").select("payload"), keep=())
    assert parsed.where("is_corrupt").count() == 0
    source = reports.history(spark, data_dir)
    assert parsed.count() == source.count()
    got = sorted((r["event_id"], r["event_time"], r["total"] if r["total"] == r["total"] else "nan") for r in rows(parsed))
    want = sorted((r["event_id"], r["event_ts"], r["total"] if r["total"] == r["total"] else "nan") for r in rows(source))
    assert got == want


def test_cores_share_the_file_of_an_append(spark, scratch, monkeypatch):
    """Random payloads, made up for the test, fill several row groups of the one file."""
    monkeypatch.setattr(runs, "ROW_GROUP_BYTES", 50_000, raising=False)
    monkeypatch.setattr(runs, "scratch_dir", lambda spark, purpose: f"{scratch}/{purpose}")
    texts = spark.range(4000).selectExpr("id record_id", "'t' topic", "0 topic_partition", "id topic_offset", "timestamp_seconds(id) broker_ts", "sha2(string(id), 512) payload")
    texts.write.parquet(f"{scratch}/event_log.parquet")
    assert sum(r["records"] for r in runs.archive_compaction_job(spark, scratch, appends=1).collect()) == 4000
    [file] = Path(scratch, "packing/arrived/event_log.parquet").glob("*.parquet")
    assert ParquetFile(file).metadata.num_row_groups > 1
