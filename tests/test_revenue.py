"""Revenue operators against brute-force Python over the same parsed events."""

import collections
import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from helpers import records, rows

from vitrine.operators import sales as sa
from vitrine.operators.events import parse_events, valid_sales
from vitrine.plans import reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small_dir(request, data_root):
    if not (data_root / request.param).exists():
        pytest.skip(f"no {request.param} tables")
    return str(data_root / request.param)


def cents(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def csum(values):
    got = [c for c in (cents(v) for v in values) if c is not None]
    return float(sum(got)) if got else None


@pytest.fixture(scope="module")
def sales_rows(spark, small_dir):
    return rows(reports.sales(spark, small_dir))


def minute(t):
    return t.replace(second=0, microsecond=0)


def test_valid_sales_rule(spark):
    # Made-up sales, including case variants and NaN, zero and negative totals.
    payloads = [
        '{"event_id":"1","event_type":"sale","total":10.5}',
        '{"event_id":"2","event_type":"SALE","total":10.5}',
        '{"event_id":"3","event_type":"sale"}',
        '{"event_id":"4","event_type":"sale","total":NaN}',
        '{"event_id":"5","event_type":"sale","total":0}',
        '{"event_id":"6","event_type":"sale","total":-3}',
        '{"event_id":"6","event_type":"sale","total":-3}',
    ]
    got = sorted(r["event_id"] for r in rows(valid_sales(parse_events(records(spark, payloads)))))
    assert got == ["1", "4", "5", "6", "6"]


def test_minute_revenue_brute_force(spark, small_dir, sales_rows):
    groups = collections.defaultdict(list)
    for r in sales_rows:
        if r["event_time"] is not None:
            groups[(r["platform"], minute(r["event_time"]))].append(r["total"])
    expected = {k: csum(v) for k, v in groups.items()}
    got = {(r["platform"], r["window_start"]): r["total_revenue"] for r in rows(reports.minute_revenue(spark, small_dir))}
    assert got == expected
    for r in rows(reports.minute_revenue(spark, small_dir)):
        assert r["window_end"] - r["window_start"] == dt.timedelta(minutes=1)


def test_sliding_counts_each_sale_twice(spark, small_dir):
    minute_total = sum(r["total_revenue"] or 0 for r in rows(reports.minute_revenue(spark, small_dir)))
    sliding_total = sum(r["total_revenue"] or 0 for r in rows(reports.sliding_revenue(spark, small_dir)))
    assert sliding_total == pytest.approx(2 * minute_total, abs=1e-6)


def test_rollups_agree(spark, small_dir):
    windows = rows(reports.minute_revenue(spark, small_dir))
    total = sum(Decimal(repr(r["total_revenue"])) for r in windows if r["total_revenue"] is not None)
    daily = rows(reports.daily_sales(spark, small_dir))
    assert sum(Decimal(repr(r["total_revenue"])) for r in daily if r["total_revenue"] is not None) == total
    by_platform = rows(reports.revenue_by_platform(spark, small_dir))
    null_platform = sum(
        Decimal(repr(r["total_revenue"])) for r in windows if r["platform"] is None and r["total_revenue"] is not None
    )
    assert sum(Decimal(repr(r["revenue"])) for r in by_platform) + null_platform == total
    assert [r["platform"] for r in by_platform] == sorted(r["platform"] for r in by_platform)


def test_daily_sales_in_other_zone(spark):
    # A sale at 01:30 UTC falls on the previous day at -03:00.
    payloads = ['{"event_id":"1","event_type":"sale","platform":"A","total":5,"timestamp":"2025-06-03T01:30:00"}']
    windows = sa.windowed_revenue(valid_sales(parse_events(records(spark, payloads))))
    assert [r["sale_date"] for r in rows(sa.daily_sales(windows, "-03:00"))] == [dt.date(2025, 6, 2)]
    assert [r["sale_date"] for r in rows(sa.daily_sales(windows, "UTC"))] == [dt.date(2025, 6, 3)]


def test_revenue_by_product_and_top(spark, small_dir, sales_rows):
    groups = collections.defaultdict(list)
    for r in sales_rows:
        if r["product_name"] is not None:
            groups[r["product_name"]].append(r["total"])
    expected = {k: csum(v) or 0.0 for k, v in groups.items()}
    got = {r["product"]: r["revenue"] for r in rows(reports.revenue_by_product(spark, small_dir))}
    assert got == expected
    top = [(r["product"], r["revenue"]) for r in rows(reports.top_products(spark, small_dir, 10))]
    assert top == sorted(expected.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]


def test_top_products_limits(spark):
    # Made-up sales: ties on revenue are broken by product name.
    df = spark.createDataFrame(
        [("b", 60.0), ("b", 40.0), ("a", 100.0), ("c", 5.0), (None, 900.0)], "product_name string, total double"
    )
    per = sa.revenue_by_product(df)
    assert [(r["product"], r["revenue"]) for r in rows(sa.top_products(per, 2))] == [("a", 100.0), ("b", 100.0)]
    assert rows(sa.top_products(per, 0)) == []
    with pytest.raises(ValueError):
        sa.top_products(per, -1)


def test_cube_levels_sum_to_grand_total(spark, small_dir):
    cube = rows(reports.revenue_cube(spark, small_dir))
    grand = [r for r in cube if r["level"] == 7]
    assert len(grand) == 1
    for level in range(8):
        total = sum(Decimal(repr(r["revenue"])) for r in cube if r["level"] == level and r["revenue"] is not None)
        assert total == Decimal(repr(grand[0]["revenue"]))


def test_minute_filled_series(spark, small_dir):
    filled = rows(reports.minute_revenue_filled(spark, small_dir))
    by_platform = collections.defaultdict(list)
    for r in filled:
        by_platform[r["platform"]].append(r["window_start"])
    for starts in by_platform.values():
        starts.sort()
        assert len(starts) == int((starts[-1] - starts[0]).total_seconds() // 60) + 1
    windows = {(r["platform"], r["window_start"]): r["total_revenue"] for r in rows(reports.minute_revenue(spark, small_dir))}
    for r in filled:
        assert r["revenue"] == windows.get((r["platform"], r["window_start"]), 0.0)


def test_trend_matches_least_squares(spark, small_dir):
    daily = [r for r in rows(reports.daily_sales(spark, small_dir)) if r["platform"] and r["total_revenue"] is not None]
    got = {r["platform"]: r for r in rows(reports.daily_revenue_trend(spark, small_dir))}
    by = collections.defaultdict(list)
    for r in daily:
        by[r["platform"]].append(((r["sale_date"] - dt.date(2025, 6, 1)).days, r["total_revenue"]))
    for platform, pts in by.items():
        n = len(pts)
        assert got[platform]["days"] == n
        if n < 2:
            assert got[platform]["slope"] is None
            continue
        mx = sum(x for x, _ in pts) / n
        my = sum(y for _, y in pts) / n
        sxx = sum((x - mx) ** 2 for x, _ in pts)
        sxy = sum((x - mx) * (y - my) for x, y in pts)
        slope = sxy / sxx
        assert got[platform]["slope"] == pytest.approx(slope, rel=1e-9, abs=1e-9)
        assert got[platform]["intercept"] == pytest.approx(my - slope * mx, rel=1e-9, abs=1e-6)
