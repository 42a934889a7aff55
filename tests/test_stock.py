"""Stock operators against brute-force Python over the same stock updates."""

import collections
import datetime as dt
import random

import pytest
from helpers import rows
from vitrine.plans import reports

T0 = dt.datetime(2025, 6, 2, 10, 0)
SCHEMA = "platform string, product_name string, warehouse string, event_id string, event_time timestamp, stock_quantity int"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small_dir(request, data_root):
    if not (data_root / request.param).exists():
        pytest.skip(f"no {request.param} tables")
    return str(data_root / request.param)


def updates(spark, data):
    return spark.createDataFrame([("A", "p", w, e, T0 + dt.timedelta(minutes=m), q) for e, m, w, q in data], SCHEMA)


def brute_sequences(upd):
    seqs = collections.defaultdict(list)
    for r in {(r["platform"], r["product_name"], r["warehouse"], r["event_id"], r["event_time"], r["stock_quantity"]) for r in upd}:
        seqs[r[:3]].append(r)
    for key in seqs:
        seqs[key].sort(key=lambda r: (r[4], r[3]))
    return seqs


@pytest.fixture(scope="module")
def small_updates(spark, small_dir):
    return rows(reports.stock_updates(spark, small_dir))


def test_versions_brute_force(spark, small_dir, small_updates):
    expected = set()
    for key, seq in brute_sequences(small_updates).items():
        starts = [r for i, r in enumerate(seq) if i == 0 or r[5] != seq[i - 1][5]]
        for i, r in enumerate(starts):
            nxt = starts[i + 1][4] if i + 1 < len(starts) else None
            expected.add((*key, r[3], r[5], r[4], nxt, nxt is None))
    got = {tuple(r.values()) for r in rows(reports.stock_level_history(spark, small_dir))}
    assert got == expected


def test_out_of_stock_intervals_brute_force(spark, small_dir, small_updates):
    expected = set()
    for key, seq in brute_sequences(small_updates).items():
        start = None
        for i, r in enumerate(seq):
            if start is None and r[5] == 0 and (i == 0 or seq[i - 1][5] > 0):
                start = r[4]
            elif start is not None and r[5] > 0:
                expected.add((*key, start, r[4]))
                start = None
        if start is not None:
            expected.add((*key, start, None))
    got = {tuple(r.values()) for r in rows(reports.stock_out_intervals(spark, small_dir))}
    assert got == expected


def test_low_stock_crossings_brute_force(spark, small_dir, small_updates):
    expected = set()
    for key, seq in brute_sequences(small_updates).items():
        for i, r in enumerate(seq):
            prev = seq[i - 1][5] if i else None
            if r[5] < 10 and (prev is None or prev >= 10):
                expected.add((*key, r[4], r[3], r[5], prev))
    got = {tuple(r.values()) for r in rows(reports.low_stock_crossings(spark, small_dir))}
    assert got == expected
