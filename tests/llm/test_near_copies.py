"""Near-copy classes of long chains and of large families, on made-up fingerprints."""

import numpy as np

from vitrine.llm import simhash


def test_long_chain_is_one_component(spark):
    order = np.random.default_rng(5).permutation(700).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a bigint, b bigint")
    found = simhash.components(links).collect()
    assert len(found) == 700 and {r.root for r in found} == {0}


def test_split_buckets_give_the_same_classes(spark, monkeypatch):
    family = [-5 ^ (1 << bit) for bit in range(0, 60, 3)]
    others = np.random.default_rng(2).integers(-(1 << 62), 1 << 62, 10).tolist()
    df = spark.createDataFrame([(v,) for v in family + others], "fp bigint")
    monkeypatch.setattr(simhash, "MOST_VARIANTS", 10)
    monkeypatch.setattr(simhash, "SPLIT_BITS", 28)
    found = {r.fp: r["class"] for r in simhash.near_duplicates(df, max_bits=2).collect()}
    assert {found[v] for v in family} == {min(family)}
    assert all(found[v] == v for v in others)
