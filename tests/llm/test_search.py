"""Ranked search against scores computed document by document. All texts are made up for the tests."""

import math
import re
from collections import Counter

import pytest

from vitrine.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id int, text string"
DOCS = "doc_id bigint, text string, item int, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, best):
    counts = [(i, Counter(terms(text))) for i, text, *_ in docs if terms(text)]
    n = {k: sum(c.values()) for k, (_, c) in enumerate(counts)}
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in set(items):
        found = []
        for k, (doc_id, c) in enumerate(counts):
            m = 25 + 75 * n[k] * len(counts) // sum(n.values())
            weights = ((t, math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1)))) for t in terms(text) if t in c)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights)
            found += [(-score, doc_id is None, doc_id or 0)] * (score > 0)
        out += [(item_id, rank, None if unknown else i, -score) for rank, (score, unknown, i) in enumerate(sorted(found)[:best], 1)]
    return Counter(out)


@pytest.mark.parametrize("block", [2, 100])
def test_ranks(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(search, "CELLS", 12)  # a few documents at a time
    words = "river mill old Évora 42 the the the".split()
    docs = [(i, " ".join(words[(i * k) % 8] for k in range(1 + i % 9)), i, "x") for i in range(90)]
    docs += [(None, "old MILL", 1, "x"), (2**62 + 1, "old mill", 1, "x"), (7, None, 1, "x"), (8, "", 1, "x"), (9, "?!", 1, "x"), (5, "river river", 1, "x"), (5, "river river", 1, "x")]
    docs += [(200 + i, "a copy of one text", 1, "x") for i in range(40)]
    items = [(1, "The river, the mill"), (2, "old-mill"), (2, "old-mill"), (3, None), (4, "nothing of it"), (5, "42 évora Évora"), (None, "copy"), (6, "")]
    found = search.search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), best=4)
    assert Counter(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == ranked(docs, items, 4)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, "x")], DOCS), spark.createDataFrame([(1, "a")], ITEMS)
    assert search.search(docs.where("false"), items).collect() == []
    assert search.search(docs, items.where("false")).collect() == []


def test_a_long_text_is_split_in_pieces():
    text = "Word, " * 300_000
    assert sum(map(len, search.terms(text))) == 300_000
