"""Long texts and pages where only so much is held at once, and the quality model against a plain solver. All texts are made up."""

import hashlib
import io

import numpy as np
import pytest

from vitrine.llm import quality, warc
from vitrine.llm.common import with_row

TEXTS = "doc_id bigint, text string"


def labelled(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    return docs, spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id bigint, quality int")


def test_features_of_long_texts_stay_within_the_bound(spark, monkeypatch):
    draw = np.random.default_rng(1)
    long = "".join(map(chr, draw.integers(0x100, 0x3000, 200_000)))
    docs, labels = labelled(spark, [f"{'good' if i % 2 else 'poor'} text {i}" for i in range(40)] + [long, long + "x"])
    held = []
    monkeypatch.setattr(quality, "fit", lambda rows, labels: held.append((rows, labels)))
    quality.fit_quality(docs, labels, sample_features=10_000)
    quality.fit_quality(docs, labels)
    (small, of_small), (whole, of_whole) = held
    assert len(small) == len(of_small) == 40 and sum(map(len, small)) <= 10_000
    assert len(whole) == len(of_whole) == 42 and max(map(len, whole)) > 10_000


def test_repeated_documents_count_once(spark, monkeypatch):
    docs, labels = labelled(spark, ["one text", "another text", None, ""])
    held = []
    monkeypatch.setattr(quality, "fit", lambda rows, labels: held.append(labels))
    quality.fit_quality(docs.unionByName(docs).unionByName(docs), labels.unionByName(labels))
    assert sorted(held[0]) == [0, 0, 1, 1]


def test_model_against_a_plain_solver():
    """The same problem with dense rows, solved by projected gradient steps on its dual."""
    draw = np.random.default_rng(2)
    words = {1: "calm river stone field".split(), 0: "BUY click WIN cash".split()}
    labels = np.array([1, 0, 0] * 12)
    texts = [" ".join(draw.choice(words[y] + ["the", "and", "of"], 6)) for y in labels]
    texts[4], texts[9] = texts[0], "cash and WIN"  # two texts on the wrong side
    rows = [quality.features(t) for t in texts]
    model = quality.fit(rows, labels, epochs=3000)

    has = np.zeros((len(rows), quality.BUCKETS + len(quality.RUNS)))
    for line, row in zip(has, rows, strict=True):
        line[row] = 1
    good, sign = labels == 1, np.where(labels == 1, 1.0, -1.0)
    ratio = np.log((has[good].sum(0) + 1) / (good.sum() + 2)) - np.log((has[~good].sum(0) + 1) / ((~good).sum() + 2))
    ratio[has.sum(0) < 2] = 0
    scaled = has * ratio
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    inner = (scaled @ scaled.T + 1) * np.outer(sign, sign)
    most = len(rows) / (2 * np.where(good, good.sum(), (~good).sum()))
    dual, step = np.zeros(len(rows)), 1 / np.linalg.norm(inner, 2)
    for _ in range(60_000):
        dual = np.clip(dual + step * (1 - inner @ dual), 0, most)
    expected = sign * (inner @ dual)
    assert [model.margin(r) for r in rows] == pytest.approx(list(expected), abs=0.01)


def test_long_pages_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "HELD_BYTES", 1000)
    pages = [(i, "http://a.example/", f"<p>{i} " + "long page " * (2000 if i % 3 else 1)) for i in range(60)]
    df = with_row(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1))
    found = warc.read_archives(warc.write_archives(warc.plan_records(df), f"{scratch}/a"), f"{scratch}/a").collect()
    assert {r.page_id: r.payload_digest for r in found} == {i: hashlib.sha256(html.encode()).hexdigest() for i, _, html in pages}


def test_few_bytes_are_held(monkeypatch):
    monkeypatch.setattr(warc, "HELD_BYTES", 1000)
    items = iter([b"x" * 400] * 9 + [b"x" * 5000] * 2)
    assert [len(warc.take(items, 5, len)) for _ in range(6)] == [3, 3, 3, 1, 1, 0]
    assert warc.write_archive([b"x" * 5000] * 3, io.BytesIO()) == 3


def test_hadoop_schemes(monkeypatch):
    monkeypatch.setattr(warc.fs, "FileSystem", type("Opened", (), {"from_uri": staticmethod(lambda uri: uri)}))
    uris = ["s3a://bucket/s3a://x", "s3n://bucket", "s3://bucket", "hdfs://host/s3a", "/folder"]
    assert [warc.folder_of(uri) for uri in uris] == ["s3://bucket/s3a://x", "s3://bucket", *uris[2:]]
