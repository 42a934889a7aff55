"""Inputs beyond former bounds: many sources, languages and trusted texts, huge ids, long comment headers. All made up."""

import time
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import exact, language, licences, main_text, mixing, rules
from vitrine.llm.common import ROW, stored, with_row


@pytest.mark.parametrize("weighted", [False, True])
def test_mix_of_many_sources(spark, weighted):
    """1,203 sources, most too small for a part of their own, stay within one block of their weight."""
    sizes = [4000, 900, *[30 + i % 3 for i in range(1201)]]
    rows = stored(spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, n int").selectExpr("source", "explode(sequence(1, n)) as i"), "rows")
    weights = spark.createDataFrame([(f"s{i}", 40 - i if i < 3 else 1 + i % 2) for i in range(len(sizes))], "source string, parts int")
    placed = mixing.interleave(with_row(rows), weights if weighted else None, block_rows=4).select("source", "_place.slot", "_place.block", "_place.parts", "_place.period")
    blocks = placed.groupBy("source", "slot", "block", "parts", "period").count().collect()
    assert sum(b["count"] for b in blocks) == sum(sizes) and len({b.slot for b in blocks}) == len(blocks)
    share = {b.source: b.parts / b.period for b in blocks}
    assert len(share) == len(sizes) and sum(share.values()) == pytest.approx(1)
    slots = {}
    for b in blocks:
        slots.setdefault(b.source, []).append(b.slot)
    for source, own in slots.items():
        for done, slot in enumerate(sorted(own)):  # done blocks before the slot, one more after it
            assert done - slot * share[source] > -1 and done + 1 - (slot + 1) * share[source] < 1, source


def test_many_languages(spark):
    """1,001 languages: each has letters of its own."""
    rows = [(i, chr(0x4E00 + i) * 9, f"l{i}") for i in range(1001)]
    docs = spark.createDataFrame(rows, "key int, text string, lang string")
    prototypes = language.fit_prototypes(docs)
    found = docs.select("lang", language.language_udf(prototypes)("text")["lang_pred"].alias("p")).collect()
    assert len(prototypes) == 1001 and all(r.lang == r.p for r in found)


def test_all_trusted_texts_count(spark):
    """Each of 6,000 trusted texts has a say: the ratios are those of plain counting."""
    texts = [("good words here", "other things said")[i % 3 == 0] for i in range(9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    trusted = docs.where("doc_id % 3 > 0 or doc_id < 30").select("doc_id")
    found = rules.bucket_ratios(docs, trusted, buckets=97)
    buckets = {r.text: r.b for r in docs.select("text", rules.ngram_buckets(buckets=97).alias("b")).distinct().collect()}
    assert {len(b) for b in buckets.values()} == {5}  # three words and two pairs
    raw, target = Counter(), Counter()
    for i, text in enumerate(texts):
        raw.update(buckets[text])
        target.update(buckets[text] if i % 3 or i < 30 else ())
    for bucket, ratio in enumerate(found):
        corpus = (raw[bucket] + 1) / (sum(raw.values()) + 97)
        assert ratio == pytest.approx(np.log((target[bucket] / sum(target.values()) / corpus + rules.TRUST) / (1 + rules.TRUST)), abs=1e-4)


def test_ids_near_the_largest_bigint(spark):
    ids = [2**63 - 1, 2**63 - 2, 5 * 10**18, -(2**63), 3]
    docs = with_row(spark.createDataFrame([(i, "same") for i in ids], "doc_id bigint, text string"))
    found = exact.deduplicate(docs.select("doc_id", ROW, exact.text_digest().alias("digest")), exact.lower_half(docs)).collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(2**63 - 1, 5)}


def test_a_comment_of_many_lines(spark, scratch):
    notice = "Licensed under the Apache License, Version 2.0."
    files = [("a/x.c", "\n\n" + "// a line of a long story\n" * 100_000 + f"// {notice}\nint a;"), ("b/x.c", "# " + "\n# ".join(notice.split()) + "\nx = 1"), ("c/x.c", "int b;\n// licence plate")]
    spark.createDataFrame(files, "path string, text string").write.parquet(f"{scratch}/files.parquet")
    found = licences.scan_licences(with_row(spark.read.parquet(f"{scratch}/files.parquet"))).select("path", "licence").collect()
    assert dict(map(tuple, found)) == {"a/x.c": "Apache-2.0", "b/x.c": "Apache-2.0", "c/x.c": None}


def test_a_page_of_unclosed_tags():
    """100,000 open paragraphs take seconds, not hours."""
    start = time.process_time()
    assert main_text.main_text("<article>" + "<p>word <b>x" * 100_000).count("word") == 100_000
    assert time.process_time() - start < 60
