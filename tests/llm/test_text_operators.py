"""Text operators against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import base64
import hashlib
import io
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from vitrine.llm import bpe, exact, language, licences, main_text, mixing, quality, queries, rules, simhash, warc
from vitrine.llm.common import ROW, with_row

ENGLISH = "the river runs past the old mill and the children play there in the evening when it is warm"
GERMAN = "der fluss fließt an der alten mühle vorbei und die kinder spielen dort am abend wenn es warm ist"
ODD = [None, "", "   \n\t ", "one", "A b\x0bC  d e", "né à Zürich, 東京 ½   x", "so so so so so so so", "x" * 3000, "a  b \n c\n\n a  b \n c", "it's we'll 12345 !!?"]
DOCS = "doc_id bigint, text string, lang string, source string, extra int"


def documents(spark, rows, folder=None):
    """Rows of (doc_id, text, lang, source) as a scanned table."""
    path = f"{folder}/documents.parquet"
    spark.createDataFrame([(*row, 1) for row in rows], DOCS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def odd_rows():
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 2}") for i, text in enumerate(ODD)]
    rows += [(3, "one", "en", "s1"), (3, "one", "en", "s1"), (None, "one", None, None), (None, None, None, None)]
    return rows + [(100 + i, f"{ENGLISH} {i // 4}", "en", "s0") for i in range(24)] + [(200, GERMAN, "de", "s2")]


@pytest.fixture(params=["odd", "empty"])
def tables(spark, scratch, request):
    rows = odd_rows() if request.param == "odd" else []
    docs = documents(spark, rows, scratch)
    docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.example/x").alias("url"), F.col("text").alias("html")).write.parquet(f"{scratch}/pages.parquet")
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    return scratch, rows


def test_every_query_returns_every_row(spark, tables):
    folder, rows = tables
    for query in (
        queries.identify_languages,
        queries.exact_duplicates,
        queries.mix_sources,
        queries.near_duplicates,
        queries.score_quality,
        queries.archive_pages,
        queries.tokenize_documents,
        queries.apply_quality_rules,
        queries.extract_main_text,
    ):
        found = query(spark, folder).collect()
        assert sorted(str(r[0]) for r in found) == sorted(str(r[0]) for r in rows), query.__name__


def test_language_held_out(spark):
    texts = [" ".join(np.random.default_rng(i).permutation(t.split())) for i in range(40) for t in (ENGLISH, GERMAN)]
    rows = [(i, t, ("en", "de")[i % 2]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "key int, text string, lang string")
    prototypes = language.fit_prototypes(df.where("key < 40"), sample_rows=10)
    found = df.where("key >= 40").select("lang", language.language_udf(prototypes)("text").alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 < r.p.score <= 1 for r in found)


def test_profile_of_pieces_is_profile_of_whole(monkeypatch):
    text = f"{ENGLISH} {GERMAN} 12 東京" * 3
    whole = language.profiles([text])
    monkeypatch.setattr(language, "PIECE", 17)
    monkeypatch.setattr(language, "NGRAMS", 5)
    assert np.allclose(whole, language.profiles([text]), atol=1e-5)


def test_exact_duplicates(spark, scratch):
    rows = odd_rows()
    docs = with_row(documents(spark, rows, scratch))
    groups = Counter(text or "" for _, text, *_ in rows)
    best = {t: max((r[0] for r in rows if (r[1] or "") == t and r[0] is not None), default=None) for t in groups}
    for split in (-1, 4, 110, 999):
        found = exact.deduplicate(docs.select("doc_id", ROW, exact.text_digest().alias("digest")), F.col("doc_id") <= split)
        joined = found.join(docs.select(ROW, "text"), ROW).collect()
        assert len(joined) == len(rows)
        assert all((r.keep_id, r.group_size) == (best[r.text or ""], groups[r.text or ""]) for r in joined)
        assert Counter(r.text or "" for r in joined if r.kept) == Counter(list(groups))


def test_perfect_hash_is_minimal_and_rejects_strangers():
    digests = np.array([hashlib.sha256(str(i).encode()).digest() for i in range(3000)], "V32")
    levels = exact.build_levels(digests[:2000])
    assert sorted(exact.find_slots(levels, digests[:2000])) == list(range(2000))
    slots = exact.find_slots(levels, digests[2000:])
    placed = np.empty(2000, "V32")
    placed[exact.find_slots(levels, digests[:2000])] = digests[:2000]
    assert not (placed[slots] == digests[2000:])[slots >= 0].any()


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in [*ODD, ENGLISH, GERMAN * 3]:
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_near_duplicate_classes(spark):
    draw = np.random.default_rng(1)
    values = [int(v) for v in draw.integers(0, 1 << 63, 60)]
    for base in values[:20]:  # chains of values one to five bits apart
        for _ in range(4):
            values.append(base := base ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(1, 6), replace=False)))
    values += [0, 15, 0]
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 4:
                parent[root(a)] = root(b)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    found = {r.fp % (1 << 64): r["class"] for r in simhash.near_duplicates(df).collect()}
    pairs = {(root(v), found[v]) for v in values}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


@pytest.mark.parametrize("parts", [[1], [3, 3, 4], [1, 2, 7, 10], [1, 1, 1, 17, 30], [333, 333, 334]])
def test_schedule_stays_within_one_block(spark, parts):
    table = spark.createDataFrame([(f"s{i}", p) for i, p in enumerate(parts)], "source string, parts int")
    rows = mixing.period_schedule(table).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(sum(parts)))
    done = Counter()
    for r in rows:
        assert r.turn == done[r.source]
        done[r.source] += 1
        assert all(abs(done[f"s{i}"] - (r.slot + 1) * p / sum(parts)) < 1 for i, p in enumerate(parts))


def test_mix_places_all_rows(spark, scratch):
    rows = [(i, "t", None, ("big", "small", None)[min(i % 7, 2)]) for i in range(700)]
    found = mixing.interleave(with_row(documents(spark, rows, scratch)), block_rows=4).select("_place.*").collect()
    assert len(found) == 700 and {r.source for r in found} == {"big", "small", mixing.NO_SOURCE}
    assert len({(r.source, r.block) for r in found}) == len({r.slot for r in found})
    for source, size in {"big": 100, "small": 100, mixing.NO_SOURCE: 500}.items():
        blocks = Counter(r.block for r in found if r.source == source)
        assert blocks == dict.fromkeys(range(size // 4), 4)
    weights = spark.createDataFrame([("big", 1)], "source string, parts int")
    with pytest.raises(ValueError):
        mixing.interleave(with_row(documents(spark, rows, f"{scratch}/b")), weights)


def test_mix_stays_within_one_block_of_rows(spark, scratch):
    rows = [(i, "t", None, "a" if i % 3 else "b") for i in range(9000)]  # several shards a source
    weights = spark.createDataFrame([("a", 3), ("b", 2)], "source string, parts int")
    found = mixing.interleave(with_row(documents(spark, rows, scratch)), weights, block_rows=16).select("_place.*").collect()
    slots = Counter((r.slot, r.source) for r in found)
    taken, last = Counter(), min(max(r.slot for r in found if r.source == s) for s in "ab")
    for slot in range(last):
        taken.update({s: slots[slot, s] for s in "ab"})
        assert all(abs(taken[s] - 16 * (slot + 1) * part) < 16 for s, part in (("a", 0.6), ("b", 0.4)))


def test_quality_held_out():
    draw = np.random.default_rng(0)
    good = [" ".join(draw.permutation(ENGLISH.split())) for _ in range(60)]
    poor = [t.replace(" ", " *** ") if i % 2 else " ".join([w for w in t.split() for _ in range(5)]) for i, t in enumerate(good)]
    rows = [quality.features(t) for pair in zip(good, poor, strict=True) for t in pair]
    labels = np.tile([1, 0], 60)
    model = quality.fit(rows[:80], labels[:80])
    assert [model.margin(r) > 0 for r in rows[80:]] == [bool(v) for v in labels[80:]]
    assert quality.fit(rows[:2], np.array([1, 1])).margin(rows[0]) > 0


def test_archive_round_trip(spark, scratch):
    long = "<p>" + "text " * 50
    rows = [(5, long), (2, long), (2, long), (9, long), (None, long), (7, "short"), (3, "short"), (1, None), (4, "ü" * 60 + "\r\n\r\nx"), (6, "")]
    rows += [(100 + i, f"{long} {i}") for i in range(300)]
    path = f"{scratch}/pages.parquet"
    spark.createDataFrame([(i, "http://a.example/ b", h) for i, h in rows], "page_id bigint, url string, html string").coalesce(2).write.parquet(path)
    root = f"{scratch}/archives"
    records = warc.read_archives(warc.write_archives(warc.plan_records(with_row(spark.read.parquet(path))), root), root).collect()
    assert Counter((r.page_id, r.payload_digest, r.payload_bytes) for r in records) == Counter(
        (i, hashlib.sha256((h or "").encode()).hexdigest(), len((h or "").encode())) for i, h in rows
    )
    assert all(hashlib.sha256(r.payload).hexdigest() == r.payload_digest for r in records if r.record_type == "response")
    copies = [r for r in records if r.payload_digest == hashlib.sha256(long.encode()).hexdigest()]
    assert sorted((r.record_type, r.refers_to) for r in copies if r.record_type == "revisit") == [("revisit", 2)] * 4
    assert [r.page_id for r in copies if r.record_type == "response"] == [2]
    assert sum(r.record_type == "revisit" for r in records) == 4


def test_archive_starts_with_its_dictionary():
    out = io.BytesIO()
    items = [f"WARC/1.1\r\nContent-Length: 9\r\nWARC-Type: x\r\n\r\nh:1\r\n\r\n{i:02}\r\n\r\n".encode() + b"" for i in range(99)]
    assert warc.write_archive(iter(items), out) == 99
    assert out.getvalue()[:4] == warc.DICTIONARY_FRAME
    out.seek(0)
    assert [payload for _, payload in warc.read_archive(out)] == [f"{i:02}".encode() for i in range(99)]


@pytest.fixture(scope="module")
def rank_file():
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()


def test_bpe_equals_tiktoken(rank_file, monkeypatch):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    expected = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    encoder = bpe.Encoder(ranks)
    monkeypatch.setattr(bpe, "CACHED", 5)
    texts = [t or "" for t in ODD] + [ENGLISH, GERMAN, " lead", "trail ", "a   b", "<|endoftext|>", "aaaaaaaaabbbbbb'llx"]
    for text in texts:
        parts = bpe.pieces(text, size=10)
        assert "".join(parts) == text
        ids = b"".join(encoder.encode(parts))
        assert np.frombuffer(ids, "<u4").tolist() == expected(text)
        assert encoder.decode(ids) == text.encode()


def test_base_counts(spark):
    texts = [*ODD, ENGLISH, "a b c d e f a b c d e g", "q w e r t y " * 9, "l one\nl one\n \n \nl one"]
    found = rules.base_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in found:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text


def test_rules_part_trusted_text_from_junk(spark):
    draw = np.random.default_rng(3)
    rows = [(i, " ".join(draw.permutation(ENGLISH.split())) if i % 5 else "*** ".join(draw.permutation(ENGLISH.split()))) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = rules.apply_rules(docs, docs.where("doc_id < 50 and doc_id % 5 > 0")).collect()
    assert all(r.kept == bool(r.doc_id % 5) for r in found)


def test_main_text():
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Site</header><ul class='main-menu'><li><a href=/>Home</a></ul>"
        "<div class=story><h1>Caf&eacute; &amp; bar</h1><p>First <b>bold</b> words, long enough to be the text of a page that someone reads.<p>Second"
        " &lt;tag&gt;\n line.<!-- no --></div><div id='comments'><p>A reader says a lot here, which is longer than the article would ever be.</div>"
        "<footer>&copy; Site</footer></body></html>"
    )
    text = "Café & bar First bold words, long enough to be the text of a page that someone reads. Second <tag> line."
    assert main_text.main_text(page) == text
    assert main_text.main_text("<article><h1>Short</h1><p>x<div class=ad>Buy</div><p>y</article><footer>f</footer>") == "Short x y"
    assert [main_text.main_text(t) for t in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


def test_licences(spark, scratch):
    files = {
        "a/LICENSE": "Released under the MIT License.",
        "a/src/x.c": "int a;",
        "a/src/deep/y.c": "// Licensed under the Apache License, Version 2.0.\nint b;",
        "a/other/COPYING": "This work is licensed under the GNU General Public License, version 3.",
        "a/other/b/z.c": "We speak of a licence plate on a car that drove by yesterday.",
        "b/none.c": None,
        "top.c": "",
    }
    rows = [(i, *item) for i, item in enumerate(files.items())] + [(99, None, None)]
    spark.createDataFrame(rows, "file_id int, path string, text string").write.parquet(f"{scratch}/files.parquet")
    found = {r.path: (r.licence, r.found_in, r.licence_dir) for r in licences.scan_licences(with_row(spark.read.parquet(f"{scratch}/files.parquet"))).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "file", None),
        "a/src/x.c": ("MIT", "directory", "a"),
        "a/src/deep/y.c": ("Apache-2.0", "file", None),
        "a/other/COPYING": ("GPL-3.0", "file", None),
        "a/other/b/z.c": ("GPL-3.0", "directory", "a/other"),
        "b/none.c": (None, None, None),
        "top.c": (None, None, None),
        None: (None, None, None),
    }


def test_extra_columns_with_clashing_names(spark, scratch):
    taken = ["share", "quality", "target", "score", "words", "n_words", "root", "class", "refers_to", "_lines", "found"]
    texts = [ENGLISH, GERMAN, None, "", ENGLISH]
    rows = [(i, t, "en", t, "u", *["old"] * len(taken)) for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, html string, url string, " + ", ".join(f"{c} string" for c in taken)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/wide.parquet")
    docs = spark.read.parquet(f"{scratch}/wide.parquet")
    assert list(language.fit_prototypes(docs.withColumnRenamed("doc_id", "key"))) == ["en"]
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id bigint, quality int")
    quality.fit_quality(docs, labels)
    judged = rules.apply_rules(docs, labels).collect()
    assert sorted(r.n_words for r in judged) == sorted(len((t or "").split()) for t in texts) and {r.share for r in judged} == {"old"}
    classes = simhash.near_duplicates(docs.withColumn("fp", simhash.fingerprint_udf()("text"))).collect()
    assert len({r["class"] for r in classes}) == 3 and {r.root for r in classes} == {"old"}
    pages = with_row(docs.withColumnRenamed("doc_id", "page_id"))
    least = warc.plan_records(pages, least_bytes=10).where("refers_to is not null").collect()
    assert [(r.page_id, r.refers_to) for r in least] == [(4, 0)]
