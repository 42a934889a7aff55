"""Phrase mining against counts of every run of words. All texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitrine.llm import common, phrases

TEXTS = "lang string, text string, word string, place int"


def mined(rows, least, best):
    counts = defaultdict(Counter)
    for lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(times for phrase, times in f.items() if len(phrase) == 1)
        often = {phrase: times for phrase, times in f.items() if len(phrase) > 1 and times >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= often[p[i:j]]}
        scored = []
        for p in often.keys() - inside:
            score, _, left, right = min((1000 * often[p] * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return Counter(out)


@pytest.mark.parametrize("shard_words", [50, 1 << 20])
def test_phrases(spark, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    draw = np.random.default_rng(2)
    words = np.array(["New", "york", "city", "of", "the", "a\tb", "é", "東京", "stop.", "x\x00y", "\x0bq"])
    rows = [(("en", "de", None)[i % 3], " ".join(words[draw.integers(0, 11, i % 40)]), "w", 1) for i in range(150)]
    rows += [("en", t, "w", 1) for t in (None, "", " . ", "so so so so so so so so", "one")] + [("en", "once upon a time there was, Once upon a time", "w", 1)] * 9
    found = phrases.collocations(spark.createDataFrame(rows, TEXTS).repartition(3), least=6, best=40).collect()
    assert Counter(map(tuple, found)) == mined(rows, 6, 40)


def test_counts_beyond_64_bits(spark):
    a, n, left, right = 7 * 10**11, 9 * 10**13 + 1, 10**12 + 3, 8 * 10**11
    row = (a, n, ["x", "y", "z"], [left, left - 1, a], [right, right - 1, a])
    schema = "a bigint, n bigint, words array<string>, heads array<bigint>, tails array<bigint>"
    cut = phrases.weakest_cut(spark.createDataFrame([row], schema)).first().cut
    assert tuple(cut) == min((1000 * a * n // (x * y), k, x, y) for k, x, y in ((1, left, right - 1), (2, left - 1, right)))


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], TEXTS)).collect() == []


def test_a_frequent_phrase_is_one_row_in_any_number_of_shards(spark, monkeypatch):
    rows = {}

    def stored(df, purpose):
        kept = common.stored(df, purpose)
        rows.setdefault(purpose, []).append(kept.count())
        return kept

    monkeypatch.setattr(phrases, "stored", stored)
    monkeypatch.setattr(phrases, "SHARD_WORDS", 30)
    texts = [("en", "the old mill by the river is closed", "w", 1)] * 40
    for copies in (1, 4):
        phrases.collocations(spark.createDataFrame(texts * copies, TEXTS).repartition(2), least=20 * copies).collect()
    once, often = np.array_split(rows["frequent-phrases"], 2)
    assert sum(once) == sum(often) == 7 + 6 + 5 + 4
