"""Text operators against plain versions of their methods, on small made-up texts."""

import math
import re
from collections import Counter
from itertools import groupby, product

import numpy as np

from vitrine.llm import language, licences, main_text, phrases

TEXTS = ["The cat, the hat!", "Ünï çödé 42 x", "a", "1 2 3", "", None, "ab" * 30, "Ελλάδα και 日本語", "don't"]


def plain_profile(text):
    """Sum over letters with their neighbours; what is not a letter stands for a word's edge."""
    total, padded = np.zeros(language.DIMENSIONS), f" {(text or '').lower()} "
    for before, letter, after in zip(padded, padded[1:], padded[2:]):
        if letter.isalpha():
            one, two, three = (language.letter_vector(ord(c) if c.isalpha() else 0) for c in (before, letter, after))
            total += np.roll(one, 2) * np.roll(two, 1) * three
    return total / (np.linalg.norm(total) or 1)


def test_language_profiles():
    assert np.allclose(language.profiles(TEXTS), [plain_profile(t) for t in TEXTS], atol=1e-5)


def test_nearest_prototype(spark):
    known = {"aa": "the cat and the hat", "bb": "η ελλάδα και η κύπρος", "cc": "der hund und die katze"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(known.items())]
    prototypes = language.fit_prototypes(spark.createDataFrame([*rows, (9, "no language", None)], "key bigint, text string, lang string"))
    texts = [*TEXTS, "the hat", "und der hund"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(language.language_udf(prototypes)("text").alias("p")).collect()
    for text, row in zip(texts, found, strict=True):
        cosines = {lang: plain_profile(text) @ plain_profile(sample) for lang, sample in known.items()}
        best = max(cosines, key=cosines.get) if plain_profile(text).any() else "und"
        assert row.p.lang_pred == best
        assert abs(row.p.score - max(0, cosines.get(best, 0))) < 1e-4


def test_licence_cosines(spark):
    templates = {"A": ["Licensed under the A licence, version 2.0", "do as you like"], "B": ["licensed under the B licence"], "C": ["do as you like"]}
    notices = ["licensed under the A licence", "Do as you LIKE", "the the the B", "version 2.0 of 2", "nothing known", "42", "", "licensed licence " * 2000]

    def counts(text):
        return Counter(re.findall(r"[^\W\d_]+|\d+(?:\.\d+)*", text.lower()))

    known = [(name, counts(text)) for name, texts in templates.items() for text in texts]

    def vector(terms):
        return {t: tf * (math.log((1 + len(known)) / (1 + sum(t in k for _, k in known))) + 1) for t, tf in terms.items()}

    expected = {}
    for text in notices:
        mine, found = vector(counts(text)), []
        for name, terms in known:
            its = vector(terms)
            if dot := sum(w * its.get(t, 0) for t, w in mine.items()):
                found.append((-round(dot / math.hypot(*mine.values()) / math.hypot(*its.values()), 9), name))
        if found and -min(found)[0] >= 0.3:
            expected[text] = (min(found)[1], -min(found)[0])
    table = spark.createDataFrame([(t, t) for t in notices], "digest string, text string")
    got = {r.digest: (r.licence, r.cosine) for r in licences.match_templates(table, licences.template_table(spark, templates), 0.3).collect()}
    assert got.keys() == expected.keys() and len(got) > 4
    assert all(got[t][0] == expected[t][0] and abs(got[t][1] - expected[t][1]) < 1e-8 for t in got)


def plain_stretches(lengths):
    """Runs of windows that hold text: where the first line with text stands, where the last one ends, and the largest sum."""
    size, out = main_text.WINDOW, []
    sums = [(i, sum(lengths[max(i, 0) : i + size])) for i in range(1 - size, len(lengths))]
    for holds_text, run in groupby(sums, key=lambda window: window[1] > 0):
        if holds_text:
            run = list(run)
            lines = [i for i in range(max(run[0][0], 0), min(run[-1][0] + size, len(lengths))) if lengths[i]]
            out.append((lines[0], lines[-1] + 1, max(total for _, total in run)))
    return out


def test_text_stretches():
    for size in range(10):
        for lengths in product((0, 5), repeat=size):
            lengths = [length * (i + 1) for i, length in enumerate(lengths)]
            assert main_text.stretches(lengths) == plain_stretches(lengths), lengths


def test_packed_phrase_counts():
    draw = np.random.default_rng(4)
    shards, total = [], Counter()
    for number in range(5):
        pairs = sorted({(int(a), int(b)) for a, b in draw.integers(0, 40, (300, 2))})
        times = draw.integers(1, 9, len(pairs))
        place = (number << phrases.PLACE_BITS) + np.cumsum(times)
        total.update({pair: int(t) for pair, t in zip(pairs, times, strict=True)})
        shards.append(phrases.parcels(np.stack([place, times, *np.array(pairs).T]), bins=7))
    found = {}
    for number in range(7):
        received = [data for shard in shards for its_bin, data in shard.itertuples(index=False) if its_bin == number]
        for row in phrases.sum_bin(received, least=12).itertuples():
            assert found.setdefault((row.prefix, row.suffix), row.a) == row.a
    assert found == {pair: a for pair, a in total.items() if a >= 12}
    assert phrases.parcels(np.zeros((4, 0), np.int64), bins=3).empty
