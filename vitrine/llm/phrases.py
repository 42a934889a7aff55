"""Phrase collocations by an FM-index per shard of the corpus.

Each task turns its texts into word ids and indexes them by their Burrows-
Wheeler transform: the suffixes of the shard in sorted order, each kept as the
word before it. The occurrences of a phrase are an interval of that order, and those
with one more word are intervals within it.

Each shard learns which of its words are frequent in the whole corpus and counts
the pairs of such words, then the longer phrases of frequent pairs. This loses
none: a phrase is never more frequent than its parts. The shards send their
counts in packed parcels, one for each bin of phrases, since most phrases are
rare and end there. A bin returns one row for each frequent phrase, however many
shards hold it; the shards know frequent pairs by a bit filter of fixed size,
whose chance hits are counted and dropped like other rare phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import pieces, stored

MOST_WORDS = 5
LEAST_COUNT = 100
BEST = 2000
SHARD_WORDS = 1 << 22  # words after which a task starts a new shard; a document is never cut
NO_LANGUAGE = "und"
PLACE_BITS = 31  # a place is a shard's number and a position in it
BIN_WORDS = 1 << 20  # words of the corpus for each bin of phrases of one length; a bin has no more counts than that on average
PAIR_BITS = 1 << 26  # size of the filter of frequent pairs
SLOTS = 1 << 20  # sums by which a bin rules out most rare phrases before it sorts the others

_BREAK = b"\xff"  # never part of a UTF-8 text
_SPLIT = bytes(c + 32 if 65 <= c <= 90 else 255 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))


class Shard:
    """Word ids of the texts of one task; 0 stands for a break that no phrase crosses."""

    def __init__(self) -> None:
        ids = count(1).__next__
        self.words: defaultdict[str, defaultdict[bytes, int]] = defaultdict(lambda: defaultdict(ids, {_BREAK: 0}))
        self.texts = [np.zeros(1, np.int32)]
        self.size = 0

    def add(self, lang: str, text: str) -> None:
        for piece in pieces(text.encode("utf-8", "replace").translate(_SPLIT)):
            found = piece.replace(_BREAK, b" \xff ").split()
            self.texts.append(np.fromiter(map(self.words[lang].__getitem__, found), np.int32, len(found)))
            self.size += len(found)
        self.texts.append(self.texts[0])

    def index(self, number: int) -> pd.DataFrame:
        """One row with the transform, and one for each word with its interval."""
        text = np.concatenate(self.texts)
        text = text[np.append(True, (text[1:] > 0) | (text[:-1] > 0))]  # one break is enough
        by_count = np.argsort(-np.bincount(text)[1:], kind="stable") + 1  # frequent words get small ids, which pack well
        renumber = np.zeros(len(by_count) + 1, np.int32)
        renumber[by_count] = np.arange(1, len(by_count) + 1)
        text = renumber[text]
        order = np.arange(len(text))
        for ahead in reversed(range(MOST_WORDS)):
            order = order[np.argsort(np.roll(text, -ahead)[order], kind="stable")]
        times = np.bincount(text)
        starts = np.cumsum(times) - times
        words = [(lang, word.decode(), renumber[i]) for lang, ids in self.words.items() for word, i in ids.items() if i]
        out = pd.DataFrame(words, columns=["lang", "word", "id"])
        out["place"] = (number << PLACE_BITS) + starts[out["id"]]
        out["times"] = times[out.pop("id")]
        head = pd.DataFrame({"place": [number << PLACE_BITS], "transform": [pack(text[order - 1])]})
        return pd.concat([head, out]).astype({"times": "Int64"})[["place", "transform", "lang", "word", "times"]]


def pack(ids: np.ndarray) -> bytes:
    """Compress 32-bit ids: small ones as bytes, the others apart, with their first bytes together, then their second, and so on."""
    large = ids[ids >= 255].astype("<i4").view(np.uint8).reshape(-1, 4)
    return zstandard.compress(len(ids).to_bytes(8, "little") + np.minimum(ids, 255).astype(np.uint8).tobytes() + large.T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    content = zstandard.decompress(data)
    small = np.frombuffer(content, np.uint8, int.from_bytes(content[:8], "little"), 8)
    ids = small.astype(np.int32)
    ids[small == 255] = np.frombuffer(content, np.uint8, -1, 8 + len(ids)).reshape(4, -1).T.copy().view("<i4").ravel()
    return ids


def index_texts(docs: DataFrame) -> DataFrame:
    """Index the texts (lang, text) where they are read: rows with a shard's transform and rows with its words.

    ``place`` is where a word's interval starts in its shard; ``times`` is the interval's length.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, shard = count(TaskContext.get().partitionId() << 12), Shard()
        for batch in batches:
            for lang, text in batch.itertuples(index=False):
                shard.add(lang, text)
                if shard.size >= SHARD_WORDS:
                    yield shard.index(next(numbers))
                    shard = Shard()
        if shard.size:
            yield shard.index(next(numbers))

    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(build, "place bigint, transform binary, lang string, word string, times bigint")


def extend(follows: np.ndarray, intervals: np.ndarray, steps: int) -> Iterator[np.ndarray]:
    """Intervals of the phrases one word longer than the given ones, then two words longer, and so on.

    Only phrases that consist of given ones throughout are found. ``intervals``
    has a column for each phrase, in order of place, with the rows place, times
    and one for each word. ``follows`` says where the suffix after each suffix's
    first word stands.
    """
    last = np.full(len(follows), -1, np.int32)
    last[spread(*intervals[:2])] = np.repeat(intervals[-1], intervals[1])
    for _ in range(steps):
        last = last[follows]  # the last word of the longer phrase at each suffix
        at, phrase = spread(*intervals[:2]), np.repeat(np.arange(intervals.shape[1], dtype=np.int32), intervals[1])
        known = last[at] >= 0
        at, phrase = at[known], phrase[known]
        added = last[at]
        first = np.flatnonzero(np.diff(phrase, prepend=-1) | np.diff(added, prepend=-1))
        intervals = np.vstack([at[first], np.diff(first, append=len(at)), intervals[2:, phrase[first]], added[first]]).astype(np.int32)
        yield intervals


def spread(place: np.ndarray, times: np.ndarray) -> np.ndarray:
    """All positions of the intervals, one interval after the other."""
    return np.repeat(place - np.cumsum(times) + times, times) + np.arange(times.sum())


def mixed(words: np.ndarray) -> np.ndarray:
    """A hash of each phrase; ``words`` has a row for each word."""
    out = np.zeros(words.shape[1], np.uint64)
    for word in words:
        out = (out ^ word.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def filter_bit(words: np.ndarray) -> np.ndarray:
    return (mixed(words) % np.uint64(PAIR_BITS)).astype(np.int64)


def parcels(intervals: np.ndarray, bins: int) -> pd.DataFrame:
    """Pack the counts of a shard's phrases into one row for each bin; a phrase has the same bin in all shards.

    ``intervals`` has the rows place, times and one for each word. The places mean nothing outside the shard and stay there.
    """
    its_bin = ((mixed(intervals[2:]) >> np.uint64(32)) % np.uint64(bins)).astype(np.min_scalar_type(bins))
    order = np.argsort(its_bin, kind="stable")
    found, starts = np.unique(its_bin[order], return_index=True)
    packed = []
    for start, stop in zip(starts, [*starts[1:], len(order)], strict=False):
        part = intervals[1:, order[start:stop]].astype("<i8", order="C")
        content = part.view(np.uint8).reshape(len(part), -1, 8).transpose(0, 2, 1).tobytes()
        packed.append(zstandard.compress(len(part).to_bytes(1, "little") + content))
    return pd.DataFrame({"bin": found.astype(np.int64), "counts": packed})


def unpack_parcel(data: bytes) -> np.ndarray:
    content = zstandard.decompress(data)
    return np.frombuffer(content, np.uint8, -1, 1).reshape(content[0], 8, -1).transpose(0, 2, 1).copy().view("<i8")[..., 0]


def sum_bin(received: Iterable[bytes], least: int) -> pd.DataFrame:
    """The phrases of a bin that all shards together hold ``least`` times or more.

    Returns each phrase's first word (prefix), the words between, its last word (suffix), its count (a) and its bit in a filter.
    """
    counts = np.concatenate([unpack_parcel(data) for data in received], axis=1)
    slot = (mixed(counts[1:]) % np.uint64(SLOTS)).astype(np.int64)
    counts = counts[:, np.bincount(slot, counts[0])[slot] >= least]  # phrases that are rare together are rare
    counts = counts[:, np.lexsort(counts[1:])]
    first = np.flatnonzero(np.diff(counts[1:], prepend=-1).any(axis=0))
    a, words = np.add.reduceat(counts[0], first), counts[1:, first]
    out = pd.DataFrame({"prefix": words[0], "between": list(words[1:-1].T), "suffix": words[-1], "a": a})
    out["bit"] = filter_bit(words)
    return out[out["a"] >= least]


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bytes with the bits of the frequent pairs set."""
    size = 8 * 4096  # bits in one of Spark's bitmaps
    maps = pairs.groupBy(F.expr(f"bit div {size}").alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % size).alias("bits"))
    out = np.zeros((PAIR_BITS // size, size // 8), np.uint8)
    for part, bits in maps.toLocalIterator():
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def frequent_phrases(transforms: DataFrame, words: DataFrame, bins: int, least: int, pairs: DataFrame | None = None) -> DataFrame:
    """The pairs of words found ``least`` times or more or, given these, the longer phrases; one row for each.

    ``words`` holds the intervals (shard, place, times) of the frequent words and their names (phrase).
    """
    known = None if pairs is None else pairs.sparkSession.sparkContext.broadcast(pair_filter(pairs))

    def send(shard: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        words = words.sort_values("place")
        names = words["phrase"].to_numpy()
        follows = np.argsort(unpack(shard["transform"].iloc[0]), kind="stable").astype(np.int32)
        single = np.stack([words["place"] - shard["place"].iloc[0], words["times"], np.arange(len(words))]).astype(np.int32)
        found = extend(follows, single, 1)
        if known is not None:
            double = next(found)
            bit = filter_bit(names[double[2:]])
            found = extend(follows, double[:, known.value[bit >> 3] >> (bit & 7) & 1 > 0], MOST_WORDS - 2)
        sent = [parcels(np.vstack([i[:2], names[i[2:]]]), bins).assign(size=len(i) - 2) for i in found]
        return pd.concat(sent)[["size", "bin", "counts"]]

    def receive(rows: pd.DataFrame) -> pd.DataFrame:
        return sum_bin(rows["counts"], least)

    sent = transforms.groupBy("shard").cogroup(words.groupBy("shard")).applyInPandas(send, "size int, bin bigint, counts binary")
    schema = "prefix bigint, between array<bigint>, suffix bigint, a bigint, bit bigint"
    return stored(sent.groupBy("size", "bin").applyInPandas(receive, schema), "frequent-phrases")


def frequent(words: DataFrame, least: int) -> DataFrame:
    """Sum the shards' counts of each word into ``a`` and keep those found ``least`` times or more.

    ``phrase`` names the word: the first place where it stands. A word has at most one row for each shard.
    """
    same = Window.partitionBy("lang", "word")
    summed = words.withColumns({"a": F.sum("times").over(same), "phrase": F.min("place").over(same)})
    return stored(summed.where(F.col("a") >= least), "frequent-words")


def join_parts(longer: DataFrame, parts: DataFrame) -> DataFrame:
    """Words and counts of phrases from those of their parts, which are one word shorter.

    ``heads`` has the counts of a phrase's first word, first two words and so on, ``tails`` those of its last ones.
    """
    longer = longer.select(
        "a",
        F.concat(F.array("prefix"), "between").alias("front"),
        F.concat("between", F.array("suffix")).alias("back"),
        F.concat(F.array("prefix"), "between", F.array("suffix")).alias("phrase"),
    )
    front = parts.select(F.col("phrase").alias("front"), "lang", "words", "heads")
    back = parts.select(F.col("phrase").alias("back"), F.element_at("words", -1).alias("last"), "tails")
    return longer.join(front, "front").join(back, "back").select(
        "phrase",
        "a",
        "front",
        "back",
        "lang",
        F.array_append("words", F.col("last")).alias("words"),
        F.array_append("heads", F.col("a")).alias("heads"),
        F.array_append("tails", F.col("a")).alias("tails"),
    )


def weakest_cut(phrases: DataFrame) -> DataFrame:
    """Add ``cut``: score, k, l and r where a phrase's first k words hold least to the rest; of equal ones the first.

    Products of counts may pass 64 bits, so they are taken as decimals.
    """
    wide = "decimal(38, 0)"
    cut = f"""transform(sequence(1, size(words) - 1), k -> struct(
        cast(1000 * cast(a as {wide}) * n as {wide}) div (cast(heads[k - 1] as {wide}) * tails[size(words) - k - 1]) as score,
        k, heads[k - 1] as l, tails[size(words) - k - 1] as r))"""
    return phrases.withColumn("cut", F.array_min(F.expr(cut)))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to five words for each language of the texts (lang, text).

    A phrase of words that are found together more often than apart scores
    high: at its weakest cut into l and r occurrences of its two parts,
    floor(1000 * a * n / (l * r)), for a occurrences among n words. Phrases
    with fewer than ``least`` occurrences are left out, as are those that only
    occur inside one longer phrase. Texts in no language belong to ``und``.

    Returns lang, rank, phrase, a, l, r, n and score.
    """
    shards = stored(index_texts(docs), "phrase-shards")
    shard = F.shiftright("place", PLACE_BITS).alias("shard")
    transforms = shards.where("transform is not null").select(shard, "place", "transform")
    words = shards.where("word is not null").select("place", "times", "lang", "word")
    total = words.groupBy("lang").agg(F.sum("times").alias("n"))

    bins = (total.agg(F.sum("n")).first()[0] or 0) // BIN_WORDS + 1
    known = frequent(words, least)
    intervals = known.select(shard, "place", "times", "phrase")
    pairs = frequent_phrases(transforms, intervals, bins, least)
    found = pairs.union(frequent_phrases(transforms, intervals, bins, least, pairs))
    single = F.array("a")
    levels = [
        known.where("place = phrase").select(
            F.array("phrase").alias("phrase"), "a", "lang", F.array("word").alias("words"), single.alias("heads"), single.alias("tails")
        )
    ]
    for size in range(2, MOST_WORDS + 1):
        levels.append(stored(join_parts(found.where(F.size("between") == size - 2), levels[-1]), "phrases"))

    candidates = []
    for phrases, longer in zip(levels[1:], [*levels[2:], None], strict=True):
        if longer is not None:  # of the phrases around one, those a word longer are the most frequent
            around = longer.select(F.explode(F.array("front", "back")).alias("phrase"), "a")
            phrases = phrases.join(around, ["phrase", "a"], "left_anti")
        candidates.append(phrases.select("lang", "a", "words", "heads", "tails"))

    scored = weakest_cut(reduce(DataFrame.union, candidates).join(total, "lang"))
    phrase = F.array_join("words", " ").alias("phrase")
    scored = scored.select("lang", phrase, "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

