"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints at most 2r bits apart share a value within r bits of both.
So every distinct fingerprint emits all its variants within r bits, equal
variants meet in a shuffle, and fingerprints that meet are linked after their
distance is checked. Components of the links are the near-duplicate classes.

Variants with the same leading bits travel as one record and are spelled out
where they arrive: a fingerprint is sent once to each bucket of leading bits
that its variants reach, not once for each of its 2,081 variants (r = 2).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import stored
from vitrine.operators.graph import components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BUCKET_VARIANTS = 1 << 19
MOST_VARIANTS = 1 << 21  # a bucket with more is split by SPLIT_BITS further bits
SPLIT_BITS = 8
PIECE = 1 << 16  # shingles hashed at a time, whatever the length of a text


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text as a signed integer; 0 for a text without a word.

    A-Z are lower-cased; words are parted by ASCII white space. Every shingle
    counts, repeats included; a text with fewer words is one shingle. A bit is
    set when more than half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle_words:
        starts, ends = starts[: 1 - shingle_words], ends[shingle_words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), PIECE):
        spans = zip(starts[at : at + PIECE].tolist(), ends[at : at + PIECE].tolist(), strict=True)
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_udf(shingle_words: int = SHINGLE_WORDS):
    """Column function: text to its fingerprint."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints


def flips(bits: int, most: int) -> list[int]:
    """All masks over the lowest ``bits`` bits with at most ``most`` of them set."""
    return [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]


def _linked(values: np.ndarray, bucket: int, lead: int, radius: int, max_bits: int) -> np.ndarray:
    """Links (smaller, larger) that join all fingerprints sharing a variant with leading bits ``bucket``."""
    low = np.uint64(64 - lead)
    top = np.bitwise_count((values >> low) ^ np.uint64(bucket))
    below = values & ((np.uint64(1) << low) - np.uint64(1))
    variants, owners = [], []
    for used in range(radius + 1):
        here = np.flatnonzero(top == used)
        masks = np.array(flips(64 - lead, radius - used), np.uint64)
        variants.append((below[here, None] ^ masks).ravel())
        owners.append(np.repeat(here, len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    same = np.flatnonzero(variant[1:] == variant[:-1])
    a, b = values[owner[same]], values[owner[same + 1]]  # a chain joins all that share a variant
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    return pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= max_bits]


def _forest(pairs: np.ndarray) -> list[tuple[int, int]]:
    """(root, member) for each value in ``pairs`` but the roots, the smallest of their component."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for a, b in pairs.tolist():
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [(root(x), x) for x in list(parent) if root(x) != x]


def ball_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all distinct fingerprints (column ``fp``) at most ``max_bits`` bits apart.

    Returns a and b. Not every pair is listed: fingerprints that share a
    variant are joined by a chain, and links within a bucket are cut to a
    spanning forest, so a group of k gives about k links for each bucket it
    reaches, not k squared. Both leave the components as they are.

    Buckets that hold too many variants are split by further bits, up to all
    64: then a bucket is one variant, which few fingerprints have.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: two balls of one radius cover an even distance")
    radius = max_bits // 2
    variants = len(flips(64, radius))
    # So many leading bits that a bucket holds BUCKET_VARIANTS variants on average; each more bit halves it.
    lead = min(48, max(9, (fingerprints.count() * variants // BUCKET_VARIANTS).bit_length()))
    reached = F.explode(F.array(*(F.lit(mask) for mask in flips(lead, radius))))
    sent = fingerprints.select("fp", reached.alias("mask")).select(
        "fp", F.shiftrightunsigned("fp", 64 - lead).bitwiseXOR(F.col("mask")).alias("bucket")
    )

    links = None
    while True:
        used = F.bit_count(F.shiftrightunsigned("fp", 64 - lead).bitwiseXOR(F.col("bucket")))
        held = F.element_at(F.array(*(F.lit(len(flips(64 - lead, radius - n))) for n in range(radius + 1))), used + 1)
        full = stored(sent.groupBy("bucket").agg(F.sum(held).alias("n")).where(F.col("n") > MOST_VARIANTS).select("bucket"), "full-buckets")
        last = lead == 64 or full.isEmpty()
        here = (sent if last else sent.join(full, "bucket", "left_anti")).groupBy("bucket")
        found = here.applyInPandas(_meeting(lead, radius, max_bits), "a bigint, b bigint")
        links = found if links is None else links.union(found)
        if last:
            return links.distinct()
        more = min(SPLIT_BITS, 64 - lead)
        masks = F.explode(F.array(*(F.lit(mask) for mask in flips(more, radius))))
        split = sent.join(full, "bucket", "left_semi").select("fp", "bucket", used.alias("used"), masks.alias("mask"))
        lead += more
        next_bits = F.shiftrightunsigned("fp", 64 - lead).bitwiseAND(F.lit((1 << more) - 1)).bitwiseXOR(F.col("mask"))
        split = split.where(F.col("used") + F.bit_count("mask") <= radius)
        sent = stored(split.select("fp", F.shiftleft("bucket", more).bitwiseOR(next_bits).alias("bucket")), "split-buckets")


def _meeting(lead: int, radius: int, max_bits: int):
    """Function of a bucket of ``lead`` leading bits and its fingerprints to their links."""

    def meet(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fp"].to_numpy("int64").view(np.uint64)
        links = np.array(_forest(_linked(values, int(key[0]) % (1 << 64), lead, radius, max_bits)), np.uint64).reshape(-1, 2)
        return pd.DataFrame(links.view(np.int64), columns=["a", "b"])

    return meet


def near_duplicates(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``class`` to every row of ``rows`` (with a fingerprint ``fp``): equal for connected fingerprints.

    A ``class`` column that ``rows`` already has is replaced.

    The class is the smallest fingerprint of the component. Exact copies share
    a fingerprint and are looked at once.
    """
    distinct = stored(rows.select("fp").distinct(), "fingerprints")
    roots = stored(components(ball_links(distinct, max_bits)), "classes")
    roots = roots.withColumnsRenamed({"node": "fp", "root": "_root"})
    return rows.join(roots, "fp", "left").withColumn("class", F.coalesce("_root", "fp")).drop("_root")
