"""Token counts of texts by a ``tokenizer.json`` vocabulary, with bounded memory for huge documents.

A huge document is encoded in overlapping chunks, and the chunks are spliced
where both provably go on like the whole text. Where an overlap has no such
place, chunks and overlaps are widened.

Two places are proven. A pre-token starts at the same character in both
chunks: the pre-tokenizer reads on from there without looking back. Or the
overlap lies inside one pre-token (a word without an end in sight) and both
chunks hold the same token at the same place: byte pair merges give exactly
the sequence whose neighbours are all stable as pairs, and each pair of the
spliced sequence stands in one of the two chunks.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK = 1 << 16  # characters encoded at a time; a longer text is huge
OVERLAP = 1 << 10
MARGIN = 16  # characters next to a chunk's edge that may read differently without their context
CACHED = 1 << 19  # words whose counts a task remembers
LONG_WORD = 40  # characters; counts of longer words are not remembered


class Encoded(NamedTuple):
    """Tokens of a chunk: id, first character, character after the last, and whether a pre-token starts here."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    heads: np.ndarray

    def after(self, count: int) -> Encoded:
        return Encoded(*(column[count:] for column in self))


def encode(tokenizer: Tokenizer, text: str, start: int, stop: int) -> Encoded:
    """Tokens of ``text[start:stop]`` with their places in ``text``."""
    found = tokenizer.encode(text[start:stop], add_special_tokens=False)
    spans = np.array(found.offsets, np.int64).reshape(-1, 2) + start
    heads = np.diff(np.array(found.word_ids, np.int64), prepend=-1) != 0
    return Encoded(np.array(found.ids, np.int64), spans[:, 0], spans[:, 1], heads)


def common_boundary(left: Encoded, right: Encoded, begin: int, stop: int) -> tuple[int, int] | None:
    """Tokens of ``left`` and of ``right`` before a place where both go on like the whole text; None without one.

    ``right`` starts at ``begin``, ``left`` ends at ``stop``.
    """
    seen = [np.flatnonzero(e.heads & (e.starts > begin) & (e.starts < stop - MARGIN)) for e in (left, right)]
    inside = [places[e.starts[places] >= begin + MARGIN] for e, places in zip((left, right), seen, strict=True)]
    common, i, j = np.intersect1d(left.starts[inside[0]], right.starts[inside[1]], return_indices=True)
    if len(common):
        return int(inside[0][i[-1]]), int(inside[1][j[-1]])
    if len(seen[0]) or len(seen[1]):
        return None
    # Inside one pre-token: tokens that start with a whole character, not with the rest of one.
    whole = [1 + np.flatnonzero((e.ends[:-1] <= e.starts[1:]) & (e.ends[1:] < stop - MARGIN)) for e in (left, right)]
    _, i, j = np.intersect1d(left.starts[whole[0]], right.starts[whole[1]], return_indices=True)
    i, j = whole[0][i], whole[1][j]
    same = np.flatnonzero((left.ids[i] == right.ids[j]) & (left.ends[i] == right.ends[j]))
    return (int(i[same[-1]]) + 1, int(j[same[-1]]) + 1) if len(same) else None


def count_huge(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text, encoded in overlapping chunks of ``chunk`` characters."""
    left, total = encode(tokenizer, text, 0, chunk), 0
    for stop in range(chunk, len(text), chunk):
        right = encode(tokenizer, text, stop - overlap, stop + chunk)
        cut = common_boundary(left, right, stop - overlap, stop)
        if cut is None:
            return count_huge(tokenizer, text, 2 * chunk, 2 * overlap)
        total += cut[0]
        left = right.after(cut[1])
    return total + len(left.ids)


def count_words(tokenizer: Tokenizer, words: list[str]) -> list[int]:
    """Tokens of each word, encoded together; no token crosses the space between two."""
    text = " ".join(words)
    starts = np.array([0, *accumulate(len(w) + 1 for w in words)])
    word = np.searchsorted(starts, encode(tokenizer, text, 0, len(text)).starts, side="right") - 1
    return np.bincount(word, minlength=len(words)).tolist()


@cache
def load(vocabulary: str) -> tuple[Tokenizer, dict[str, int]]:
    """The tokenizer of a ``tokenizer.json`` content, and the counts of words seen so far."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def count_tokens(texts: list[str | None], vocabulary: str) -> list[int]:
    """Tokens of each text, without added special tokens; 0 for null and empty texts.

    Texts of ordinary length are sums over their words, each encoded once.
    """
    tokenizer, known = load(vocabulary)
    counts = []
    for text in texts:
        if text and len(text) > CHUNK:
            counts.append(count_huge(tokenizer, text))
            continue
        if len(known) > CACHED:
            known.clear()
        words = (text or "").split(" ")
        new = list(set(words).difference(known))
        known.update(zip(new, count_words(tokenizer, new), strict=True))
        counts.append(sum(map(known.__getitem__, words)))
        for word in new:
            if len(word) > LONG_WORD:
                del known[word]
    return counts


def token_count_udf(vocabulary: str):
    """Column function: text to its number of tokens.

    ``vocabulary`` is the content of a ``tokenizer.json`` file whose
    pre-tokenizer parts words at spaces and drops them.
    """

    @F.pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(count_tokens(texts.tolist(), vocabulary), dtype="int64")

    return counted
