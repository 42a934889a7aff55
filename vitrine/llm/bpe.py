"""Byte-level BPE encoding and decoding by a two-tier lookup.

Text is split into pre-tokens by a pattern. A minimal perfect hash over the
vocabulary resolves every pre-token that is a token itself. The others are
merged from their bytes: a heap holds the mergeable neighbours of a linked list
of parts, lowest rank and leftmost first.
"""

from __future__ import annotations

import base64
import hashlib
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import functions as F

from vitrine.llm.exact import build_levels, find_slots

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between other characters always starts a pre-token.
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
PIECE = 1 << 20  # characters handled at a time, whatever the length of a text
CACHED = 400_000  # encoded words that a task remembers


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token ranks from the content of a .tiktoken file: base64 token and rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a word: join the neighbours whose union has the lowest rank until none has one."""
    size = len(word)
    end = [*range(1, size + 1), 0]  # end of the part that starts here; 0: no part starts here
    before = list(range(-1, size))  # start of the part before
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = end[start]
        if not middle or middle == size or end[middle] != stop:
            continue  # one of the two parts has been joined elsewhere since
        end[start], end[middle] = stop, 0
        before[stop] = start
        if stop < size and (rank := ranks.get(word[start : end[stop]])) is not None:
            heappush(heap, (rank, start, end[stop]))
        if start and (rank := ranks.get(word[before[start] : stop])) is not None:
            heappush(heap, (rank, before[start], stop))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : end[start]]])
        start = end[start]
    return ids


class Encoder:
    """Encodes texts by the ranks of a vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        digests = self._digests(list(ranks))
        self.levels = build_levels(digests)
        order = np.argsort(find_slots(self.levels, digests))
        words, ids = list(ranks), list(ranks.values())
        self.slots = [(words[i], ids[i]) for i in order]
        self.first: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    @staticmethod
    def _digests(words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(hashlib.sha256(w).digest() for w in words), "V32")

    def whole(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """Ids of the pre-tokens that the vocabulary holds."""
        slots = find_slots(self.levels, self._digests(words)).tolist()
        return {w: [self.slots[s][1]] for w, s in zip(words, slots, strict=True) if s >= 0 and self.slots[s][0] == w}

    def _learn(self, words: set[str], prefix: str, cache: dict[str, bytes]) -> None:
        """Encode words that are not in the cache yet; ids are kept as little-endian bytes."""
        split = {w: [t.encode("utf-8", "replace") for t in self.split(prefix + w)] for w in words}
        distinct = list({t for tokens in split.values() for t in tokens})
        known = self.whole(distinct)
        for token in distinct:
            if token not in known:
                known[token] = merge_bytes(token, self.ranks)
        for word, tokens in split.items():
            cache[word] = np.array([i for t in tokens for i in known[t]], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.first) + len(self.spaced) > CACHED:
            self.first, self.spaced = {}, {}
        words = [WORD_BREAK.split(t) for t in texts]
        self._learn({w[0] for w in words} - self.first.keys(), "", self.first)
        self._learn({x for w in words for x in w[1:]} - self.spaced.keys(), " ", self.spaced)
        return [self.first[w[0]] + b"".join(map(self.spaced.__getitem__, w[1:])) for w in words]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def pieces(text: str, size: int = PIECE) -> list[str]:
    """Cut a long text before word breaks, which never part a pre-token."""
    out, start = [], 0
    while len(text) - start > size and (cut := WORD_BREAK.search(text, start + size)):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def encode_udf(rank_file: bytes, with_ids: bool = False, pattern: str = PATTERN):
    """Column function: text to n_tokens, ids_sha256, decoded_sha256 and, if asked for, the ids.

    ``rank_file`` is the content of a .tiktoken file. ids_sha256 is the
    SHA-256 of the ids as little-endian unsigned 32-bit integers,
    decoded_sha256 that of the bytes decoded from them. Null counts as empty.
    """
    held: list[Encoder] = []

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids)
    def encode(texts: pd.Series) -> pd.DataFrame:
        if not held:
            held.append(Encoder(read_ranks(rank_file), pattern))
        encoder = held[0]
        counts, hashes = [0] * len(texts), [(hashlib.sha256(), hashlib.sha256()) for _ in texts]
        ids: list[list[bytes]] = [[] for _ in texts]

        def take(group: list[tuple[int, str]]) -> None:
            for (row, _), found in zip(group, encoder.encode([t for _, t in group]), strict=True):
                counts[row] += len(found) // 4
                hashes[row][0].update(found)
                hashes[row][1].update(encoder.decode(found))
                if with_ids:
                    ids[row].append(found)

        group, size = [], 0
        for row, text in enumerate(texts):
            for piece in pieces(text or ""):
                group.append((row, piece))
                size += len(piece)
                if size >= PIECE:
                    take(group)
                    group, size = [], 0
        take(group)
        out = {"n_tokens": counts, "ids_sha256": [a.hexdigest() for a, _ in hashes], "decoded_sha256": [b.hexdigest() for _, b in hashes]}
        return pd.DataFrame(out | ({"ids": [b"".join(i) for i in ids]} if with_ids else {}))

    return encode
