"""Ranked lexical search in reverse: documents stream past an index of the queries.

The queries ("items") are known in advance, so they are indexed instead of the
documents: the inverted index over their terms goes to every task, and each
document's term counts run through it. A task keeps a bounded heap of the best
documents for every item, and the heaps are merged at the end. Items are taken
in blocks, so the index that is sent has a fixed bound.

A term is a run of letters, digits and non-ASCII characters, A-Z lower-cased.
Scores follow BM25 in whole numbers, so they don't depend on the order of sums.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from vitrine.llm.common import pieces, stored

BEST = 10
BLOCK_ITEMS = 5000  # items that are indexed and broadcast together
BLOCK_CHARS = 1 << 25  # characters that the items of a block have at most, unless one item alone has more
CELLS = 1 << 20  # scores (documents x items) that a task holds at a time

_SPLIT = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> Iterator[list[bytes]]:
    """Terms of a text in order, a bounded piece of it at a time."""
    return map(bytes.split, pieces((text or "").encode("utf-8", "replace").translate(_SPLIT)))


class ItemIndex:
    """Inverted index over the terms of a block of items: for each term the items that hold it, and how often."""

    def __init__(self, texts: list[str | None]):
        held: dict[bytes, Counter] = {}
        for item, text in enumerate(texts):
            for piece in terms(text):
                for term in piece:
                    held.setdefault(term, Counter())[item] += 1
        self.size = len(texts)
        self.number = {term: i for i, term in enumerate(held)}
        self.starts = np.cumsum([0, *map(len, held.values())])
        self.items = np.array([item for c in held.values() for item in c], np.int64)
        self.times = np.array([n for c in held.values() for n in c.values()], np.int64)

    def score(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
        """Scores (documents x items) from the impact of each (document, term)."""
        lengths = self.starts[term + 1] - self.starts[term]
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(self.starts[term], lengths)
        out = np.zeros(docs * self.size, np.int64)
        np.add.at(out, np.repeat(doc, lengths) * self.size + self.items[place], np.repeat(impact, lengths) * self.times[place])
        return out.reshape(docs, self.size)


def term_counts(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Terms of each document that has one: n (with repeats), and the numbers and counts of those in the index.

    A null doc_id is kept as 0 and not ``known``.
    """
    number = index.number

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for known, doc_id, text in batch.itertuples(index=False):
                size, found = 0, Counter()
                for piece in terms(text):
                    size += len(piece)
                    found.update([number[t] for t in piece if t in number])
                if size:
                    rows.append((known, doc_id, size, list(found), list(found.values())))
            yield pd.DataFrame(rows, columns=["known", "doc_id", "n", "terms", "times"])

    doc_id = F.col("doc_id").cast("bigint")
    named = docs.select(doc_id.isNotNull().alias("known"), F.coalesce(doc_id, F.lit(0)).alias("doc_id"), "text")
    return named.mapInPandas(count, "known boolean, doc_id bigint, n bigint, terms array<int>, times array<bigint>")


def best_documents(counts: DataFrame, index: ItemIndex, best: int) -> DataFrame:
    """item (number in the block), doc_id, score and rank of the ``best`` documents of each item."""
    docs, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).collect()
    weight = np.zeros(len(index.number), np.int64)
    for row in held:
        weight[row.term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * row.df + 1)))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: list[list[tuple[int, bool, int]]] = [[] for _ in range(index.size)]  # score, known, -doc_id
        least = np.ones(index.size, np.int64)  # the score from which on a document may enter an item's heap
        step = max(1, CELLS // max(1, index.size))
        for batch in batches:
            for first in range(0, len(batch), step):
                part = batch.iloc[first : first + step]
                known, ids = part["known"].to_numpy(bool), part["doc_id"].to_numpy("int64")
                doc = np.repeat(np.arange(len(part)), part["terms"].map(len))
                term, times = (np.concatenate(part[c].to_list()).astype(np.int64) for c in ("terms", "times"))
                norm = 100 - 75 + 75 * part["n"].to_numpy() * docs // total
                impact = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc]))
                scores = index.score(doc, term, impact, len(part))
                for item in np.flatnonzero((scores >= least).any(axis=0)).tolist():
                    column, heap = scores[:, item], heaps[item]
                    rows = np.flatnonzero(column >= least[item])
                    for row in rows[np.lexsort((ids[rows], ~known[rows], -column[rows]))[:best]].tolist():
                        entry = int(column[row]), bool(known[row]), -int(ids[row])
                        if len(heap) < best:
                            heappush(heap, entry)
                        elif entry > heap[0]:
                            heapreplace(heap, entry)
                    if len(heap) == best:
                        least[item] = heap[0][0]
        rows = [(item, known, -back, score) for item, heap in enumerate(heaps) for score, known, back in heap]
        yield pd.DataFrame(rows, columns=["item", "known", "doc_id", "score"])

    merged = counts.mapInPandas(rank, "item int, known boolean, doc_id bigint, score bigint")
    merged = merged.select("item", F.expr("if(known, doc_id, null)").alias("doc_id"), "score")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items in blocks of a bounded size; one empty block if there are none."""
    block, chars = [], 0
    for row in items.toLocalIterator():
        size = len(row.text or "")
        if block and (len(block) == BLOCK_ITEMS or chars + size > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append(row)
        chars += size
    yield block


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id and score.

    Only scores above 0 count, so an item may have fewer rows or none; equal
    scores rank by doc_id, null ids last. Of equal item rows one counts; an
    item_id with several texts has a ranking for each. A null text has no
    term. Documents are read once for each block of items.
    """
    items = items.select("item_id", "text").distinct()
    names = f"item int, item_id {items.schema['item_id'].dataType.simpleString()}"
    found = []
    for block in item_blocks(items):
        index = ItemIndex([row.text for row in block])
        named = docs.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], names)
        ranked = best_documents(stored(term_counts(docs, index), "term-counts"), index, best)
        found.append(ranked.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)
