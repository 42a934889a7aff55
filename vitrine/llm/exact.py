"""Exact deduplication against a history of texts, through a minimal perfect hash.

The history is kept as an index of its distinct digests. The index is cut into
shards by leading digest bits; a shard's minimal perfect hash sends each of
its n digests to a slot of its own among n slots. A slot holds the full digest
and the locator of the row that won it. A lookup computes a slot and compares
the stored digest byte by byte, so a digest outside the history never passes
for a member. New texts found in the history are repeats; the others are
grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import ROW, stored

SHARD_DIGESTS = 512
#: A slot: the digest, the winner's locator (whether its doc_id is known, doc_id, row number) and the copies seen.
SLOT = np.dtype([("digest", "V32"), ("known", "i8"), ("id", "i8"), ("row", "i8"), ("copies", "i8")])
INDEX_SCHEMA = "shard bigint, levels array<binary>, slots binary"
MERGED_SCHEMA = "digest binary, known bigint, id bigint, row bigint, copies bigint"


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text in UTF-8, 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each digest (four 64-bit words) in the bit array of a level."""
    mixed = words[:, 1] ^ (words[:, 2] * np.uint64(2 * level + 1) + words[:, 3] * np.uint64(level))
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)).astype(np.int64) % size


def build_levels(digests: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct 32-byte digests.

    A digest alone at its place on a level settles there; the rest try the
    next level. With twice as many places as digests, over half settle each time.
    """
    levels, left = [], digests.view("<u8").reshape(-1, 4)
    while len(left):
        places = _places(left, len(levels), 2 * len(left))
        levels.append(np.bincount(places, minlength=2 * len(left)) == 1)
        left = left[~levels[-1][places]]
    return levels


def find_slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """Slot of each digest; -1 where it settles on no level, which proves it new."""
    words, out, before = digests.view("<u8").reshape(-1, 4), np.full(len(digests), -1), 0
    for number, bits in enumerate(levels):
        places = _places(words, number, len(bits))
        here = (out < 0) & bits[places]
        out[here] = before + np.cumsum(bits)[places[here]] - 1
        before += int(bits.sum())
    return out


def _as_slots(frame: pd.DataFrame) -> np.ndarray:
    out = np.zeros(len(frame), SLOT)
    out["digest"] = np.frombuffer(b"".join(frame["digest"]), "V32")
    for name in ("known", "id", "row", "copies"):
        out[name] = frame[name]
    return out


def _distinct(rows: DataFrame) -> DataFrame:
    """One row per digest: the row that stays (largest doc_id, then first in the table) and its copies."""
    known, doc_id = F.col("doc_id").isNotNull().cast("bigint"), F.coalesce("doc_id", F.lit(0))
    rank = F.struct(known.alias("known"), doc_id.alias("id"), (-F.col(ROW)).alias("back"))
    best = rows.groupBy("digest").agg(F.max(rank).alias("w"), F.count(F.lit(1)).alias("copies"))
    return best.select("digest", "w.known", "w.id", (-F.col("w.back")).alias("row"), "copies")


def _sharded(digests: DataFrame, shards: int) -> DataFrame:
    lead = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("bigint")
    return digests.withColumn("shard", lead % shards)


def build_index(distinct: DataFrame, shards: int) -> DataFrame:
    """Index with a row per shard over the distinct digests of a history.

    Digests are uniform and distinct, so shards are even however often one
    text repeats.
    """

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        entries = _as_slots(frame)
        levels = build_levels(entries["digest"].copy())
        placed = np.empty_like(entries)
        placed[find_slots(levels, entries["digest"].copy())] = entries
        packed = [len(bits).to_bytes(8, "little") + np.packbits(bits).tobytes() for bits in levels]
        return pd.DataFrame({"shard": frame["shard"].iloc[:1], "levels": [packed], "slots": [placed.tobytes()]})

    return _sharded(distinct, shards).groupBy("shard").applyInPandas(build, INDEX_SCHEMA)


def merge(distinct: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Look up distinct new digests in the index; return the winner and copies of every digest of either.

    A member of the history adds its copies to its slot and takes the slot
    over if its row ranks higher. A nonmember stands for itself.
    """

    def probe(new: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        asked = _as_slots(new)
        if len(shard):
            held = np.frombuffer(shard["slots"].iloc[0], SLOT).copy()
            levels = [
                np.unpackbits(np.frombuffer(bits[8:], np.uint8), count=int.from_bytes(bits[:8], "little")).astype(bool)
                for bits in shard["levels"].iloc[0]
            ]
            slot = find_slots(levels, asked["digest"].copy())
            member = (slot >= 0) & (held["digest"][slot] == asked["digest"])
            repeats, slot = asked[member], slot[member]
            old = held[slot]
            higher = (repeats["known"] > old["known"]) | (repeats["known"] == old["known"]) & (
                (repeats["id"] > old["id"]) | (repeats["id"] == old["id"]) & (repeats["row"] < old["row"])
            )
            merged = np.where(higher, repeats, old)
            merged["copies"] = repeats["copies"] + old["copies"]
            held[slot] = merged
            asked = np.concatenate([held, asked[~member]])
        return pd.DataFrame({"digest": [d.tobytes() for d in asked["digest"]]} | {n: asked[n] for n in SLOT.names[1:]})

    asked = _sharded(distinct, shards)
    return asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(probe, MERGED_SCHEMA)


def deduplicate(rows: DataFrame, is_history: Column) -> DataFrame:
    """Resolve every row of ``rows`` (doc_id, _row, digest) to the row that stays for its text.

    The rows where ``is_history`` holds form the index, the others are looked
    up in it. Of equal texts the row with the largest doc_id stays, in
    whichever part it is; null ids rank last, and of rows with the same id the
    first in the table stays. Returns doc_id, _row, digest, keep_id,
    group_size and kept for every row; an empty table gives an empty result.
    """
    rows = stored(rows.select("doc_id", ROW, "digest", F.coalesce(is_history, F.lit(False)).alias("_old")), "digests")
    history = stored(_distinct(rows.where("_old")), "history-digests")
    shards = 1 + history.count() // SHARD_DIGESTS
    index = stored(build_index(history, shards), "history-index")
    winners = stored(merge(_distinct(rows.where("not _old")), index, shards), "digest-winners")
    return rows.join(winners, "digest").select(
        "doc_id",
        ROW,
        "digest",
        F.expr("if(known = 1, id, null)").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col(ROW) == F.col("row")).alias("kept"),
    )


def lower_half(rows: DataFrame) -> Column:
    """Whether a row's doc_id lies in the lower half of the range of ids."""
    middle = rows.agg((F.min("doc_id") / 2 + F.max("doc_id") / 2).alias("middle")).first().middle
    return F.col("doc_id") <= F.lit(middle)
