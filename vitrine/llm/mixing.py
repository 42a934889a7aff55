"""Interleave document sources by target weights with Pfair scheduling.

A source's documents form blocks. With target weight w, block i (from 0) may
run from its release time floor(i / w) and must run before its deadline
ceil((i + 1) / w). Earliest deadline first among the released blocks meets
every deadline on one sequence of slots, so after any number of slots each
source is within one block of its target share, until the first source ends.

Weights are whole parts of a period, so release times and deadlines repeat with
it: one period is scheduled (a table bounded by the period) and every block
finds its slot by a join. Sources of equal weight form a group. The group is
scheduled as one source with the sum of their weights, and its blocks go to the
members in turn. That keeps each member within one block, too: among k members
the turns are off by at most 1 - 1/k of a block, and the group by less than 1/k
for each of them. So there may be any number of sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import ROW, stored
from vitrine.operators.ranking import global_row_number

PERIOD = 1000
BLOCK_ROWS = 16
SHARD_ROWS = 1024  # rows of a source that are ranked together, on average
SMOOTHING = 0.7
NO_SOURCE = "(none)"


def smoothed_parts(sizes: DataFrame, period: int = PERIOD, smoothing: float = SMOOTHING) -> DataFrame:
    """Target weights from source sizes: parts of ``period`` in proportion to rows ** smoothing.

    ``sizes`` has source and rows, one row per source. An exponent below 1
    lifts small sources. Those too small for a part of their own form one group,
    which shares its parts evenly. Every group gets one part, the rest is dealt
    by largest remainder (ties: source name), so the parts add up to ``period``.
    Returns source, rows, group (a source of the group, or null for the small
    ones) and parts (of the group).
    """
    power = F.pow(F.col("rows").cast("double"), F.lit(smoothing))
    total = sizes.agg(F.sum(power)).first()[0]
    own = F.when(power * period >= F.lit(total), F.col("source")).alias("group")
    grouped = sizes.select("source", "rows", own, (power / F.lit(total)).alias("share"))
    everything = Window.partitionBy(F.lit(0))  # at most as many groups as the period has parts
    quota = (F.lit(period) - F.count(F.lit(1)).over(everything)) * F.col("share")
    groups = grouped.groupBy("group").agg(F.sum("share").alias("share")).select("group", quota.alias("quota"))
    spare = F.lit(period) - F.count(F.lit(1)).over(everything) - F.sum(F.floor("quota")).over(everything)
    place = F.row_number().over(everything.orderBy(F.floor("quota") - F.col("quota"), "group"))
    parts = groups.select(F.col("group").alias("_group"), (1 + F.floor("quota") + (place <= spare).cast("int")).cast("int").alias("parts"))
    return grouped.join(parts, F.col("group").eqNullSafe(F.col("_group"))).select("source", "rows", "group", "parts")


def period_schedule(parts: DataFrame) -> DataFrame:
    """One period of slots: source, turn (its block number in the period), slot.

    ``parts`` (source, parts) has one row per source or group; the parts add up to the period.
    """
    table = parts.agg(F.array_sort(F.collect_list(F.struct("source", "parts"))).alias("sources"))
    table = table.where(F.size("sources") > 0).select(
        "sources", F.expr("aggregate(sources, 0, (n, s) -> n + s.parts)").alias("period")
    )
    # done: blocks of each source that have run; order: the source's place in ``sources`` for each slot so far.
    # Block d of a source with p parts is released at floor(d * period / p), its deadline is ceil((d + 1) * period / p).
    run = """
        aggregate(
          sequence(0, period - 1),
          named_struct('done', transform(sources, s -> 0), 'order', cast(array() as array<int>)),
          (state, slot) -> transform(
            array(array_min(transform(sources, (s, i) -> if(
              state.done[i] < s.parts and floor(state.done[i] * bigint(period) / s.parts) <= slot,
              named_struct('deadline', ceil((state.done[i] + 1) * bigint(period) / s.parts), 'i', i),
              null))).i),
            next -> named_struct(
              'done', transform(state.done, (d, i) -> if(i = next, d + 1, d)),
              'order', concat(state.order, array(next)))
          )[0],
          state -> state.order)
    """
    slots = table.select("sources", F.posexplode(F.expr(run)).alias("slot", "i"))
    turn = F.row_number().over(Window.partitionBy("i").orderBy("slot")) - 1
    return slots.select(F.expr("sources[i].source").alias("source"), turn.alias("turn"), "slot")


def interleave(rows: DataFrame, weights: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``_place`` to every row of ``rows`` (source, a ``_row`` number and more).

    _place has source, block (number within the source), slot (place of the
    block in the mix, unique per block), parts and period (target weight =
    parts / period). ``weights`` has source and parts (whole, at least 1) for
    every source; without it, ``smoothed_parts`` sets them. A null source is a
    source of its own, named ``(none)``. Nothing is dropped or repeated: when a
    source ends, its later slots stay empty and the others go on.

    Every block holds ``block_rows`` rows, but for a source's last. A source's
    rows are taken in the order of a hash of their number: the hash deals them
    to shards of about ``SHARD_ROWS``, which are ranked one by one and follow
    each other, so no task ranks a whole source. The rows are shuffled once:
    pass the columns that identify them and join the texts afterwards.
    """
    source = F.coalesce("source", F.lit(NO_SOURCE))
    sizes = stored(rows.groupBy(source.alias("source")).agg(F.count(F.lit(1)).alias("rows")), "source-sizes")
    if weights is None:
        parts = smoothed_parts(sizes)
    else:  # sources of equal weight form a group, named by its weight
        parts = sizes.join(weights.select("source", "parts"), "source", "left").withColumn("group", F.col("parts").cast("string"))
        if not parts.where("parts is null or parts < 1").isEmpty():
            raise ValueError("every source needs a whole target weight of at least one part of the period")
        parts = parts.withColumn("parts", F.sum("parts").over(Window.partitionBy("group")).cast("int"))
    member = F.struct(F.col("group").isNull().alias("small"), "group", "source")
    parts = global_row_number(parts, [member], "number")
    of_group = Window.partitionBy("group")
    turns_of = F.struct("rows", "parts", "group", (F.col("number") - F.min("number").over(of_group)).alias("member"), F.count(F.lit(1)).over(of_group).alias("members"))
    sized = stored(parts.select(F.col("source").alias("_source"), turns_of.alias("_size")), "mix-parts")
    groups = sized.select(F.coalesce("_size.group", F.lit("")).alias("source"), "_size.parts", F.col("_size.group").isNull().alias("small")).distinct()
    schedule = stored(period_schedule(groups.select(F.struct("small", "source").alias("source"), "parts")), "mix-schedule")
    period = groups.agg(F.sum("parts")).first()[0] or 1

    share = F.shiftrightunsigned(F.xxhash64(ROW), 11) / float(1 << 53)  # 0 or more, below 1
    shard = F.struct("_source", F.floor(share * F.ceil(F.col("_size.rows") / SHARD_ROWS)).alias("number"))
    dealt = rows.join(sized, source == F.col("_source")).withColumn("_shard", shard)
    earlier = Window.partitionBy("_shard._source").orderBy("_shard.number").rowsBetween(Window.unboundedPreceding, -1)
    shards = dealt.groupBy("_shard").agg(F.count(F.lit(1)).alias("n"))
    shards = stored(shards.select("_shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")), "mix-shards")

    within = F.row_number().over(Window.partitionBy("_shard").orderBy(share, ROW)) - 1
    turns = schedule.select(F.struct("source.small", "source.source", F.col("turn").cast("bigint").alias("turn")).alias("_turn"), F.col("slot").alias("_slot"))
    group = F.col("_size.group")
    placed = (
        dealt.withColumn("_within", within)
        .join(shards, "_shard")
        .withColumn("_block", F.floor((F.col("_before") + F.col("_within")) / block_rows))
        .withColumn("_nth", F.col("_block") * F.col("_size.members") + F.col("_size.member"))  # the block's number in its group
        .withColumn("_turn", F.struct(group.isNull().alias("small"), F.coalesce(group, F.lit("")).alias("source"), (F.col("_nth") % F.col("_size.parts")).alias("turn")))
        .join(F.broadcast(turns), "_turn")
    )
    slot = F.floor(F.col("_nth") / F.col("_size.parts")) * period + F.col("_slot")
    weight = F.col("_size.parts").alias("parts"), (F.col("_size.members") * period).alias("period")
    place = F.struct(F.col("_source").alias("source"), F.col("_block").alias("block"), slot.alias("slot"), *weight)
    return placed.select(*rows.columns, place.alias("_place"))
