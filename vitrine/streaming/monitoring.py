"""Streaming jobs for stream monitoring: deduplication, sessions, per-minute counts, crossings.

The first three use Spark's built-in stateful operators, whose state is
bounded by a watermark and kept in the checkpoint:

* ``dropDuplicatesWithinWatermark`` forgets an event id once the watermark
  (on broker time, which every record has) has passed it;
* ``session_window`` closes a browsing session once the watermark passes its
  end, and emits it once;
* a windowed count on broker time emits each minute once it is finished;
* low-stock crossings keep the last level per key with
  ``applyInPandasWithState``, the one custom stateful operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from vitrine.operators.events import parse_events
from vitrine.operators.journeys import VIEW_FIELDS, product_views, sessions
from vitrine.operators.stock import STOCK_FIELDS, STOCK_KEY, stock_updates
from vitrine.streaming.jobs import _start

DEDUP_COLUMNS = ["record_id", "event_id", "event_time", "platform", "event_type", "total"]


def dedup_stream(records: DataFrame, horizon: str = "3 days") -> DataFrame:
    """Events with redelivered copies dropped; ids are remembered for ``horizon`` of broker time."""
    typed = parse_events(
        records, fields=["event_id", "timestamp", "platform", "event_type", "total"], keep=("record_id", "broker_ts")
    ).withWatermark("broker_ts", horizon)
    keyed = typed.where(F.col("event_id").isNotNull()).dropDuplicatesWithinWatermark(["event_id"])
    return keyed.select(*DEDUP_COLUMNS).unionByName(typed.where(F.col("event_id").isNull()).select(*DEDUP_COLUMNS))


def session_stream(records: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Closed browsing sessions (30-minute gap) under a ``delay`` event-time watermark."""
    views = product_views(parse_events(records, fields=VIEW_FIELDS, keep=()))
    return sessions(views.withWatermark("event_time", delay), streaming=True)


def event_count_stream(records: DataFrame, delay: str = "5 minutes") -> DataFrame:
    """Records and corrupt records per broker minute, platform and event type."""
    typed = parse_events(records, keep=("broker_ts",)).withWatermark("broker_ts", delay)
    return typed.groupBy(F.window("broker_ts", "1 minute").alias("w"), "platform", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("is_corrupt"), 1)).alias("corrupt")
    ).select(F.col("w.start").alias("window_start"), "platform", "event_type", "events", "corrupt")


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    fmt: str = "parquet",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a streaming frame to a folder with its own checkpoint (state partitions fixed at first start)."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer, trigger, path, state_partitions, df.sparkSession)


CROSSING_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("previous_quantity", T.IntegerType()),
    ]
)
LAST_LEVEL_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("stock_quantity", T.IntegerType()),
    ]
)


def _crossings(threshold: int):
    def step(key, batches, state):
        import pandas as pd

        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows.drop_duplicates(["event_id", "event_time", "stock_quantity"])
        rows = rows.sort_values(["event_time", "event_id"], kind="mergesort")
        last = state.get if state.exists else None
        if last is not None:
            # Updates at or before the stored one were already judged.
            after = (rows["event_time"] > last[0]) | ((rows["event_time"] == last[0]) & (rows["event_id"] > last[1]))
            rows = rows[after]
        if rows.empty:
            return
        levels = rows["stock_quantity"].tolist()
        previous = [last[2] if last is not None else None] + levels[:-1]
        out = rows.assign(previous_quantity=previous)
        prev_num = pd.to_numeric(out["previous_quantity"], errors="coerce")
        hit = (out["stock_quantity"] < threshold) & (prev_num.isna() | (prev_num >= threshold))
        tail = rows.iloc[-1]
        state.update((tail["event_time"], tail["event_id"], int(tail["stock_quantity"])))
        found = out[hit]
        if not found.empty:
            yield pd.DataFrame(
                {
                    "platform": key[0],
                    "product_name": key[1],
                    "warehouse": key[2],
                    "event_time": found["event_time"],
                    "event_id": found["event_id"],
                    "stock_quantity": found["stock_quantity"].astype("int32"),
                    "previous_quantity": found["previous_quantity"].astype("Int32"),
                }
            )

    return step


def crossing_stream(records: DataFrame, threshold: int = 10) -> DataFrame:
    """Low-stock crossings as updates arrive: the last level per key is the only state.

    Within a micro-batch a key's updates are ordered by event time, then
    event id; the first is compared with the stored last level. Updates not
    after the stored one are ignored, so a restart or a replayed batch emits
    no crossing twice. Per-key state is one row, whatever the key's volume.
    """
    updates = stock_updates(parse_events(records, fields=STOCK_FIELDS, keep=()))
    return updates.groupBy(*STOCK_KEY).applyInPandasWithState(
        _crossings(threshold), CROSSING_SCHEMA, LAST_LEVEL_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
