"""Most-viewed products of a stream in a fixed-size summary (Misra-Gries).

Each micro-batch is first counted per product with an ordinary distributed
``groupBy``; the counts are then merged into the stored summary of at most
``capacity`` counters: counters are added, and when more than ``capacity``
remain the (capacity + 1)-th largest value is subtracted from all and the
non-positive ones dropped. This is the mergeable form of the summary: every
stored count undercounts its product by at most N / (capacity + 1) for N
views so far, and any product with more than that many views keeps a
counter. The state is ``capacity`` rows plus the running total, independent
of the number of distinct products, and is replaced atomically per batch,
so a replayed batch after a restart is merged into the same prior state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.events import parse_events
from vitrine.session import materialize
from vitrine.sources.tables import TableStore

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)
TOTAL_KEY = "\u0000total"


def view_counts(batch: DataFrame) -> DataFrame:
    """Views per product name in one micro-batch (exact names, repeats counted)."""
    return (
        batch.where((F.col("event_type") == F.lit("product_view")) & F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def merge_summary(summary: DataFrame, counts: DataFrame, capacity: int) -> DataFrame:
    """Misra-Gries merge of a stored summary with new exact counts (counters only)."""
    added = summary.unionByName(counts).groupBy("product_name").agg(F.sum("count").alias("count"))
    kth = added.orderBy(F.desc("count"), F.asc("product_name")).offset(capacity).limit(1)
    cut = kth.agg(F.coalesce(F.max("count"), F.lit(0)).alias("cut")).scalar()
    return added.select("product_name", (F.col("count") - cut).alias("count")).where(F.col("count") > 0)


class HeavyHitters:
    """A Misra-Gries summary kept as the job-owned table ``name``, replaced with every batch."""

    def __init__(self, store: TableStore, name: str = "heavy_hitters", capacity: int = 2000):
        self.store = store
        self.name = name
        self.capacity = capacity

    def read_state(self) -> DataFrame:
        """Stored counters plus the running total (under a reserved key)."""
        return self.store.read_side(self.name, SUMMARY_SCHEMA)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        state = self.read_state()
        done = state.where(F.col("batch_id") >= batch_id).limit(1).count() > 0
        if done:
            return
        counters = state.where(F.col("product_name") != TOTAL_KEY).select("product_name", "count")
        counts = materialize(view_counts(batch))
        total = state.where(F.col("product_name") == TOTAL_KEY).select("count").unionByName(
            counts.select("count")
        ).agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"))
        merged = merge_summary(counters, counts, self.capacity)
        out = merged.unionByName(total.select(F.lit(TOTAL_KEY).alias("product_name"), "count")).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        self.store.replace_copy(out, self.store.side_path(self.name))

    def report(self, support: float = 0.0075) -> DataFrame:
        """Products whose estimate reaches ``support`` of all views, with their estimates."""
        state = self.read_state()
        total = state.where(F.col("product_name") == TOTAL_KEY).agg(F.max("count")).scalar()
        return state.where(
            (F.col("product_name") != TOTAL_KEY) & (F.col("count") >= F.lit(support) * total)
        ).select("product_name", F.col("count").alias("views_estimate"))


def start_heavy_hitter_job(
    records: DataFrame, summary: HeavyHitters, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Stream product views into the heavy-hitter summary, one merge per micro-batch."""
    views = parse_events(records, fields=["event_type", "product_name"], keep=())
    writer = views.writeStream.foreachBatch(summary.merge).option("checkpointLocation", checkpoint).queryName(
        "heavy_hitters"
    )
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
