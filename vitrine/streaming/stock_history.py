"""Keep the versioned stock history up to date from the raw archive.

The job streams the archive's new rows and merges their stock updates into the
``stock_history`` table. A key's versions that had ended before its first new
update stay as they are. The version open at that moment and all updates since
are put in order again, so an update that arrives late lands in its place, also
between two equal levels. Those updates come from the archive's event dates from
then on; older dates are not read. A merge that is run again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.stock import STOCK_KEY, level_versions, stock_updates
from vitrine.session import materialize
from vitrine.sources.tables import TableStore
from vitrine.streaming.jobs import _start

HISTORY_TABLE = "stock_history"
HISTORY_SCHEMA = (
    "platform string, product_name string, warehouse string, event_id string, stock_quantity int,"
    " valid_from timestamp, valid_to timestamp, is_current boolean"
)


def read_stock_history(store: TableStore) -> DataFrame:
    """All versions of all stock levels; empty before the first merge."""
    return store.read_side(HISTORY_TABLE, HISTORY_SCHEMA)


def merge_stock_history(store: TableStore, new: DataFrame) -> None:
    """Merge stock updates, already in the archive, into ``stock_history``.

    ``new`` has the key columns and event_time. Updates without a key, time or
    level are not part of the history (``stock_updates`` leaves them out).
    """
    since = materialize(new.groupBy(*STOCK_KEY).agg(F.min("event_time").alias("_since")))
    first = since.agg(F.min("_since")).first()[0]
    if first is None:
        return
    held = read_stock_history(store).join(since, STOCK_KEY, "left")
    ended = F.col("_since").isNull() | (F.col("valid_to") < F.col("_since"))
    stays = held.where(F.coalesce(ended, F.lit(False))).drop("_since")
    # The one version that was open at the first new update: what came in it since its start has the same level.
    open_then = held.where((F.col("valid_from") < F.col("_since")) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("_since"))))
    archived = store.read("raw_events").where(F.col("event_date") >= F.to_date(F.lit(first)))
    later = stock_updates(archived).join(since, STOCK_KEY).where(F.col("event_time") >= F.col("_since")).drop("_since")
    starts = open_then.select(*STOCK_KEY, "event_id", F.col("valid_from").alias("event_time"), "stock_quantity")
    store.replace_copy(stays.unionByName(level_versions(starts.unionByName(later))), store.side_path(HISTORY_TABLE))


def start_stock_history_job(store: TableStore, trigger: str | None = None) -> StreamingQuery:
    """Merge the stock updates that the archive job appends into ``stock_history``.

    Each merge writes the table once more, so a run every hour or day suits it better than one every few seconds.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_stock_history(store, batch)

    writer = stock_updates(store.read_stream("raw_events")).writeStream.foreachBatch(merge)
    return _start(writer.option("checkpointLocation", store.checkpoint(HISTORY_TABLE)).queryName(HISTORY_TABLE), trigger)
