"""All streaming jobs by name, and one run that brings every table up to date.

The jobs of a refresh run in two steps: those that read the topic, then those
that read the tables written by the first (the daily roll-up and the dashboard
feed). Each keeps its own checkpoint, so a refresh after a failure goes on where
the last one stopped, and one without new input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.money import cents_sum_or_zero
from vitrine.sources.tables import TableStore
from vitrine.streaming import jobs, maintenance, monitoring
from vitrine.streaming.heavy_hitters import HeavyHitters, start_heavy_hitter_job
from vitrine.streaming.stock_history import start_stock_history_job

FEED_SCHEMA = "channel string, kind string, message string"
FROM_TOPIC = ["sales", "alerts", "raw", "stock"]
FROM_TABLES = ["daily", "feed"]


def _monitor(build, name: str):
    """Starter of a monitoring stream that appends to a table of its own."""

    def start(records: DataFrame, store: TableStore, trigger: str | None, parts: int | None) -> StreamingQuery:
        return monitoring.start_append(build(records), store.side_path(name), store.checkpoint(name), trigger, store.fmt, parts)

    return start


# Every starter takes the record stream, the table store, a trigger and the number of state partitions.
STARTERS = {
    "sales": lambda records, store, trigger, parts: jobs.start_sales_job(records, store, trigger, state_partitions=parts),
    "alerts": lambda records, store, trigger, parts: jobs.start_alert_job(records, store, trigger),
    "raw": lambda records, store, trigger, parts: jobs.start_raw_archive_job(records, store, trigger),
    "stock": lambda records, store, trigger, parts: jobs.start_stock_levels_job(records, store, trigger),
    "daily": lambda records, store, trigger, parts: jobs.start_sales_daily_job(store, trigger),
    "feed": lambda records, store, trigger, parts: jobs.start_update_feed_job(store, trigger),
    "stock-history": lambda records, store, trigger, parts: start_stock_history_job(store, trigger),
    "quarantine": lambda records, store, trigger, parts: maintenance.start_quarantine_job(records, store, trigger),
    "late-sales": lambda records, store, trigger, parts: maintenance.start_late_sales_job(records, store, trigger),
    "dedup": lambda records, store, trigger, parts: maintenance.start_dedup_job(records, store, trigger),
    "sliding": lambda records, store, trigger, parts: jobs.start_sales_job(
        records, store, trigger, slide="30 seconds", path=store.side_path("sales_sliding"), state_partitions=parts
    ),
    "heavy-hitters": lambda records, store, trigger, parts: start_heavy_hitter_job(
        records, HeavyHitters(store), store.checkpoint("heavy_hitters"), trigger
    ),
    "counts": _monitor(monitoring.event_count_stream, "event_counts"),
    "sessions": _monitor(monitoring.session_stream, "sessions"),
    "crossings": _monitor(monitoring.crossing_stream, "stock_crossings"),
}


def wait_for(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended. If one fails, stop the others and raise its error.

    Only these queries count, not others that failed in the same session.
    """
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]  # raises the query's own error
    finally:
        for query in running:
            query.stop()


def refresh(
    records: DataFrame, store: TableStore, trigger: str | None = "availableNow", state_partitions: int | None = None
) -> None:
    """Run the jobs behind every table; with an interval as trigger they run until one fails."""

    def start(names: list[str]) -> list[StreamingQuery]:
        return [STARTERS[name](records, store, trigger, state_partitions) for name in names]

    if trigger not in ("availableNow", "once"):
        wait_for(start(FROM_TOPIC + FROM_TABLES))
        return
    wait_for(start(FROM_TOPIC))
    wait_for(start(FROM_TABLES))


def contents(store: TableStore) -> DataFrame:
    """One row per table of a refresh: table_name, rows, and total_revenue where the table has that column."""
    names = ["sales_realtime", "sales_daily", "alerts", "stock_levels", "raw_events"]
    tables = {name: store.read(name) for name in names}
    feed = store.side_path("dashboard_feed")
    tables["update_feed"] = (
        store.spark.read.format(store.fmt).schema(FEED_SCHEMA).load(feed)
        if store.exists(feed)
        else store.spark.createDataFrame([], FEED_SCHEMA)
    )
    found = None
    for name, table in tables.items():
        revenue = cents_sum_or_zero("total_revenue") if "total_revenue" in table.columns else F.lit(None).cast("double")
        row = table.agg(F.count(F.lit(1)).alias("rows"), revenue.alias("total_revenue"))
        row = row.select(F.lit(name).alias("table_name"), "rows", "total_revenue")
        found = row if found is None else found.unionByName(row)
    return found
