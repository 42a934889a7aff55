"""Runs of the streaming jobs over a data folder, and the reads that serve their tables.

Each function takes ``(spark, data_dir)``, streams the folder's ``event_log``
records through a job with an ``availableNow`` trigger (all records
available now, then stop) into a fresh table root under the session's
shared checkpoint folder, and returns the resulting table as a DataFrame.
In production the same job functions run continuously against the topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import sales as sa
from vitrine.operators.history import encode_payload
from vitrine.plans.reports import catalog, events, history
from vitrine.session import scratch_dir, use_utc
from vitrine.sources.tables import TABLE_SCHEMAS, TableStore
from vitrine.sources.topic import read_record_stream, read_records
from vitrine.streaming import jobs, lake
from vitrine.streaming.erasure import erase_customers, read_with_erased
from vitrine.streaming.heavy_hitters import HeavyHitters, start_heavy_hitter_job
from vitrine.streaming.maintenance import write_revenue_versions, write_sales_facts
from vitrine.streaming.packing import pack_archive
from vitrine.streaming.stock_history import read_stock_history, start_stock_history_job

SALES_WATERMARK_MINUTES = 2
ROW_GROUP_BYTES = 1 << 20  # compressed


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    """A fresh table root for one run."""
    use_utc(spark)
    return TableStore(spark, scratch_dir(spark, purpose))


def record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's topic records as a file stream."""
    return read_record_stream(spark, data_dir, "parquet", table="event_log")


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a run over one data folder: one per core."""
    return spark.sparkContext.defaultParallelism


def run_sales_stream(spark: SparkSession, data_dir: str, store: TableStore) -> TableStore:
    query = jobs.start_sales_job(
        record_stream(spark, data_dir), store, trigger="availableNow", state_partitions=state_partitions(spark)
    )
    jobs.run_to_end(query)
    return store


def run_alert_stream(spark: SparkSession, data_dir: str, store: TableStore) -> TableStore:
    jobs.run_to_end(jobs.start_alert_job(record_stream(spark, data_dir), store, trigger="availableNow"))
    return store


def run_raw_archive(spark: SparkSession, data_dir: str, store: TableStore) -> TableStore:
    jobs.run_to_end(jobs.start_raw_archive_job(record_stream(spark, data_dir), store, trigger="availableNow"))
    return store


def sales_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales_realtime table after streaming every record: closed windows only."""
    return run_sales_stream(spark, data_dir, new_store(spark, "sales")).read("sales_realtime")


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed sliding one-minute windows (30-second slide) after streaming every record."""
    store = new_store(spark, "sliding")
    path = store.side_path("sales_sliding")
    query = jobs.start_sales_job(
        record_stream(spark, data_dir),
        store,
        trigger="availableNow",
        slide="30 seconds",
        path=path,
        state_partitions=state_partitions(spark),
    )
    jobs.run_to_end(query)
    return spark.read.schema(jobs.sales_windows(record_stream(spark, data_dir)).schema).parquet(path)


def alert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts table after streaming every record."""
    return run_alert_stream(spark, data_dir, new_store(spark, "alerts")).read("alerts")


def serve_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts table read by name, every alert, duplicates kept."""
    return alert_stream_job(spark, data_dir)


def serve_revenue_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue per platform from the streamed sales_realtime table."""
    return sa.revenue_by_platform(sales_stream_job(spark, data_dir))


def raw_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw_events archive after streaming every record."""
    return run_raw_archive(spark, data_dir, new_store(spark, "raw")).read("raw_events")


def archive_compaction_job(spark: SparkSession, data_dir: str, appends: int = 8) -> DataFrame:
    """Records and data files of each event date before and after packing an archive that grew in many appends."""
    store = new_store(spark, "packing")
    arrived = store.side_path("arrived")
    records = read_records(spark, data_dir).repartitionByRange(appends, "broker_ts", "record_id")
    # Small row groups, so that all cores share the one file of an append.
    records.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{arrived}/event_log.parquet")
    stream = read_record_stream(spark, arrived, "parquet", max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_raw_archive_job(stream, store, trigger="availableNow"))
    return pack_archive(store)


def customer_erasure_job(spark: SparkSession, data_dir: str, customer_ids: Sequence[str] = ("CUST+1000042",)) -> DataFrame:
    """Every archived record after erasing some customers, and whether it was one of theirs."""
    store = run_raw_archive(spark, data_dir, new_store(spark, "erasure"))
    erase_customers(store, customer_ids)
    columns = ["record_id", "event_id", "event_type", "event_time", "total", "customer_id", "payload", "event_date", "erased"]
    return read_with_erased(store).select(*columns)


def raw_events_date_range(spark: SparkSession, data_dir: str, start: str = "2025-06-10", end: str = "2025-06-12") -> DataFrame:
    """Archive rows of event dates in [start, end]; only those date partitions are read."""
    store = run_raw_archive(spark, data_dir, new_store(spark, "raw"))
    rows = store.read("raw_events").where(
        (F.col("event_date") >= F.lit(start).cast("date")) & (F.col("event_date") <= F.lit(end).cast("date"))
    )
    return rows.select("record_id", "event_id", "event_time", "platform", "event_type", "total", "is_corrupt", "event_date")


def daily_sales_job(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """sales_daily rolled up from the streamed sales_realtime table, days overwritten in place."""
    store = run_sales_stream(spark, data_dir, new_store(spark, "daily"))
    jobs.run_to_end(jobs.start_sales_daily_job(store, "availableNow", tz))
    return store.read("sales_daily")


def rebuild_sales_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild sales_realtime in batch from the raw archive, replacing the table atomically."""
    store = run_raw_archive(spark, data_dir, new_store(spark, "rebuild"))
    jobs.rebuild_sales_realtime(store, SALES_WATERMARK_MINUTES)
    return store.read("sales_realtime")


def stock_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock_levels table after streaming every record."""
    store = new_store(spark, "stock")
    jobs.run_to_end(jobs.start_stock_levels_job(record_stream(spark, data_dir), store, trigger="availableNow"))
    return store.read("stock_levels")


def stock_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock_history table after archiving every record and merging the archive's stock updates."""
    store = run_raw_archive(spark, data_dir, new_store(spark, "stock-history"))
    jobs.run_to_end(start_stock_history_job(store, trigger="availableNow"))
    return read_stock_history(store)


def update_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard messages for every row the sales and alert jobs wrote."""
    store = run_alert_stream(spark, data_dir, run_sales_stream(spark, data_dir, new_store(spark, "feed")))
    sink = store.side_path("dashboard_feed")
    jobs.run_to_end(jobs.start_update_feed_job(store, trigger="availableNow", sink=sink))
    return spark.read.parquet(sink).select("channel", "kind", "message")


def stream_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-viewed products from a fixed-size summary kept across micro-batches."""
    store = new_store(spark, "heavy")
    summary = HeavyHitters(store)
    query = start_heavy_hitter_job(record_stream(spark, data_dir), summary, store.checkpoint("heavy_hitters"), "availableNow")
    jobs.run_to_end(query)
    return summary.report()


def history_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived month as JSON-line messages to a folder, then read them back."""
    store = new_store(spark, "backfill")
    folder = store.side_path("backfill")
    jobs.publish_events(history(spark, data_dir).select(encode_payload().alias("value")), "json", folder)
    return spark.read.text(folder).select(F.lit(None).cast("string").alias("key"), F.col("value"))


def read_events_as_of(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """The raw archive as it stood after append ``version`` (one append per broker hour); by default as it is now."""
    store = new_store(spark, "versions")
    archive = jobs.VersionedArchive(store.side_path("raw_events_versions"))
    archive.append_by_hour(read_records(spark, data_dir))
    return archive.read_as_of(spark, version).select(*TABLE_SCHEMAS["raw_events"].fieldNames())


def lake_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring every table up to date from the records and list what each holds."""
    store = new_store(spark, "lake")
    lake.refresh(record_stream(spark, data_dir), store, state_partitions=state_partitions(spark))
    return lake.contents(store)


def sales_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean sales table from the archive and the topic, matched to the catalog."""
    fields = ["event_id", "timestamp", "platform", "event_type", "product_name", "quantity", "total", "customer_id"]
    store = new_store(spark, "facts")
    topic = events(spark, data_dir, fields, keep=("record_id", "broker_ts"))
    return write_sales_facts(store, topic, history(spark, data_dir), catalog(spark, data_dir))


def revenue_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's reported revenue changed with every later load of the archive."""
    return write_revenue_versions(new_store(spark, "restatements"), history(spark, data_dir))
