"""Structured Streaming jobs that keep the serving tables up to date.

Every job reads topic records as a stream (``vitrine.sources.topic``), types
them with the same operators the batch reports use, and writes to a
:class:`~vitrine.sources.tables.TableStore` with one checkpoint folder per
job, so a restart resumes offsets and state with no lost or repeated output.

* sales: closed one-minute revenue windows under a two-minute watermark
  (append mode: a window is written once, when the watermark passes its end);
* alerts: both alert rules in one stateless pass;
* raw archive: every record, corrupt ones included, partitioned by event date;
* stock levels: latest level per key, upserted per micro-batch;
* daily sales: the days that new revenue windows fall in, rolled up again;
* heavy hitters: most-viewed products in a fixed-size mergeable summary;
* dashboard feed: one JSON message per new revenue row or alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.events import WIRE_TIME_FORMAT
from vitrine.operators.alerts import ALERT_COLUMNS, ALERT_FIELDS, detect_alerts
from vitrine.operators.events import is_valid_sale, parse_events
from vitrine.operators.sales import WINDOW_COLUMNS, daily_sales, local_date, windowed_revenue
from vitrine.operators.stock import STOCK_FIELDS, latest_levels, stock_updates
from vitrine.session import shuffle_partitions
from vitrine.sources.tables import REBUILT_WINDOWS, TableStore

SALES_TRIGGER = "10 seconds"
SALES_WATERMARK = "2 minutes"
SALE_STREAM_FIELDS = ["timestamp", "platform", "event_type", "total"]


def _start(writer, trigger: str | None, path: str | None = None, state_partitions: int | None = None, spark=None) -> StreamingQuery:
    """Apply a trigger setting ('availableNow' to backfill and stop, 'once', an interval, or None) and start.

    ``state_partitions`` sets the number of state partitions of a stateful
    query on its first start (later starts keep the checkpoint's number).
    """
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    if state_partitions is None or spark is None:
        return writer.start(path) if path is not None else writer.start()
    with shuffle_partitions(spark, state_partitions):
        return writer.start(path) if path is not None else writer.start()


def sales_windows(records: DataFrame, slide: str | None = None, watermark: str = SALES_WATERMARK) -> DataFrame:
    """Streaming revenue windows of valid timed sales; only those sales move the watermark."""
    sales = parse_events(records, fields=SALE_STREAM_FIELDS, keep=()).where(is_valid_sale())
    return windowed_revenue(sales, slide=slide, watermark=watermark).select(*WINDOW_COLUMNS)


def start_sales_job(
    records: DataFrame,
    store: TableStore,
    trigger: str | None = SALES_TRIGGER,
    table: str = "sales_realtime",
    slide: str | None = None,
    path: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append closed one-minute revenue windows to ``sales_realtime``.

    The open windows are the job's state, kept in ``state_partitions``
    partitions (fixed at the first start; the session default otherwise).
    """
    job = table if path is None else path.rstrip("/").rsplit("/", 1)[-1]
    writer = (
        sales_windows(records, slide=slide)
        .writeStream.format(store.fmt)
        .outputMode("append")
        .option("checkpointLocation", store.checkpoint(job))
        .queryName(job)
    )
    return _start(writer, trigger, path or store.path(table), state_partitions, records.sparkSession)


def start_alert_job(records: DataFrame, store: TableStore, trigger: str | None = None) -> StreamingQuery:
    """Append alerts of both rules to ``alerts``: no watermark, no state, late events still alert."""
    alerts = detect_alerts(parse_events(records, fields=ALERT_FIELDS, keep=())).select(*ALERT_COLUMNS)
    writer = (
        alerts.writeStream.format(store.fmt)
        .outputMode("append")
        .option("checkpointLocation", store.checkpoint("alerts"))
        .queryName("alerts")
    )
    return _start(writer, trigger, store.path("alerts"))


def archive_rows(records: DataFrame) -> DataFrame:
    """Every record as archive columns: typed fields, payload, corrupt flag and event date."""
    extra = [c for c in records.columns if c == "archive_version"]
    typed = parse_events(records, keep=("record_id", "broker_ts", "payload", *extra))
    return typed.withColumn("event_date", F.to_date("event_time"))


def start_raw_archive_job(records: DataFrame, store: TableStore, trigger: str | None = None) -> StreamingQuery:
    """Append every record to ``raw_events``, partitioned by event date."""
    writer = (
        archive_rows(records)
        .writeStream.format(store.fmt)
        .outputMode("append")
        .partitionBy("event_date")
        .option("checkpointLocation", store.checkpoint("raw_events"))
        .queryName("raw_events")
    )
    return _start(writer, trigger, store.path("raw_events"))


def upsert_stock_levels(store: TableStore, batch: DataFrame) -> None:
    """Merge one micro-batch of stock updates into ``stock_levels``.

    A late update, older than the stored one, changes nothing. The files also
    keep the winning update's event_id, the tie-breaker for a later update
    with the same time; table reads leave it out.
    """
    store.upsert(latest_levels(batch, with_event_id=True), "stock_levels")


def start_stock_levels_job(records: DataFrame, store: TableStore, trigger: str | None = None) -> StreamingQuery:
    """Keep ``stock_levels`` at the latest known level per platform, product and warehouse."""
    updates = stock_updates(parse_events(records, fields=STOCK_FIELDS, keep=()))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_stock_levels(store, batch)

    writer = (
        updates.writeStream.foreachBatch(merge)
        .option("checkpointLocation", store.checkpoint("stock_levels"))
        .queryName("stock_levels")
    )
    return _start(writer, trigger)


def feed_messages(revenue: DataFrame, alerts: DataFrame) -> DataFrame:
    """One dashboard message per revenue row or alert: channel, kind and the row as JSON."""
    opts = {"timestampFormat": WIRE_TIME_FORMAT}
    rev = revenue.select(
        F.lit("dashboard").alias("channel"),
        F.lit("revenue").alias("kind"),
        F.to_json(F.struct(*revenue.columns), opts).alias("message"),
    )
    alr = alerts.select(
        F.lit("dashboard").alias("channel"),
        F.lit("alert").alias("kind"),
        F.to_json(F.struct(*alerts.columns), opts).alias("message"),
    )
    return rev.unionByName(alr)


def start_update_feed_job(store: TableStore, trigger: str | None = None, sink: str | None = None) -> StreamingQuery:
    """Stream new ``sales_realtime`` rows and alerts as dashboard messages into a sink folder."""
    messages = feed_messages(store.read_stream("sales_realtime"), store.read_stream("alerts"))
    writer = (
        messages.writeStream.format(store.fmt)
        .outputMode("append")
        .option("checkpointLocation", store.checkpoint("dashboard_feed"))
        .queryName("dashboard_feed")
    )
    return _start(writer, trigger, sink or store.side_path("dashboard_feed"))


def write_sales_daily(store: TableStore, tz: str = "UTC", days: DataFrame | None = None) -> None:
    """Roll ``sales_realtime`` up to ``sales_daily``: all days, or only those in ``days`` (sale_date).

    Dynamic partition overwrite rewrites the ``sale_date`` partitions the
    input touches and leaves other days as they were, so a rerun is idempotent.
    """
    windows = store.read("sales_realtime")
    if days is not None:
        first, last = days.agg(F.min("sale_date"), F.max("sale_date")).first()
        if first is None:
            return
        # The range, a day wider for the time zone, skips files; the join keeps exactly the days asked for.
        near = F.col("window_start").between(F.date_sub(F.lit(first), 1), F.date_add(F.lit(last), 2))
        windows = windows.where(near).withColumn("sale_date", local_date("window_start", tz)).join(days, "sale_date", "left_semi")
    (
        daily_sales(windows, tz)
        .write.format(store.fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sale_date")
        .save(store.path("sales_daily"))
    )


def start_sales_daily_job(store: TableStore, trigger: str | None = None, tz: str = "UTC") -> StreamingQuery:
    """Keep ``sales_daily`` up to date: each run rolls up only the days that new windows fall in."""

    def roll_up(batch: DataFrame, batch_id: int) -> None:
        write_sales_daily(store, tz, batch.select(local_date("window_start", tz).alias("sale_date")).distinct())

    writer = (
        store.read_stream("sales_realtime")
        .writeStream.foreachBatch(roll_up)
        .option("checkpointLocation", store.checkpoint("sales_daily"))
        .queryName("sales_daily")
    )
    return _start(writer, trigger)


def rebuild_sales_realtime(store: TableStore, watermark_minutes: int = 2, tz: str = "UTC") -> None:
    """Recompute the closed windows of ``sales_realtime`` from ``raw_events`` and switch readers to them at once.

    Keeps the windows a stream would have closed: those ending at or before
    the latest valid-sale event time minus the watermark delay. No sale is
    dropped as late, so this also repairs windows a stream lost to lateness.
    The stream goes on in its own folder, from its own checkpoint; readers take
    its windows from the end of the rebuilt ones on. If there are daily sales,
    all days are rolled up again (in ``tz``), so no day of the old windows is left.
    """
    raw = store.read("raw_events")
    sales = raw.where(is_valid_sale() & F.col("event_time").isNotNull())
    closed_by = sales.agg(F.max("event_time")).scalar() - F.expr(f"INTERVAL {watermark_minutes} MINUTES")
    windows = windowed_revenue(sales).where(F.col("window_end") <= closed_by)
    store.replace_side(windows.select(*WINDOW_COLUMNS), REBUILT_WINDOWS)
    if store.is_written("sales_daily"):
        store.replace(daily_sales(store.read("sales_realtime"), tz), "sales_daily", ["sale_date"])


def publish_events(messages: DataFrame, fmt: str, location: str, **options: str) -> None:
    """Write a ``value`` column of JSON messages as JSON lines to a folder, or to a topic.

    For ``kafka``, ``location`` is ``bootstrap.servers/topic``; messages carry no key.
    """
    if fmt == "json":
        messages.select("value").write.mode("errorifexists").text(location)
        return
    if fmt == "kafka":
        servers, _, topic = location.partition("/")
        writer = messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.option("topic", topic).save()
        return
    raise ValueError(f"unsupported publish format: {fmt!r}")


class VersionedArchive:
    """An append-only archive whose every append is a readable version.

    Each append writes its rows with an ``archive_version`` column, into the
    archive's event-date partitions, with rows sorted by version inside each
    file. The archive as of version ``n`` is the rows of versions ``0..n``: a
    filter Parquet pushes down, whose row-group statistics skip the data of
    later appends. Later appends add rows and never touch older ones.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def append_by_hour(self, records: DataFrame) -> None:
        """Archive records as one append per non-empty UTC hour of broker time, in hour order.

        The hour index is computed from the distinct hours (one row per hour,
        however many records), and all appends are written in one job. Rows
        are range-partitioned by (version, record_id), so each task holds a
        contiguous block of versions and a very busy hour is still split over
        several tasks. Versions go on after the highest one stored, and records
        already archived (by record_id) are left out, so older versions keep
        their rows and a repeated append adds nothing.
        """
        spark, first = records.sparkSession, 0
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            stored = spark.read.parquet(self.path)
            first = (stored.agg(F.max("archive_version")).first()[0] or 0) + 1
            records = records.join(stored.select("record_id"), "record_id", "left_anti")
        hour = F.date_trunc("hour", "broker_ts")
        hours = records.select(hour.alias("hour")).distinct()
        order = Window.orderBy("hour")
        versions = hours.select("hour", (F.row_number().over(order) - 1 + first).alias("archive_version"))
        rows = archive_rows(records.withColumn("hour", hour).join(versions, "hour").drop("hour"))
        parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        (
            rows.repartitionByRange(parts, "archive_version", "record_id")
            .sortWithinPartitions("event_date", "archive_version", "record_id")
            .write.mode("append")
            .partitionBy("event_date")
            .parquet(self.path)
        )

    def read_as_of(self, spark, version: int | None = None) -> DataFrame:
        """Rows of versions 0..``version``; of all versions when none is given."""
        if version is not None and version < 0:
            raise ValueError("version must be >= 0")
        rows = spark.read.parquet(self.path)
        return rows if version is None else rows.where(F.col("archive_version") <= version)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a finite run (availableNow / once) to finish, however long it takes, and surface its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query
