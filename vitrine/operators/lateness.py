"""Which sales the streaming revenue job drops as late, and what that costs.

The stream's watermark is the latest valid-sale event time seen so far minus
the delay. Spark filters late rows with the watermark of the batch before,
and that watermark itself was computed from the batches before that; so with
micro-batches k = 0, 1, ..., a sale in batch k is dropped when its window
ends at or before W(k) = max sale time in batches 0..k-2, minus the delay.

Batches are taken as the non-empty broker hours, in order. Everything
per-batch is computed on a table with one row per hour, so the cost of the
ordering step is the number of hours, not the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import cents_sum
from vitrine.session import materialize

def _is_timed_sale() -> Column:
    return (F.col("event_type") == F.lit("sale")) & F.col("total").isNotNull() & F.col("event_time").isNotNull()


def hourly_watermarks(events: DataFrame, delay_minutes: int = 2) -> DataFrame:
    """One row per non-empty broker hour: batch_hour, the watermark W in force for it and its latest sale time.

    ``events`` are all typed records with broker_ts; every record makes its
    hour non-empty, and valid timed sales give the hour's latest sale time,
    both from one aggregation.
    """
    hours = events.groupBy(F.date_trunc("hour", "broker_ts").alias("batch_hour")).agg(
        F.max(F.when(_is_timed_sale(), F.col("event_time"))).alias("m")
    )
    order = Window.orderBy("batch_hour")
    seen = hours.withColumn("seen", F.max("m").over(order.rowsBetween(Window.unboundedPreceding, -2)))
    return seen.select("batch_hour", (F.col("seen") - F.expr(f"INTERVAL {delay_minutes} MINUTES")).alias("watermark"), F.col("m").alias("latest"))


def late_sales(events: DataFrame, delay_minutes: int = 2) -> DataFrame:
    """Sales a streaming job fed one broker hour per micro-batch drops as too late.

    ``events`` are all typed records with record_id and broker_ts.
    """
    marks = hourly_watermarks(events, delay_minutes)
    sales = events.where(_is_timed_sale())
    window_end = F.date_trunc("minute", "event_time") + F.expr("INTERVAL 1 MINUTE")
    return (
        sales.withColumn("batch_hour", F.date_trunc("hour", "broker_ts"))
        .join(marks, "batch_hour")
        .where(F.col("watermark").isNotNull() & (window_end <= F.col("watermark")))
        .select("record_id", "event_id", "platform", "event_time", "total", "batch_hour", "watermark")
    )


def reconciliation(events: DataFrame, delay_minutes: int = 2) -> DataFrame:
    """Closed windows whose streamed revenue lost late sales: batch vs streamed revenue.

    Each sale is flagged by its hour's watermark and summed into its window in
    the same pass; the hourly table is all that a second pass reads for.
    """
    marks = materialize(hourly_watermarks(events, delay_minutes))
    window_end = F.date_trunc("minute", "event_time") + F.expr("INTERVAL 1 MINUTE")
    marked = (
        events.where(_is_timed_sale())
        .withColumn("batch_hour", F.date_trunc("hour", "broker_ts"))
        .join(marks, "batch_hour")
        .withColumn("dropped", F.coalesce(window_end <= F.col("watermark"), F.lit(False)))
    )
    per_window = marked.groupBy("platform", F.date_trunc("minute", "event_time").alias("window_start")).agg(
        cents_sum("total").alias("batch_revenue"),
        cents_sum(F.when(~F.col("dropped"), F.col("total"))).alias("streamed_revenue"),
        F.count(F.when(F.col("dropped"), 1)).alias("late_sales"),
        cents_sum(F.when(F.col("dropped"), F.col("total"))).alias("lost_revenue"),
    )
    final = marks.agg(F.max("latest")).scalar() - F.expr(f"INTERVAL {delay_minutes} MINUTES")
    return per_window.where(
        (F.col("late_sales") > 0) & (F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= final)
    ).select("platform", "window_start", "batch_revenue", "streamed_revenue", "late_sales", "lost_revenue")


def first_arrivals(events: DataFrame, with_broker_ts: bool = False) -> DataFrame:
    """Drop redelivered copies: per event_id keep the earliest broker_ts, then smallest record_id.

    Rows without an event_id pass unchanged: each is grouped by its record.
    Planned as one ``min_by`` aggregation, so a much-repeated id is combined map-side.
    """
    cols = ["record_id", "event_id", "event_time", "platform", "event_type", "total"] + ["broker_ts"] * with_broker_ts
    own = F.when(F.col("event_id").isNull(), F.col("record_id"))
    first = F.min_by(F.struct(*cols), F.struct("broker_ts", "record_id")).alias("k")
    return events.groupBy(F.col("event_id").alias("_id"), own.alias("_own")).agg(first).select("k.*")
