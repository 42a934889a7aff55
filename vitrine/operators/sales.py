"""Revenue operators over valid sales.

All revenue is summed in cents (see :mod:`vitrine.functions.money`), so a
figure is the same however rows are split across tasks or micro-batches.
Aggregations are plain ``groupBy`` plans: Spark's partial aggregation combines
rows map-side before the shuffle, so a platform or product holding a large
share of all sales costs one pre-aggregated row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import cents_sum, cents_sum_or_zero, is_number
from vitrine.session import materialize

WINDOW_COLUMNS = ["platform", "window_start", "window_end", "total_revenue"]


def windowed_revenue(
    sales: DataFrame,
    size: str = "1 minute",
    slide: str | None = None,
    watermark: str | None = None,
    time_col: str = "event_time",
) -> DataFrame:
    """Revenue per platform and event-time window ``[start, end)``, epoch-aligned.

    A null platform is its own group; rows without an event time join no
    window. With ``watermark`` set (streams), a window is final once the
    watermark passes its end. ``slide`` gives overlapping windows: each sale
    then counts once per window it falls in, so such output must never be
    rolled up further.
    """
    timed = sales.where(F.col(time_col).isNotNull())
    if watermark is not None:
        timed = timed.withWatermark(time_col, watermark)
    bucket = F.window(time_col, size) if slide is None else F.window(time_col, size, slide)
    return (
        timed.groupBy(F.col("platform"), bucket.alias("window"))
        .agg(cents_sum("total").alias("total_revenue"))
        .select(
            "platform",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total_revenue",
        )
    )


def revenue_by_platform(windows: DataFrame, amount: str = "total_revenue") -> DataFrame:
    """All-time revenue per non-null platform, ordered by platform; 0.0 when all are null."""
    return (
        windows.where(F.col("platform").isNotNull())
        .groupBy("platform")
        .agg(cents_sum_or_zero(amount).alias("revenue"))
        .orderBy("platform")
    )


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """All-time revenue per non-null product name across platforms; names compared exactly."""
    return (
        sales.where(F.col("product_name").isNotNull())
        .groupBy(F.col("product_name").alias("product"))
        .agg(cents_sum_or_zero("total").alias("revenue"))
    )


def top_products(product_revenue: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` products with the most revenue; ties broken by name (code point order).

    Planned as a bounded top-k (``TakeOrderedAndProject``): each task keeps
    only ``limit`` rows, so the final merge is ``limit`` x tasks rows.
    """
    if limit < 0:
        raise ValueError(f"limit must be >= 0, got {limit}")
    return product_revenue.orderBy(F.desc("revenue"), F.asc("product")).limit(limit)


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an instant in a zone id or fixed offset."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if tz == "UTC":
        return F.to_date(col)
    return F.to_date(F.from_utc_timestamp(col, tz))


def daily_sales(windows: DataFrame, tz: str = "UTC") -> DataFrame:
    """Roll tumbling windows up to platform and calendar day in ``tz``."""
    return (
        windows.groupBy(local_date("window_start", tz).alias("sale_date"), F.col("platform"))
        .agg(cents_sum("total_revenue").alias("total_revenue"))
        .select("sale_date", "platform", "total_revenue")
    )


def average_ticket_daily(sales: DataFrame) -> DataFrame:
    """Sales count, revenue, average and largest ticket per platform per UTC day."""
    priced = sales.where(F.col("event_time").isNotNull() & is_number("total"))
    return (
        priced.groupBy("platform", F.to_date("event_time").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            cents_sum("total").alias("revenue"),
            F.max("total").alias("max_ticket"),
        )
        .select(
            "platform",
            "sale_date",
            "sales",
            "revenue",
            (F.col("revenue") / F.col("sales")).alias("avg_ticket"),
            "max_ticket",
        )
    )


def revenue_by_region_daily(sales: DataFrame) -> DataFrame:
    """Sales and revenue per customer region (null its own group) per UTC day."""
    return (
        sales.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("sale_date"), "region")
        .agg(F.count(F.lit(1)).alias("sales"), cents_sum("total").alias("revenue"))
    )


def payment_mix(sales: DataFrame) -> DataFrame:
    """Sales, units and revenue per platform and payment method, with each method's share."""
    mix = sales.groupBy("platform", "payment_method").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        cents_sum("total").alias("revenue"),
    )
    platform_total = F.sum(F.col("revenue").cast("decimal(28,2)")).over(Window.partitionBy("platform")).cast("double")
    return mix.select(
        "platform",
        "payment_method",
        "sales",
        "units",
        "revenue",
        F.when(platform_total != 0, F.col("revenue") / platform_total).alias("share"),
    )


def hourly_profile(sales: DataFrame, tz: str = "-03:00") -> DataFrame:
    """Sales and revenue per platform, ISO weekday (1 = Monday) and hour in ``tz``."""
    local = F.from_utc_timestamp("event_time", tz)
    return (
        sales.where(F.col("event_time").isNotNull())
        .groupBy(
            "platform",
            ((F.dayofweek(local) + 5) % 7 + 1).cast("int").alias("weekday"),
            F.hour(local).cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("sales"), cents_sum("total").alias("revenue"))
    )


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Revenue over every subset of (platform, region, payment_method).

    ``level`` is the rolled-up columns as a bit mask (4 platform, 2 region,
    1 payment_method); Spark's ``grouping_id`` gives exactly that, and a
    null value of a kept column stays a group of its own.
    """
    return sales.cube("platform", "region", "payment_method").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("sales"),
        cents_sum("total").alias("revenue"),
    )


def running_daily_revenue(daily: DataFrame) -> DataFrame:
    """Daily revenue per platform with the running total since its first sale day.

    The window runs over the daily table (one row per platform and day), so
    even the largest platform holds only as many rows as it has days.
    """
    days = daily.where(F.col("platform").isNotNull()).select(
        "platform", "sale_date", F.col("total_revenue").alias("revenue")
    )
    run = Window.partitionBy("platform").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn(
        "running_revenue", F.coalesce(F.sum(F.col("revenue").cast("decimal(28,2)")).over(run).cast("double"), F.lit(0.0))
    )


def top_products_daily(sales: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` products by revenue per platform and UTC day, ranked without ties."""
    per_product = (
        sales.where(F.col("event_time").isNotNull() & F.col("platform").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("platform", F.to_date("event_time").alias("sale_date"), "product_name")
        .agg(cents_sum_or_zero("total").alias("revenue"))
    )
    order = Window.partitionBy("platform", "sale_date").orderBy(F.desc("revenue"), F.asc("product_name"))
    return (
        per_product.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("platform", "sale_date", "rank", "product_name", "revenue")
    )


def fill_minutes(sales: DataFrame) -> DataFrame:
    """Revenue and sales per platform and whole minute from its first to last sale, gaps as 0.0.

    The minutes with sales are computed once and stored; the grid is generated
    per platform from the first and last of them, so its size is the time span
    in minutes, independent of the number of sales.
    """
    per_minute = materialize(
        sales.where(F.col("event_time").isNotNull() & F.col("platform").isNotNull())
        .groupBy("platform", F.date_trunc("minute", "event_time").alias("window_start"))
        .agg(cents_sum("total").alias("revenue"), F.count(F.lit(1)).alias("sales"))
    )
    spans = per_minute.groupBy("platform").agg(F.min("window_start").alias("first"), F.max("window_start").alias("last"))
    minutes = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MINUTE"))).alias("window_start")
    return (
        spans.select("platform", minutes)
        .join(per_minute, ["platform", "window_start"], "left")
        .select(
            "platform",
            "window_start",
            F.when(F.col("sales").isNull(), F.lit(0.0)).otherwise(F.col("revenue")).alias("revenue"),
            F.coalesce(F.col("sales"), F.lit(0)).cast("bigint").alias("sales"),
        )
    )


def anomaly_minutes(filled: DataFrame, history: int = 60, sigmas: float = 3.0) -> DataFrame:
    """Minutes whose revenue exceeds the mean of the previous ``history`` minutes by ``sigmas`` sd.

    The baseline is a sliding 60-row frame over the per-platform minute series;
    its cost is linear in the series length.
    """
    series = filled.select("platform", "window_start", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    order = Window.partitionBy("platform").orderBy("window_start")
    frame = order.rowsBetween(-history, -1)
    stats = series.select(
        "platform",
        "window_start",
        "revenue",
        F.count(F.lit(1)).over(frame).alias("n"),
        F.avg("revenue").over(frame).alias("baseline_mean"),
        F.stddev_pop("revenue").over(frame).alias("baseline_sd"),
    )
    return stats.where(
        (F.col("n") == history)
        & (F.col("baseline_sd") > 0)
        & (F.col("revenue") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
    ).select("platform", "window_start", "revenue", "baseline_mean", "baseline_sd")


def linear_trend(daily: DataFrame, origin: str = "2025-06-01") -> DataFrame:
    """Least-squares line of daily revenue per platform, from sufficient statistics.

    Slope, intercept and r2 come from per-platform sums (n, sum x, sum y,
    sum xy, sum x^2, sum y^2), a single partial aggregation.
    """
    pts = daily.where(F.col("platform").isNotNull() & F.col("total_revenue").isNotNull()).select(
        "platform",
        F.datediff("sale_date", F.lit(origin).cast("date")).cast("double").alias("x"),
        F.col("total_revenue").alias("y"),
    )
    s = pts.groupBy("platform").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        (F.max("y") == F.min("y")).alias("flat"),
    )
    slope = F.when((F.col("days") >= 2) & (F.col("vx") > 0), F.col("cxy") / F.col("vx"))
    r2 = F.when(
        (F.col("days") >= 2) & ~F.col("flat") & (F.col("vx") > 0),
        (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy")),
    )
    return s.select(
        "platform",
        "days",
        slope.alias("slope"),
        F.when(slope.isNotNull(), F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )
