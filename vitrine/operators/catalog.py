"""Catalog reports: current listings and the checks of sales against them.

The catalog holds one row per listing and is small next to the event
stream. Joins with it are left to Spark's planner: it broadcasts the
catalog side while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
beyond that, so a growing catalog never overflows executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import cents_sum_or_zero

CATALOG_COLUMNS = [
    "sku_id",
    "product_id",
    "platform",
    "product_name",
    "category",
    "list_price",
    "currency",
    "is_active",
    "listed_at",
]


def current_listings(catalog: DataFrame) -> DataFrame:
    """The latest listing per (product_id, platform): latest listed_at, then greatest sku_id."""
    latest = F.max_by(F.struct(*CATALOG_COLUMNS), F.struct("listed_at", "sku_id"))
    return catalog.groupBy("product_id", "platform").agg(latest.alias("l")).select(
        *[F.col(f"l.{c}").alias(c) for c in CATALOG_COLUMNS]
    )


def _matched(sales: DataFrame, listings: DataFrame) -> DataFrame:
    keyed = sales.where(F.col("platform").isNotNull() & F.col("product_id").isNotNull())
    return keyed.join(listings, ["product_id", "platform"])


def inactive_listing_sales(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Sales matched to a current listing that is no longer active."""
    cur = listings.select("product_id", "platform", "sku_id", "is_active")
    return _matched(sales, cur).where(~F.col("is_active")).select(
        "record_id", "event_id", "platform", "product_id", "sku_id", "total"
    )


def price_deviation(sales: DataFrame, listings: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Sales whose unit price strays more than ``tolerance`` from the current list price."""
    cur = listings.select("product_id", "platform", "list_price")
    dev = F.try_divide(F.col("unit_price"), F.col("list_price")) - F.lit(1.0)
    return (
        _matched(sales.where(F.col("unit_price").isNotNull()), cur)
        .withColumn("deviation", dev)
        .where(F.abs(F.col("deviation")) > F.lit(tolerance))
        .select("record_id", "event_id", "platform", "product_id", "unit_price", "list_price", "deviation")
    )


def revenue_by_category(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue per catalog category; a product's category is its smallest non-null one.

    The catalog is first reduced to one row per product_id, so each sale
    matches at most once and is never multiplied by several listings.
    """
    categories = catalog.where(F.col("category").isNotNull()).groupBy("product_id").agg(F.min("category").alias("cat"))
    return (
        sales.join(categories, "product_id", "left")
        .groupBy(F.coalesce(F.col("cat"), F.lit("unknown")).alias("category"))
        .agg(F.count(F.lit(1)).alias("sales"), cents_sum_or_zero("total").alias("revenue"))
    )


def unknown_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product ids seen in events but absent from the catalog, with their activity."""
    known = catalog.select("product_id").distinct()
    unseen = events.where(F.col("product_id").isNotNull()).join(known, "product_id", "left_anti")
    is_sale = (F.col("event_type") == F.lit("sale")) & F.col("total").isNotNull()
    return unseen.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_sale, 1)).alias("sales"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def amount_mismatch(sales: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Sales whose total differs from unit price times quantity (rounded half-up to cents)."""
    priced = sales.where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("total").isNotNull() & ~F.isnan("total")
    )
    expected = F.round(F.col("unit_price") * F.col("quantity"), 2)
    return (
        priced.withColumn("expected_total", expected)
        .where(F.abs(F.col("total") - F.col("expected_total")) > F.lit(tolerance))
        .select("record_id", "event_id", "platform", "quantity", "unit_price", "total", "expected_total")
    )


def warehouse_stock_by_region(levels: DataFrame, sites: DataFrame, low: int = 10) -> DataFrame:
    """Units, items, out-of-stock and low-stock counts per warehouse region and platform."""
    located = levels.join(sites.select("warehouse", "region"), "warehouse", "left")
    return located.groupBy("region", "platform").agg(
        F.sum("stock_quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("stock_quantity") == 0, 1)).alias("out_of_stock"),
        F.count(F.when(F.col("stock_quantity") < low, 1)).alias("low_stock"),
    )
