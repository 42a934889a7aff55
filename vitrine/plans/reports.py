"""Batch reports over a data folder of Parquet tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Reports
that use an intermediate several times store it first, which runs a job. ``data_dir`` holds ``event_log`` (topic
records), ``event_history`` (the typed archive of the previous month),
``product_catalog`` and ``warehouse_sites``. Event payloads are parsed with
only the fields a report needs, so the JSON decode reads no more than it must.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import alerts as al
from vitrine.operators import catalog as ca
from vitrine.operators import customers as cu
from vitrine.operators import graph as gr
from vitrine.operators import history as hi
from vitrine.operators import journeys as jo
from vitrine.operators import lateness as la
from vitrine.operators import models as mo
from vitrine.operators import quality as qu
from vitrine.operators import sales as sa
from vitrine.operators import stock as st
from vitrine.operators.events import VALID_SALE_COLUMNS, parse_events, quarantine, valid_sales
from vitrine.session import use_utc
from vitrine.sources.topic import read_records, read_table_file

SALE_FIELDS = [c for c in VALID_SALE_COLUMNS if c not in ("record_id", "event_time")] + ["timestamp", "event_type"]


def events(spark: SparkSession, data_dir: str, fields: Iterable[str] | None = None, keep=("record_id",)) -> DataFrame:
    """Typed events of the data folder's topic records (all fields unless narrowed)."""
    use_utc(spark)
    return parse_events(read_records(spark, data_dir), fields=fields, keep=keep)


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales of the data folder."""
    return valid_sales(events(spark, data_dir, SALE_FIELDS))


def parse_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record as one typed event row with a corrupt flag."""
    return events(spark, data_dir)


def corrupt_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot serve as events, each with the first reason that applies."""
    use_utc(spark)
    return quarantine(read_records(spark, data_dir)).where(F.col("reason").isNotNull())


def valid_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with a non-null total, repeats kept."""
    return sales(spark, data_dir)


def minute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per platform per one-minute event-time window."""
    return sa.windowed_revenue(sales(spark, data_dir))


def sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per platform over one-minute windows sliding every 30 seconds."""
    return sa.windowed_revenue(sales(spark, data_dir), size="1 minute", slide="30 seconds")


def _alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir, al.ALERT_FIELDS, keep=())


def low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOW_STOCK alerts: every stock update below ten units."""
    return al.detect_alerts(_alert_events(spark, data_dir), [al.low_stock_rule()])


def high_ticket_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH_TICKET alerts: every sale above 3000."""
    return al.detect_alerts(_alert_events(spark, data_dir), [al.high_ticket_rule()])


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of both rules, from one scan of the events."""
    return al.detect_alerts(_alert_events(spark, data_dir))


def alert_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per UTC day, platform and type."""
    return al.alert_counts_daily(all_alerts(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue per product name across platforms."""
    return sa.revenue_by_product(sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The ``limit`` products with the most revenue, from event-level sales."""
    return sa.top_products(revenue_by_product(spark, data_dir), limit)


def daily_sales(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Revenue per platform per calendar day in ``tz``, rolled up from minute windows."""
    return sa.daily_sales(minute_revenue(spark, data_dir), tz)


def revenue_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue per platform over every timed valid sale, open windows included."""
    return sa.revenue_by_platform(minute_revenue(spark, data_dir))


def stock_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock updates with a level, a time and a full key."""
    return st.stock_updates(events(spark, data_dir, st.STOCK_FIELDS, keep=()))


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock level per platform, product name and warehouse."""
    return st.latest_levels(stock_updates(spark, data_dir))


def stock_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned stock levels: a version per change of level."""
    return st.level_versions(stock_updates(spark, data_dir))


def stock_out_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods a product was out of stock at a warehouse."""
    return st.out_of_stock_intervals(stock_updates(spark, data_dir))


def low_stock_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock updates that fall below ten units from at or above ten."""
    return st.low_stock_crossings(stock_updates(spark, data_dir))


def average_ticket_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, average and largest ticket per platform per UTC day."""
    return sa.average_ticket_daily(sales(spark, data_dir))


def revenue_by_region_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue per customer region per UTC day."""
    return sa.revenue_by_region_daily(sales(spark, data_dir))


def payment_mix_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units, revenue and revenue share per platform and payment method."""
    return sa.payment_mix(sales(spark, data_dir))


def hourly_revenue_profile(spark: SparkSession, data_dir: str, tz: str = "-03:00") -> DataFrame:
    """Sales and revenue by platform, weekday and hour of day in ``tz``."""
    return sa.hourly_profile(sales(spark, data_dir), tz)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue over every combination of platform, region and payment method."""
    return sa.revenue_cube(sales(spark, data_dir))


def running_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per platform with its running total."""
    return sa.running_daily_revenue(daily_sales(spark, data_dir))


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling products per platform per UTC day."""
    return sa.top_products_daily(sales(spark, data_dir))


def minute_revenue_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute revenue series per platform with empty minutes as zero."""
    return sa.fill_minutes(sales(spark, data_dir))


def revenue_anomaly_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes whose revenue is far above the platform's previous hour."""
    return sa.anomaly_minutes(minute_revenue_filled(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of each platform's daily revenue."""
    return sa.linear_trend(daily_sales(spark, data_dir))


# Customers -------------------------------------------------------------------


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, first and last purchase and platforms used per customer."""
    return cu.spend_summary(sales(spark, data_dir))


def new_vs_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time and returning buyers per UTC day."""
    return cu.new_vs_returning(sales(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    return cu.rfm_scores(sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of first-purchase cohorts."""
    return cu.cohort_retention(sales(spark, data_dir))


def approx_distinct_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per platform per UTC day."""
    return cu.approx_distinct_buyers(sales(spark, data_dir))


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 ticket per platform."""
    return cu.approx_ticket_percentiles(sales(spark, data_dir))


def sampled_sales(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible one-percent sample of valid sales per platform."""
    return cu.stratified_sample(sales(spark, data_dir), fraction, seed)


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock cover per platform and product at last week's sales rate."""
    return cu.days_of_cover(stock_levels(spark, data_dir), sales(spark, data_dir))


# Browsing --------------------------------------------------------------------


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-view events."""
    return jo.product_views(events(spark, data_dir, jo.VIEW_FIELDS))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, sales and conversion per platform and product name."""
    fields = ["event_type", "platform", "product_name", "quantity", "total"]
    return jo.conversion(events(spark, data_dir, fields, keep=()))


def view_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, sessions and logged-in views per platform, device and referrer."""
    return jo.channel_mix(views(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every browsing session with its span, views, products, customer and origin."""
    return jo.sessions(views(spark, data_dir), with_origin=True)


def closed_session_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions a 10-minute-watermark stream has closed once all views arrived."""
    return jo.closed_sessions(views(spark, data_dir))


def coviewed_product_pairs(spark: SparkSession, data_dir: str, min_sessions: int = 2) -> DataFrame:
    """Product pairs viewed in the same session, with the session count."""
    return jo.coviewed_pairs(views(spark, data_dir), min_sessions)


def product_coview_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of products in the co-view graph."""
    return gr.coview_rank(coviewed_product_pairs(spark, data_dir, 1))


def customer_identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and customers linked into one person per connected component."""
    return gr.identity_components(views(spark, data_dir))


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale credited to the channel of the buyer's latest view in the prior 24 hours."""
    fields = ["event_id", "timestamp", "platform", "event_type", "customer_id", "referrer", "total"]
    return jo.referrer_attribution(events(spark, data_dir, fields))


def view_to_purchase_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from the first view of a product (within 7 days) to its purchase."""
    return jo.view_to_purchase_latency(sales(spark, data_dir), views(spark, data_dir))


def viewed_not_bought(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Products that customers viewed lately but have not bought since, for reminders."""
    fields = ["event_id", "timestamp", "event_type", "customer_id", "product_name", "total"]
    return jo.viewed_not_bought(events(spark, data_dir, fields, keep=()), days)


# Catalog ---------------------------------------------------------------------


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog table."""
    return read_table_file(spark, data_dir, "product_catalog")


def current_catalog_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listing per product and platform."""
    use_utc(spark)
    return ca.current_listings(catalog(spark, data_dir))


def inactive_listing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of products whose current listing is inactive."""
    return ca.inactive_listing_sales(sales(spark, data_dir), current_catalog_listings(spark, data_dir))


def catalog_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales priced more than 20% away from the current list price."""
    return ca.price_deviation(sales(spark, data_dir), current_catalog_listings(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per catalog category."""
    return ca.revenue_by_category(sales(spark, data_dir), catalog(spark, data_dir))


def unknown_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids in events that the catalog lacks."""
    fields = ["event_type", "product_id", "total", "timestamp"]
    return ca.unknown_products(events(spark, data_dir, fields, keep=()), catalog(spark, data_dir))


def sale_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose total differs from unit price times quantity."""
    return ca.amount_mismatch(sales(spark, data_dir))


def warehouse_stock_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock on hand, out-of-stock and low-stock counts per region and platform."""
    sites = read_table_file(spark, data_dir, "warehouse_sites")
    return ca.warehouse_stock_by_region(stock_levels(spark, data_dir), sites)


# Data quality ----------------------------------------------------------------


def event_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of corrupt, unknown, untimed, late and repeated records."""
    return qu.quality_daily(events(spark, data_dir, keep=("record_id", "broker_ts", "payload")))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that producers send, by JSON type, with when it was seen."""
    use_utc(spark)
    return qu.field_profile(read_records(spark, data_dir))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once, and whether the copies are identical."""
    return qu.duplicate_event_ids(events(spark, data_dir, ["event_id"], keep=("broker_ts", "payload")))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and largest lag per platform and delay band."""
    return qu.late_arrival_profile(events(spark, data_dir, ["timestamp", "platform"], keep=("broker_ts",)))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per platform, event type and broker minute, corrupt ones counted apart."""
    return qu.event_type_counts(events(spark, data_dir, keep=("broker_ts",)))


# Archive ---------------------------------------------------------------------


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event archive of the previous month."""
    use_utc(spark)
    return read_table_file(spark, data_dir, "event_history")


def history_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived sales keyed by event id, later corrections winning."""
    return hi.merge_sales(history(spark, data_dir))


def history_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per platform of the corrected archive."""
    return hi.history_daily(history_sales_merge(spark, data_dir))


def platform_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """June topic revenue against May archive revenue per platform."""
    return hi.month_growth(history_sales_merge(spark, data_dir), sales(spark, data_dir))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived events encoded as wire payloads."""
    return hi.encode_events(history(spark, data_dir))


# Stream behaviour, computed in batch ------------------------------------------


def _events_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["event_id", "timestamp", "platform", "event_type", "total"]
    return events(spark, data_dir, fields, keep=("record_id", "broker_ts"))


def stream_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales the streaming revenue job drops as late, fed one broker hour per micro-batch."""
    return la.late_sales(_events_with_arrival(spark, data_dir))


def sales_realtime_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed windows whose streamed revenue differs from batch revenue, and by how much."""
    return la.reconciliation(_events_with_arrival(spark, data_dir))


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with redelivered copies dropped, keeping each event id's first arrival."""
    fields = ["event_id", "timestamp", "platform", "event_type", "total"]
    return la.first_arrivals(events(spark, data_dir, fields, keep=("record_id", "broker_ts")))


# Learned reports --------------------------------------------------------------


def customer_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Behaviour segments of customers (k-means over spend, frequency, recency, platforms)."""
    return mo.customer_segments(sales(spark, data_dir), k)


def product_recommendations(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Top products per customer by item-to-item collaborative filtering."""
    fields = ["event_type", "customer_id", "product_name", "total"]
    return mo.recommend_products(events(spark, data_dir, fields, keep=()), top)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged-in session, the modelled probability of a purchase within the next day."""
    origin = ("platform", "device_type", "referrer")
    return mo.purchase_propensity(jo.sessions(views(spark, data_dir), with_origin=True, origin_fields=origin), sales(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Daily revenue forecast per platform for the days after the data ends."""
    return mo.revenue_forecast(daily_sales(spark, data_dir), horizon)
