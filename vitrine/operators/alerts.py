"""Alert rules over events.

Each rule is ``(alert_type, condition, message)``. All rules are evaluated in
one projection over one scan of the input, rather than one filtered branch
per rule joined by a union, so the events are read once whatever the number
of rules. A record raises at most one alert per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import plain_decimal_text

ALERT_COLUMNS = ["timestamp", "platform", "alert_type", "message", "event_id"]

LOW_STOCK_THRESHOLD = 10
HIGH_TICKET_THRESHOLD = 3000.0


@dataclass(frozen=True)
class AlertRule:
    alert_type: str
    condition: Column
    message: Column


def low_stock_rule(threshold: int = LOW_STOCK_THRESHOLD) -> AlertRule:
    """Every stock update whose level is strictly below ``threshold``."""
    cond = (F.col("event_type") == F.lit("stock_update")) & (F.col("stock_quantity") < F.lit(threshold))
    # Portuguese alert text shown on the dashboard: "critical stock: <name> (<n> units)".
    message = F.concat(
        F.lit("Estoque crítico: "),
        F.col("product_name"),
        F.lit(" ("),
        F.col("stock_quantity").cast("string"),
        F.lit(" un)"),
    )
    return AlertRule("LOW_STOCK", cond, message)


def high_ticket_rule(threshold: float = HIGH_TICKET_THRESHOLD) -> AlertRule:
    """Every sale whose total strictly exceeds ``threshold`` (NaN exceeds every number)."""
    cond = (F.col("event_type") == F.lit("sale")) & (F.col("total") > F.lit(threshold))
    # Portuguese alert text: "high sale on <platform>: R$ <total>".
    message = F.concat(
        F.lit("Venda Alta na "),
        F.col("platform"),
        F.lit(": R$ "),
        plain_decimal_text("total"),
    )
    return AlertRule("HIGH_TICKET", cond, message)


def default_rules() -> list[AlertRule]:
    """The two alert rules of the alerts table: low stock and high ticket."""
    return [low_stock_rule(), high_ticket_rule()]


def detect_alerts(events: DataFrame, rules: Sequence[AlertRule] | None = None) -> DataFrame:
    """Alerts of all ``rules`` in one pass: timestamp, platform, alert_type, message, event_id.

    When several rules could fire on the same row, each fires: the matches are
    collected into an array and exploded, still within the same scan.
    """
    rules = default_rules() if rules is None else list(rules)
    if not rules:
        raise ValueError("at least one alert rule is needed")
    hits = [
        F.when(r.condition, F.struct(F.lit(r.alert_type).alias("alert_type"), r.message.alias("message")))
        for r in rules
    ]
    any_hit = rules[0].condition
    for r in rules[1:]:
        any_hit = any_hit | r.condition
    fired = events.where(any_hit).select(
        F.col("event_time").alias("timestamp"),
        "platform",
        "event_id",
        F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("alert"),
    )
    return fired.select("timestamp", "platform", "alert.alert_type", "alert.message", "event_id")


ALERT_FIELDS = ["event_id", "timestamp", "platform", "event_type", "product_name", "stock_quantity", "total"]


def alert_counts_daily(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC day, platform and alert type (nulls their own groups)."""
    return alerts.groupBy(F.to_date("timestamp").alias("alert_date"), "platform", "alert_type").agg(
        F.count(F.lit(1)).alias("alerts")
    )
