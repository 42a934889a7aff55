"""Typing topic records into events, validating them, and picking valid sales.

Every downstream figure starts here: ``parse_events`` types a payload once,
``valid_sales`` keeps the rows that feed revenue, and ``quarantine`` sets aside
the records that cannot serve as events, each with one reason.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.events import (
    CORRUPT_COLUMN,
    FIELD_NAMES,
    FIELD_TYPES,
    KNOWN_EVENT_TYPES,
    TYPED_FIELDS,
    decode_payload,
    event_time_sql,
    non_text_in_string_field_sql,
    special_double_was_quoted_sql,
)

_PARSED = "_event"
_DOUBLE_FIELDS = [n for n in FIELD_NAMES if isinstance(FIELD_TYPES[n], T.DoubleType)]
_STRING_FIELDS = [n for n in FIELD_NAMES if isinstance(FIELD_TYPES[n], T.StringType)]


def _field_error_sql(name: str) -> str | None:
    """SQL for a wrong JSON type in field ``name`` that Spark's decoder accepts, if any can occur."""
    value = f"{_PARSED}.{name}"
    if name in _DOUBLE_FIELDS:
        return special_double_was_quoted_sql("payload", value, name)
    if name in _STRING_FIELDS:
        return non_text_in_string_field_sql("payload", value, name)
    return None


def _type_errors_beyond_spark_sql() -> str:
    """Wrong JSON types that Spark's decoder accepts: quoted NaN/Infinity, non-text in string fields."""
    checks = [c for c in (_field_error_sql(n) for n in FIELD_NAMES) if c is not None]
    return "(" + " OR ".join(checks) + ")"


def _corrupt_sql() -> str:
    return (
        f"(payload IS NULL OR payload = '' OR {_PARSED} IS NULL OR {_PARSED}.{CORRUPT_COLUMN} IS NOT NULL "
        f"OR {_type_errors_beyond_spark_sql()})"
    )


def decoded_once(struct: Column) -> Column:
    """The decoded payload as one column, evaluated once per row.

    A plain projection would let the optimizer push later filters below it,
    substituting the JSON decode into every predicate that reads a field, so
    each payload would be parsed once per predicate. Producing the struct
    from a one-element ``explode`` (a Generate node) keeps filters on its
    fields above the decode: every payload is parsed exactly once.
    """
    return F.explode(F.array(struct)).alias(_PARSED)


def parse_events(
    records: DataFrame,
    fields: Iterable[str] | None = None,
    keep: Iterable[str] = ("record_id",),
    with_corrupt: bool | None = None,
) -> DataFrame:
    """Type each record's JSON payload into one event row.

    Output: the ``keep`` record columns, then the event fields in wire order
    with ``timestamp`` replaced by a typed ``event_time``, then ``is_corrupt``.
    ``fields`` narrows the parse to the named wire fields (``event_time``
    needs ``timestamp``); a narrow parse skips ``is_corrupt`` unless asked,
    since judging type errors needs every field. Works on batch and streaming
    frames alike.
    """
    wanted = None if fields is None else set(fields)
    if wanted is not None and "event_time" in wanted:
        wanted = (wanted - {"event_time"}) | {"timestamp"}
    corrupt = (wanted is None) if with_corrupt is None else with_corrupt
    parse_names = FIELD_NAMES if (wanted is None or corrupt) else [n for n in FIELD_NAMES if n in wanted]
    keep = list(keep)
    payload = F.col("payload")
    carried = keep if "payload" in keep else [*keep, "payload"]
    staged = records.select(*carried, decoded_once(decode_payload(payload, parse_names)))

    out: list[Column] = [F.col(c) for c in keep]
    for name in TYPED_FIELDS:
        wire = "timestamp" if name == "event_time" else name
        if wanted is not None and wire not in wanted:
            continue
        if name == "event_time":
            out.append(F.expr(event_time_sql(f"{_PARSED}.timestamp")).alias("event_time"))
            continue
        error = _field_error_sql(name)
        value = f"{_PARSED}.{name}"
        sql = value if error is None else f"CASE WHEN {error} THEN NULL ELSE {value} END"
        out.append(F.expr(sql).alias(name))
    if corrupt:
        out.append(F.expr(_corrupt_sql()).alias("is_corrupt"))
    return staged.select(*out)


def is_valid_sale(event_type: Column | None = None, total: Column | None = None) -> Column:
    """A sale with a total: exact, case-sensitive type; zero, negative and NaN totals pass."""
    event_type = F.col("event_type") if event_type is None else event_type
    total = F.col("total") if total is None else total
    return (event_type == F.lit("sale")) & total.isNotNull()


VALID_SALE_COLUMNS = [
    "record_id",
    "event_id",
    "event_time",
    "platform",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "total",
    "customer_id",
    "region",
    "payment_method",
]


def valid_sales(events: DataFrame) -> DataFrame:
    """Events that are sales with a non-null total, the input of every revenue figure.

    Nothing is deduplicated: a repeated payload is a repeated sale.
    """
    cols = [c for c in VALID_SALE_COLUMNS if c in events.columns]
    return events.where(is_valid_sale()).select(*cols)


def quarantine_reason(payload: Column, event_type: Column, checks: dict[str, Column]) -> Column:
    """First failed check of a record, or null when it can serve as an event."""
    return (
        F.when(payload.isNull() | (payload == ""), F.lit("empty"))
        .when(checks["not_object"], F.lit("not_json"))
        .when(checks["bad_type"], F.lit("bad_type"))
        .when(checks["bad_time"], F.lit("bad_time"))
        .when(event_type.isNull(), F.lit("no_type"))
        .when(~event_type.isin(*KNOWN_EVENT_TYPES), F.lit("unknown_type"))
    )


def judge_records(records: DataFrame) -> DataFrame:
    """All records with all their columns and ``reason``: null when the record can serve as an event.

    Checks, first failing wins: 'empty' (null or empty payload), 'not_json'
    (not one JSON object), 'bad_type' (a present field of the wrong JSON
    type), 'bad_time' (a timestamp present but unreadable), 'no_type' and
    'unknown_type'. A null timestamp passes.
    """
    payload = F.col("payload")
    staged = records.select(*records.columns, decoded_once(decode_payload(payload)))
    e = F.col(_PARSED)
    bad_time = e["timestamp"].isNotNull() & F.expr(event_time_sql(f"{_PARSED}.timestamp")).isNull()
    checks = {
        "not_object": e.isNull(),
        "bad_type": e[CORRUPT_COLUMN].isNotNull() | F.expr(_type_errors_beyond_spark_sql()),
        "bad_time": bad_time,
    }
    return staged.select(*records.columns, quarantine_reason(payload, e["event_type"], checks).alias("reason"))


def quarantine(records: DataFrame) -> DataFrame:
    """``judge_records`` narrowed to record_id, broker_ts, payload and reason."""
    return judge_records(records).select("record_id", "broker_ts", "payload", "reason")
