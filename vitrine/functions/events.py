"""Column expressions for the event wire format.

An event is one flat JSON object; the three shapes (sale, stock_update,
product_view) share one wide, all-nullable schema. Parsing is a single
``from_json`` pass against that schema: a field of the wrong JSON type becomes
null on its own while the other fields survive, and the corrupt-record column
tells which payloads were malformed or mistyped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 18 event fields, in wire order, with their Spark types.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", T.StringType()),
    ("timestamp", T.StringType()),
    ("platform", T.StringType()),
    ("event_type", T.StringType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DoubleType()),
    ("total", T.DoubleType()),
    ("customer_id", T.StringType()),
    ("region", T.StringType()),
    ("payment_method", T.StringType()),
    ("stock_quantity", T.IntegerType()),
    ("warehouse", T.StringType()),
    ("session_id", T.StringType()),
    ("device_type", T.StringType()),
    ("referrer", T.StringType()),
]
FIELD_NAMES = [name for name, _ in EVENT_FIELDS]
FIELD_TYPES = dict(EVENT_FIELDS)
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Parsed columns: the wire fields with 'timestamp' replaced by a typed event_time.
TYPED_FIELDS = ["event_id", "event_time"] + FIELD_NAMES[2:]

# Event types the jobs act on; anything else is an unknown type.
KNOWN_EVENT_TYPES = ["sale", "stock_update", "product_view"]

CORRUPT_COLUMN = "_corrupt_record"

# ISO-8601 date-time: 'T' or one space, optional fraction up to microseconds,
# optional 'Z' or +-hh:mm offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"

# Wire format of event times written by the encoder: UTC, six fraction digits, no zone.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def parse_schema(fields: list[str] | None = None) -> T.StructType:
    """Schema for ``from_json``: the requested wire fields plus the corrupt-record column."""
    names = FIELD_NAMES if fields is None else [n for n in FIELD_NAMES if n in set(fields)]
    return T.StructType(
        [T.StructField(n, FIELD_TYPES[n], True) for n in names]
        + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
    )


def decode_payload(payload: Column, fields: list[str] | None = None) -> Column:
    """Permissive JSON decode of a payload against the event schema (a struct column).

    Spark's decoder stops after the first JSON value and ignores what follows.
    The payload is therefore decoded as the only element of an array, with a
    field after it: a second value or trailing text breaks the array, and the
    event is null. A mistyped field leaves the others readable and sets the
    corrupt-record column.
    """
    event = T.StructType([f for f in parse_schema(fields).fields if f.name != CORRUPT_COLUMN])
    whole = T.StructType(
        [
            T.StructField("events", T.ArrayType(event)),
            T.StructField("end", T.IntegerType()),
            T.StructField(CORRUPT_COLUMN, T.StringType()),
        ]
    )
    decoded = F.from_json(
        F.concat(F.lit('{"events":['), payload, F.lit('],"end":1}')),
        whole,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN},
    )

    def only_event(found: Column) -> Column:
        event = F.get(found["events"], F.lit(0)).withField(CORRUPT_COLUMN, found[CORRUPT_COLUMN])
        return F.when((F.size(found["events"]) == 1) & (found["end"] == 1), event)

    return F.transform(F.array(decoded), only_event)[0]


def sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The expressions below are built as SQL text: one ``expr`` per output column
# keeps the plan-building round trips few, whatever the number of fields.


def quoted_field_sql(payload: str, name: str) -> str:
    """True when the payload holds ``name`` as a quoted string value (outside any string)."""
    return f"{payload} RLIKE {sql_text(r'(^|[^\\])"' + name + r'"\s*:\s*"')}"


def special_double_was_quoted_sql(payload: str, value: str, name: str) -> str:
    """Spark reads the quoted text "NaN" or "Infinity" as a double; on the wire only
    a bare number is a number, so a quoted special value is a type error."""
    special = f"(isnan({value}) OR abs({value}) = CAST('Infinity' AS DOUBLE))"
    return f"(CASE WHEN {special} THEN {quoted_field_sql(payload, name)} ELSE false END)"


def non_text_in_string_field_sql(payload: str, value: str, name: str) -> str:
    """True when a string field held a JSON boolean, object or array.

    Spark renders such a value as its JSON text; on the wire a string field
    takes only strings and numbers. The payload is searched only when the
    rendered text looks like one of those values.
    """
    looks = f"({value} IN ('true', 'false') OR startswith({value}, '{{') OR startswith({value}, '['))"
    pattern = sql_text(r'(^|[^\\])"' + name + r'"\s*:\s*(true|false|\{|\[)')
    return f"(CASE WHEN {looks} THEN {payload} RLIKE {pattern} ELSE false END)"


def event_time_sql(text: str) -> str:
    """ISO-8601 text to a timestamp; no offset means UTC; anything else gives null."""
    normalized = f"replace({text}, ' ', 'T')"
    zoned = f"CASE WHEN {normalized} RLIKE {sql_text(ZONE_SUFFIX)} THEN {normalized} ELSE concat({normalized}, 'Z') END"
    return f"CASE WHEN {text} RLIKE {sql_text(ISO_DATETIME)} THEN try_cast({zoned} AS TIMESTAMP) END"


def wire_time(ts: Column) -> Column:
    """Timestamp to wire text in UTC with six fraction digits (needs a UTC session)."""
    return F.date_format(ts, WIRE_TIME_FORMAT)
