"""Money arithmetic.

Totals arrive as doubles. Summing doubles drifts with summation order, so
revenue is summed in cents: each total is taken to a two-place decimal (NaN
and infinities become null and add nothing) and the exact decimal sum is
returned as a double. The result is the same however rows are ordered or
split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENTS = T.DecimalType(18, 2)


def to_cents(amount: Column | str) -> Column:
    """A double amount as an exact two-place decimal; null for NaN, infinities and nulls."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.try_cast(CENTS)


def cents_sum(amount: Column | str) -> Column:
    """Exact sum of amounts taken to cents, as a double; null when nothing was added."""
    return F.sum(to_cents(amount)).cast(T.DoubleType())


def cents_sum_or_zero(amount: Column | str) -> Column:
    """As :func:`cents_sum`, but 0.0 when nothing was added."""
    return F.coalesce(cents_sum(amount), F.lit(0.0))


def is_number(amount: Column | str) -> Column:
    """True for a non-null amount that is not NaN."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.isNotNull() & ~F.isnan(col)


def plain_decimal_text(amount: Column | str) -> Column:
    """A double as its shortest round-trip decimal, always with a fractional part.

    Spark's double-to-string cast gives that text between 1e-3 and 1e7 and
    switches to E-notation outside; there the value goes through an exact
    38-digit decimal and loses its trailing zeros instead (5000 -> '5000.0',
    12345678.9 -> '12345678.9'). NaN and infinities keep Spark's spelling.
    """
    col = F.col(amount) if isinstance(amount, str) else amount
    plain = F.regexp_replace(F.regexp_replace(col.try_cast(T.DecimalType(38, 18)).cast("string"), "0+$", ""), r"\.$", ".0")
    magnitude = F.abs(col)
    in_range = (magnitude >= F.lit(1e-3)) & (magnitude < F.lit(1e7))
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(in_range | (col == 0) | F.isnan(col) | plain.isNull(), col.cast("string"))
        .otherwise(plain)
    )
