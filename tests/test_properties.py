"""Properties: revenue does not depend on how rows are split; encode then parse is exact."""

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from vitrine.operators.sales import windowed_revenue

T0 = dt.datetime(2025, 6, 2, 10, 0)

totals = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.floats(min_value=-5000, max_value=20000, allow_nan=False).map(lambda x: round(x, 2)),
)
sales_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", None]), st.integers(min_value=0, max_value=180), totals), min_size=1, max_size=40
)


def expected(rows):
    groups = {}
    for platform, second, total in rows:
        if total is None:
            continue
        start = T0 + dt.timedelta(minutes=second // 60)
        groups.setdefault((platform, start), [])
        if not math.isnan(total):
            groups[(platform, start)].append(Decimal(repr(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return {k: (float(sum(v)) if v else None) for k, v in groups.items()}


@settings(max_examples=15, deadline=None)
@given(sales_rows, st.integers(min_value=1, max_value=7))
def test_window_revenue_independent_of_partitioning(spark, rows, parts):
    data = [(p, T0 + dt.timedelta(seconds=s), t) for p, s, t in rows if t is not None]
    df = spark.createDataFrame(data, "platform string, event_time timestamp, total double")
    for split in (df.repartition(1), df.repartition(parts)):
        got = {(r["platform"], r["window_start"]): r["total_revenue"] for r in windowed_revenue(split).collect()}
        assert got == expected(rows)


text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=12)
events = st.fixed_dictionaries(
    {
        "event_id": st.one_of(st.none(), text),
        "event_ts": st.one_of(
            st.none(),
            st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 1, 1)).map(
                lambda d: d.replace(tzinfo=dt.timezone.utc)
            ),
        ),
        "platform": st.one_of(st.none(), text),
        "event_type": st.sampled_from(["sale", "stock_update", "product_view", "SALE", None]),
        "product_name": st.one_of(st.none(), text),
        "quantity": st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
        "unit_price": st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64)),
        "total": st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64)),
        "stock_quantity": st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
    }
)
