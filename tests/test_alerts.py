"""Alert rules: thresholds, messages, one-pass evaluation and daily counts."""

from helpers import records, rows

from vitrine.operators.alerts import detect_alerts, high_ticket_rule, low_stock_rule
from vitrine.operators.events import parse_events
from vitrine.plans import reports

# Made-up events around both thresholds, with dirty fields and a repeated payload.
PAYLOADS = [
    '{"event_id":"a1","timestamp":"2024-01-01T10:00:01","platform":"P","event_type":"stock_update","product_name":"cable","stock_quantity":9}',
    '{"event_id":"a2","timestamp":"2024-01-01T10:00:02","platform":"P","event_type":"stock_update","product_name":"cable","stock_quantity":10}',
    '{"event_id":"a3","timestamp":"2024-01-01T10:00:03","platform":"P","event_type":"stock_update","stock_quantity":0}',
    '{"event_id":"a4","timestamp":"2024-01-01T10:00:04","platform":"P","event_type":"stock_update","product_name":"cable","stock_quantity":3.7}',
    '{"event_id":"b1","timestamp":"2024-01-01T10:00:05","platform":"P","event_type":"sale","total":3000}',
    '{"event_id":"b2","timestamp":"2024-01-01T10:00:06","platform":"P","event_type":"sale","total":3000.01}',
    '{"event_id":"b2","timestamp":"2024-01-01T10:00:06","platform":"P","event_type":"sale","total":3000.01}',
    '{"event_id":"b3","timestamp":"bad","platform":"P","event_type":"sale","total":5000}',
    '{"event_id":"b4","timestamp":"2024-01-01T10:00:07","platform":"P","event_type":"sale","total":"4000.5"}',
    '{"event_id":"b5","timestamp":"2024-01-01T10:00:07","platform":"P","event_type":"sale","total":NaN}',
    '{"event_id":"b6","timestamp":"2024-01-01T10:00:07","event_type":"sale","total":12345678.9}',
    '{"event_id":"b7","timestamp":"2024-01-01T10:00:07","platform":"Q","event_type":"sale","total":12345678.9}',
    '{"event_id":"c1","timestamp":"2024-01-01T10:00:08","platform":"P","event_type":"product_view","total":9999,"stock_quantity":1}',
    '{"event_id":"c2","timestamp":"2024-01-01T10:00:09","platform":"P","event_type":"SALE","total":9999}',
    "{oops",
]


def test_alert_rules_and_messages(spark):
    got = sorted(
        (r["event_id"], r["alert_type"], r["message"], r["timestamp"] is None)
        for r in rows(detect_alerts(parse_events(records(spark, PAYLOADS))))
    )
    assert got == [
        ("a1", "LOW_STOCK", "Estoque crítico: cable (9 un)", False),
        ("a3", "LOW_STOCK", None, False),
        ("b2", "HIGH_TICKET", "Venda Alta na P: R$ 3000.01", False),
        ("b2", "HIGH_TICKET", "Venda Alta na P: R$ 3000.01", False),
        ("b3", "HIGH_TICKET", "Venda Alta na P: R$ 5000.0", True),
        ("b5", "HIGH_TICKET", "Venda Alta na P: R$ NaN", False),
        ("b6", "HIGH_TICKET", None, False),
        ("b7", "HIGH_TICKET", "Venda Alta na Q: R$ 12345678.9", False),
    ]


def test_one_pass_equals_union_of_rules(spark, small_dir):
    events = parse_events(records(spark, PAYLOADS))
    both = sorted(map(tuple, detect_alerts(events).collect()), key=repr)
    split = detect_alerts(events, [low_stock_rule()]).unionByName(detect_alerts(events, [high_ticket_rule()]))
    assert both == sorted(map(tuple, split.collect()), key=repr)
    everything = reports.all_alerts(spark, small_dir)
    assert everything.columns == ["timestamp", "platform", "alert_type", "message", "event_id"]
    n_low = reports.low_stock_alerts(spark, small_dir).count()
    n_high = reports.high_ticket_alerts(spark, small_dir).count()
    assert everything.count() == n_low + n_high
    plan = everything._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "BatchEvalPython" not in plan


def test_daily_alert_counts_cover_all_alerts(spark, small_dir):
    counts = rows(reports.alert_counts_daily(spark, small_dir))
    assert sum(r["alerts"] for r in counts) == reports.all_alerts(spark, small_dir).count()
