"""Customer, journey, catalog, quality and lateness reports against brute-force Python."""

import collections
import datetime as dt
import math
from decimal import Decimal

import pytest
from helpers import rows
from test_revenue import csum

from vitrine.plans import reports
from vitrine.sources.topic import read_records


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small_dir(request, data_root):
    if not (data_root / request.param).exists():
        pytest.skip(f"no {request.param} tables")
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def ev(spark, small_dir):
    return rows(reports.events(spark, small_dir, keep=("record_id", "broker_ts", "payload")))


@pytest.fixture(scope="module")
def sales(ev):
    return [r for r in ev if r["event_type"] == "sale" and r["total"] is not None]


@pytest.fixture(scope="module")
def views(ev):
    return [r for r in ev if r["event_type"] == "product_view"]


def as_set(df):
    return {tuple(r.values()) for r in rows(df)}


def test_spend_summary(spark, small_dir, sales):
    by = collections.defaultdict(list)
    for r in sales:
        if r["customer_id"] is not None:
            by[r["customer_id"]].append(r)
    expected = set()
    for c, rs in by.items():
        times = [r["event_time"] for r in rs if r["event_time"] is not None]
        expected.add((c, len(rs), csum([r["total"] for r in rs]) or 0.0, min(times, default=None), max(times, default=None),
                      len({r["platform"] for r in rs if r["platform"] is not None})))
    assert as_set(reports.customer_spend_summary(spark, small_dir)) == expected


def test_rfm_scores(spark, small_dir, sales):
    use = [r for r in sales if r["customer_id"] and r["event_time"] and not math.isnan(r["total"])]
    ref = max(r["event_time"].date() for r in use)
    per = collections.defaultdict(list)
    for r in use:
        per[r["customer_id"]].append(r)
    base = {c: ((ref - max(r["event_time"].date() for r in rs)).days, len(rs), csum([r["total"] for r in rs]) or 0.0) for c, rs in per.items()}
    n = len(base)

    def score(order):
        return {c: 1 + (5 * i) // n for i, c in enumerate(order)}

    ids = sorted(base)
    r_s = score(sorted(ids, key=lambda c: (-base[c][0], c)))
    f_s = score(sorted(ids, key=lambda c: (base[c][1], c)))
    m_s = score(sorted(ids, key=lambda c: (base[c][2], c)))
    expected = {(c, *base[c], r_s[c], f_s[c], m_s[c]) for c in ids}
    assert as_set(reports.customer_rfm_scores(spark, small_dir)) == expected


def test_new_vs_returning_and_cohorts(spark, small_dir, sales):
    use = [r for r in sales if r["customer_id"] and r["event_time"]]
    first = {}
    for r in use:
        d = r["event_time"].date()
        first[r["customer_id"]] = min(first.get(r["customer_id"], d), d)
    days = collections.defaultdict(set)
    for r in use:
        days[r["event_time"].date()].add(r["customer_id"])
    expected = {(d, len(cs), sum(first[c] == d for c in cs), len(cs) - sum(first[c] == d for c in cs)) for d, cs in days.items()}
    assert as_set(reports.new_vs_returning_buyers(spark, small_dir)) == expected

    def monday(t):
        d = t.date()
        return d - dt.timedelta(days=d.weekday())

    cohort = {}
    for r in use:
        w = monday(r["event_time"])
        cohort[r["customer_id"]] = min(cohort.get(r["customer_id"], w), w)
    size = collections.Counter(cohort.values())
    active = collections.defaultdict(set)
    for r in use:
        c = r["customer_id"]
        active[(cohort[c], (monday(r["event_time"]) - cohort[c]).days // 7)].add(c)
    expected = {(w, k, len(cs), size[w], len(cs) / size[w]) for (w, k), cs in active.items()}
    assert as_set(reports.customer_cohort_retention(spark, small_dir)) == expected


def test_approximations_within_bounds(spark, small_dir, sales):
    exact = collections.defaultdict(set)
    for r in sales:
        if r["platform"] and r["customer_id"] and r["event_time"]:
            exact[(r["platform"], r["event_time"].date())].add(r["customer_id"])
    got = {(r["platform"], r["sale_date"]): r["buyers_estimate"] for r in rows(reports.approx_distinct_buyers_daily(spark, small_dir))}
    assert set(got) == set(exact)
    for k, cs in exact.items():
        assert abs(got[k] - len(cs)) <= max(0.05 * len(cs), 2)
    totals = collections.defaultdict(list)
    for r in sales:
        if r["platform"] and not math.isnan(r["total"]):
            totals[r["platform"]].append(r["total"])
    for r in rows(reports.approx_ticket_percentiles(spark, small_dir)):
        vals = sorted(totals[r["platform"]])
        n = len(vals)
        assert r["n"] == n
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(q - math.ceil(p * n)) for q in positions) <= 0.01 * n + 1


def test_sample_is_reproducible_subset(spark, small_dir):
    a = as_set(reports.sampled_sales(spark, small_dir, fraction=0.2, seed=7))
    b = as_set(reports.sampled_sales(spark, small_dir, fraction=0.2, seed=7))
    c = as_set(reports.sampled_sales(spark, small_dir, fraction=0.2, seed=8))
    assert a == b and a != c
    n = reports.sales(spark, small_dir).count()
    assert abs(len(a) - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_referrer_attribution_brute_force(spark, small_dir, sales, views):
    vs = collections.defaultdict(list)
    for v in views:
        if v["customer_id"] and v["event_time"]:
            vs[v["customer_id"]].append(v)
    expected = set()
    for s in sales:
        if not (s["customer_id"] and s["event_time"]):
            continue
        t = s["event_time"]
        cand = [v for v in vs[s["customer_id"]] if t - dt.timedelta(hours=24) <= v["event_time"] <= t]
        best = max(cand, key=lambda v: (v["event_time"], v["event_id"] or ""), default=None)
        channel = "none" if best is None else (best["referrer"] if best["referrer"] is not None else "unknown")
        expected.add((s["record_id"], s["event_id"], s["platform"], s["total"], channel, best["event_id"] if best else None))
    got = {tuple("nan" if isinstance(x, float) and x != x else x for x in t) for t in as_set(reports.referrer_attribution(spark, small_dir))}
    expected = {tuple("nan" if isinstance(x, float) and x != x else x for x in t) for t in expected}
    assert got == expected


def test_view_to_purchase_latency_brute_force(spark, small_dir, sales, views):
    vs = collections.defaultdict(list)
    for v in views:
        if v["customer_id"] and v["product_name"] and v["event_time"]:
            vs[(v["customer_id"], v["product_name"])].append(v["event_time"])
    expected = set()
    for s in sales:
        if not (s["customer_id"] and s["product_name"] and s["event_time"]):
            continue
        t = s["event_time"]
        cand = [x for x in vs[(s["customer_id"], s["product_name"])] if t - dt.timedelta(days=7) <= x <= t]
        first = min(cand, default=None)
        expected.add((s["record_id"], s["customer_id"], s["product_name"], first, (t - first).total_seconds() if first else None))
    assert as_set(reports.view_to_purchase_latency(spark, small_dir)) == expected


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    return find


def test_identity_stitching_brute_force(spark, small_dir, views):
    links = {(("session", v["session_id"]), ("customer", v["customer_id"])) for v in views if v["session_id"] and v["customer_id"]}
    find = components(links)
    groups = collections.defaultdict(set)
    for a, b in links:
        groups[find(a)].update([a, b])
    expected = set()
    for nodes in groups.values():
        customers = sorted(n[1] for n in nodes if n[0] == "customer")
        for kind, node in nodes:
            expected.add((kind, node, customers[0], len(customers)))
    assert as_set(reports.customer_identity_stitching(spark, small_dir)) == expected


def test_coview_pairs_and_rank(spark, small_dir, views):
    sets = collections.defaultdict(set)
    for v in views:
        if v["session_id"] and v["product_name"]:
            sets[v["session_id"]].add(v["product_name"])
    pairs = collections.Counter()
    for names in sets.values():
        ordered = sorted(names, key=lambda s: s.encode("utf-8"))
        for i, a in enumerate(ordered):
            for b in ordered[i + 1 :]:
                pairs[(a, b)] += 1
    assert as_set(reports.coviewed_product_pairs(spark, small_dir)) == {(a, b, n) for (a, b), n in pairs.items() if n >= 2}
    adj = collections.defaultdict(dict)
    for (a, b), w in pairs.items():
        adj[a][b] = w
        adj[b][a] = w
    nodes = sorted(adj)
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(300):
        rank = {v: 0.15 / n + 0.85 * sum(rank[u] * adj[u][v] / sum(adj[u].values()) for u in adj[v]) for v in nodes}
    got = {r["product_name"]: (r["rank"], r["degree"]) for r in rows(reports.product_coview_rank(spark, small_dir))}
    assert set(got) == set(nodes)
    for v in nodes:
        assert got[v][1] == len(adj[v])
        assert got[v][0] == pytest.approx(rank[v], rel=1e-9, abs=1e-12)


def test_session_summary_brute_force(spark, small_dir, views):
    seen = set()
    use = []
    for v in views:
        if v["session_id"] and v["event_time"]:
            key = v["event_id"] if v["event_id"] is not None else ("record", v["record_id"])
            if key not in seen:
                seen.add(key)
                use.append(v)
    by = collections.defaultdict(list)
    for v in use:
        by[v["session_id"]].append(v)
    expected = set()
    for sid, vs in by.items():
        vs.sort(key=lambda v: (v["event_time"], v["event_id"] or ""))
        current = [vs[0]]
        chunks = []
        for v in vs[1:]:
            if v["event_time"] - current[-1]["event_time"] > dt.timedelta(minutes=30):
                chunks.append(current)
                current = [v]
            else:
                current.append(v)
        chunks.append(current)
        for c in chunks:
            customer = next((v["customer_id"] for v in c if v["customer_id"] is not None), None)
            expected.add((sid, c[0]["event_time"], c[-1]["event_time"], len(c), len({v["product_name"] for v in c if v["product_name"]}),
                          customer, c[0]["platform"], c[0]["device_type"]))
    assert as_set(reports.session_summary(spark, small_dir)) == expected


def test_quality_daily_brute_force(spark, small_dir, ev):
    recs = sorted(ev, key=lambda r: (r["broker_ts"], r["record_id"]))
    seen = set()
    by = collections.defaultdict(lambda: [0] * 6)
    for r in recs:
        c = by[r["broker_ts"].date()]
        c[0] += 1
        c[1] += bool(r["is_corrupt"])
        c[2] += r["event_type"] not in ("sale", "stock_update", "product_view")
        c[3] += r["event_time"] is None
        c[4] += r["event_time"] is not None and (r["broker_ts"] - r["event_time"]).total_seconds() > 300
        if r["payload"] is not None:
            c[5] += r["payload"] in seen
            seen.add(r["payload"])
    assert as_set(reports.event_quality_daily(spark, small_dir)) == {(d, *c) for d, c in by.items()}


def test_late_sales_follow_drop_rule(spark, small_dir, ev):
    hours = sorted({r["broker_ts"].replace(minute=0, second=0, microsecond=0) for r in ev})
    sales = [r for r in ev if r["event_type"] == "sale" and r["total"] is not None and r["event_time"] is not None]
    latest = collections.defaultdict(lambda: None)
    for s in sales:
        h = s["broker_ts"].replace(minute=0, second=0, microsecond=0)
        latest[h] = max(latest[h], s["event_time"]) if latest[h] else s["event_time"]
    expected = set()
    for s in sales:
        k = hours.index(s["broker_ts"].replace(minute=0, second=0, microsecond=0))
        seen = [latest[h] for h in hours[: max(k - 1, 0)] if latest[h] is not None]
        if k < 2 or not seen:
            continue
        w = max(seen) - dt.timedelta(minutes=2)
        end = s["event_time"].replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
        if end <= w:
            expected.add(s["record_id"])
    assert {r["record_id"] for r in rows(reports.stream_late_sales(spark, small_dir))} == expected


def test_catalog_reports(spark, small_dir, sales, ev):
    catalog = rows(reports.catalog(spark, small_dir))
    current = {}
    for c in catalog:
        k = (c["product_id"], c["platform"])
        if k not in current or (c["listed_at"], c["sku_id"]) > (current[k]["listed_at"], current[k]["sku_id"]):
            current[k] = c
    assert as_set(reports.current_catalog_listings(spark, small_dir)) == {tuple(c.values()) for c in current.values()}
    inactive = {(s["record_id"], current[(s["product_id"], s["platform"])]["sku_id"]) for s in sales
                if (s["product_id"], s["platform"]) in current and not current[(s["product_id"], s["platform"])]["is_active"]}
    assert {(r["record_id"], r["sku_id"]) for r in rows(reports.inactive_listing_sales(spark, small_dir))} == inactive
    cats = collections.defaultdict(list)
    for c in catalog:
        if c["category"] is not None:
            cats[c["product_id"]].append(c["category"])
    by = collections.defaultdict(list)
    for s in sales:
        by[min(cats[s["product_id"]]) if cats.get(s["product_id"]) else "unknown"].append(s["total"])
    assert as_set(reports.revenue_by_category(spark, small_dir)) == {(k, len(v), csum(v) or 0.0) for k, v in by.items()}
    known = {c["product_id"] for c in catalog}
    unknown = collections.defaultdict(list)
    for r in ev:
        if r["product_id"] is not None and r["product_id"] not in known:
            unknown[r["product_id"]].append(r)
    expected = set()
    for p, rs in unknown.items():
        times = [r["event_time"] for r in rs if r["event_time"]]
        expected.add((p, len(rs), sum(r["event_type"] == "sale" and r["total"] is not None for r in rs), min(times, default=None), max(times, default=None)))
    assert as_set(reports.unknown_catalog_products(spark, small_dir)) == expected


def test_history_merge(spark, small_dir):
    hist = rows(reports.history(spark, small_dir))
    best = {}
    for r in hist:
        if r["event_type"] != "sale" or r["total"] is None:
            continue
        key = (r["ingest_date"], r["total"], r["event_ts"] or dt.datetime.min)
        if r["event_id"] not in best or key > best[r["event_id"]][0]:
            best[r["event_id"]] = (key, r)
    got = {r["event_id"]: r for r in rows(reports.history_sales_merge(spark, small_dir))}
    assert set(got) == set(best)
    for e, (_, r) in best.items():
        assert got[e]["ingest_date"] == r["ingest_date"] and got[e]["event_ts"] == r["event_ts"]
    total = sum(Decimal(repr(r["revenue"])) for r in rows(reports.history_daily_sales(spark, small_dir)) if r["revenue"] is not None)
    assert total == sum(
        Decimal(repr(r["total"])).quantize(Decimal("0.01")) for r in got.values()
        if r["event_ts"] is not None and not math.isnan(r["total"]) and not math.isinf(r["total"])
    )


def test_every_record_parses_once(spark, small_dir):
    assert reports.parse_events_report(spark, small_dir).count() == read_records(spark, small_dir).count()


def test_a_long_chain_of_customers_is_one_person(spark):
    from vitrine.operators.graph import identity_components

    order = [f"CUST+{(i * 1237) % 3001:05}" for i in range(3001)]  # every customer once, far from sorted
    views = [(f"s{i}", c) for i, pair in enumerate(zip(order, order[1:], strict=False)) for c in pair] + [("lone", None)]
    found = rows(identity_components(spark.createDataFrame(views, "session_id string, customer_id string")))
    assert len(found) == 3001 + 3000
    assert {(r["person_id"], r["customers"]) for r in found} == {("CUST+00000", 3001)}
