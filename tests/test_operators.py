"""Building blocks checked against brute force on small inputs built here (made up for the tests)."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from eventlens.functions.money import average_cents
from eventlens.operators import alerts as A
from eventlens.operators import parse as P
from eventlens.operators.sequence import previous_row, quantile_pages, running_max_before
from eventlens.plans import monitoring
from eventlens.plans.publish import encode_events
from eventlens.schema import METRIC_SAMPLES
from eventlens.sources import tables as TB
from eventlens.sources.generate import generate_events
from tests.helpers import fresh_dir

UTC = dt.timezone.utc


def test_average_cents_is_exact_half_up(spark):
    cases = [("20.03", 2), ("-0.01", 2), ("0.05", 10), ("100.00", 3), ("-7.35", 2), ("1234567.89", 7)]
    df = spark.createDataFrame([(Decimal(t), n) for t, n in cases], "t decimal(18,2), n long")
    got = [r[0] for r in df.select(average_cents(F.col("t"), F.col("n"))).collect()]
    want = [(Decimal(t) / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for t, n in cases]
    assert got == want


def test_paged_scans_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), i, rnd.randint(0, 1000), i // 13) for i in range(400)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t long, v long, page long")
    prev = {(r.k, r.t): r.prev_v for r in previous_row(df, ["t"], ["v"], "page", ["k"]).collect()}
    run = {(r.k, r.t): r.m for r in running_max_before(df, ["t"], F.col("v"), "page", "m", ["k"]).collect()}
    for k in "ab":
        seq = sorted((t, v) for kk, t, v, _ in rows if kk == k)
        best = None
        for i, (t, v) in enumerate(seq):
            assert prev[(k, t)] == (seq[i - 1][1] if i else None)
            assert run[(k, t)] == best
            best = v if best is None else max(best, v)


def test_alert_hold_then_resolution(spark):
    start = dt.datetime(2026, 1, 1, tzinfo=UTC)
    ticks = A.ticks(spark, start, start + dt.timedelta(minutes=4))
    flags = spark.createDataFrame([(start + dt.timedelta(minutes=m), m <= 2) for m in range(5)],
                                  "tick timestamp, b boolean")
    out = A.alert_states(ticks.join(flags, "tick"), F.col("b"), start, 120, "critical").orderBy("tick").collect()
    assert [r.state for r in out] == ["pending", "pending", "firing", "ok", "ok"]
    assert [r.resolved for r in out] == [False, False, False, True, False]
    assert [r.firing_started for r in out] == [False, False, True, False, False]


def test_counter_rate_counts_resets(spark):
    root = fresh_dir()
    t0 = dt.datetime(2026, 1, 1, 0, 0, 10, tzinfo=UTC)
    rows = [("http_requests_total", "api", "h:1", "/x", "GET", "2xx", t0 + dt.timedelta(seconds=10 * i), v)
            for i, v in enumerate([10.0, 30.0, 5.0])]
    rows.append(rows[0])                                   # a repeated scrape counts once
    rows.append(("http_requests_total", "api", "h:1", "/x", "GET", "2xx", t0 + dt.timedelta(seconds=25),
                 float("nan")))                            # NaN samples are ignored
    spark.createDataFrame(rows, METRIC_SAMPLES).write.parquet(TB.table_path(root, "metric_samples"))
    r = monitoring.request_rate_by_handler(spark, root).collect()
    assert len(r) == 1 and abs(r[0].rate - 1.25) < 1e-12
    c = monitoring.counter_resets(spark, root).collect()[0]
    assert (c.samples, c.resets) == (3, 1)


def test_generator_ignores_partitioning_and_round_trips(spark):
    a = generate_events(spark, 500, seed=3, partitions=1)
    b = generate_events(spark, 500, seed=3, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("event_id").distinct().count() == 500
    assert a.filter((F.col("price") < 10) | (F.col("price") > 2500) | (F.col("quantity") < 1)
                    | (F.col("quantity") > 5)).count() == 0
    msgs = encode_events(a).select("topic", F.lit(0).alias("partition"), F.monotonically_increasing_id()
                                   .alias("offset"), F.current_timestamp().alias("timestamp"), "value")
    parsed = P.parse_records(msgs)
    cols = ["event_id", "event_type", "customer_id", "session_id", "product_id", "category", "price",
            "quantity", "country", "device", "payment_method", "event_time"]
    assert sorted(parsed.select(*cols).collect()) == sorted(a.select(*cols).collect())


def test_quantile_pages_split_a_hot_minute_and_keep_the_scan_exact(spark):
    rnd = random.Random(11)
    base = 1_800_000_000_000_000
    keys = [base + rnd.randint(0, 86_400_000_000) for _ in range(600)]
    keys += [base + 3_600_000_000 + rnd.randint(0, 59_999_999) for _ in range(300)]   # a third in one minute
    rows = [(k, rnd.randint(0, 10_000)) for k in keys]
    df = spark.createDataFrame(rows, "k long, v long")
    paged = quantile_pages(df, F.col("k"), 8)
    sizes = [r["count"] for r in paged.groupBy("_page").count().collect()]
    assert len(sizes) >= 6 and max(sizes) < 3 * len(rows) / 8
    by_key = {r.k: r._page for r in paged.collect()}
    ordered = sorted(by_key)
    assert all(by_key[a] <= by_key[b] for a, b in zip(ordered, ordered[1:]))
    got = {r.k: r.m for r in running_max_before(paged, ["k"], F.col("v"), "_page", "m").collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best
        best = v if best is None else max(best, v)


def test_availability_alert_without_samples_is_empty(spark):
    root = fresh_dir()
    spark.createDataFrame([], METRIC_SAMPLES).write.parquet(TB.table_path(root, "metric_samples"))
    assert monitoring.availability_alert(spark, root).count() == 0


def test_exact_quantiles_match_brute_force_with_ties_and_negatives(spark):
    from decimal import Decimal as D

    from eventlens.operators.quantiles import exact_quantiles

    rnd = random.Random(5)
    rows = []
    for g in range(4):
        n = [1, 2, 37, 400][g]
        rows += [(g, rnd.choice([-5, 0, 0, 3, 7, 7, 7]) * 1000 + rnd.randint(-3, 3)) for _ in range(n)]
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: (r.n, r.p50, r.p99, r.max_v) for r in exact_quantiles(
        df, ["g"], "v", {"p50": D("0.5"), "p99": D("0.99")}, 1000, [F.max("v").alias("max_v")]).collect()}
    for g in range(4):
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        want = (n, vals[-(-n * 50 // 100) - 1], vals[-(-n * 99 // 100) - 1], vals[-1])
        assert got[g] == want


def test_approximate_sessions_stay_within_tolerance(spark, sf001):
    from eventlens.plans import rebuild

    a = rebuild.rebuild_device_stats_approx(spark, sf001).withColumnRenamed("unique_sessions", "approx")
    e = rebuild.rebuild_device_stats_exact(spark, sf001).withColumnRenamed("unique_sessions", "exact")
    j = a.join(e, ["window_start", "device", "event_count"])
    assert j.count() == e.count()
    err = F.abs(F.col("approx") - F.col("exact"))
    bad = j.filter(F.when(F.col("exact") < 10, err > 1).otherwise(err > 0.15 * F.col("exact")))
    assert bad.count() == 0


def test_published_messages_read_back_as_the_stored_events(spark, sf0001):
    from eventlens.plans.publish import publish_events

    log = TB.read_table(spark, sf0001, "event_log")
    msgs = publish_events(spark, sf0001).filter(F.col("topic").isNotNull())
    recs = msgs.select("topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                       F.current_timestamp().alias("timestamp"), "value")
    cols = ["event_id", "event_type", "customer_id", "session_id", "product_id", "category", "price",
            "quantity", "country", "device", "payment_method", "event_time"]
    parsed = P.parse_records(recs).select(*cols)
    routed = log.join(msgs.select("event_id"), "event_id", "left_semi").select(*cols)
    assert parsed.count() == msgs.count()
    assert sorted(parsed.collect()) == sorted(routed.collect())


def test_an_instant_that_fills_pages_is_split_by_ties(spark):
    rows = [(100 if i % 3 else i, i % 4, i, (i * 7919) % 1000) for i in range(600)]
    df = spark.createDataFrame(rows, "k long, part int, offset long, v long")
    paged = quantile_pages(df, F.col("k"), 8, ties=[F.col("part"), F.floor(F.col("offset") / 50)])
    assert max(r["count"] for r in paged.groupBy("_page").count().collect()) <= 150
    got = {r.offset: r.m for r in running_max_before(paged, ["k", "part", "offset"], F.col("v"), "_page", "m").collect()}
    best, want = None, {}
    for _, _, offset, v in sorted(rows):
        want[offset] = best
        best = v if best is None else max(best, v)
    assert got == want
