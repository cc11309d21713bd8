"""Reports over the stored event log: live feed, dashboard tiles, freshness and gaps.

The log is the large table; every job here prunes to the columns it needs
and, where a period applies, filters on event_time (and the date partition).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import config as C
from eventlens.functions.timecols import check_range, instant, seconds_between, trailing, ts_lit
from eventlens.operators.quantiles import exact_quantiles
from eventlens.operators.sequence import previous_row
from eventlens.sources.tables import read_table

RECENT_COLUMNS = ("event_id", "event_type", "customer_id", "product_id", "category", "price", "quantity",
                  "country", "device", "payment_method", "kafka_topic", "event_time")


def _log(spark, root) -> DataFrame:
    return read_table(spark, root, "event_log")


def recent_events(spark: SparkSession, root: str, limit: int = C.DEFAULT_RECENT_LIMIT) -> DataFrame:
    """The newest events of the log, newest first; equal times by event_id ascending.

    Planned as a top-k (each partition keeps its best rows), never a full sort.
    """
    check_range("limit", limit, C.MIN_RECENT_LIMIT, C.MAX_RECENT_LIMIT)
    return (_log(spark, root).select(*RECENT_COLUMNS)
            .orderBy(F.desc("event_time"), F.asc("event_id")).limit(limit))


def events_ingested(spark: SparkSession, root: str, as_of=C.LOG_AS_OF, minutes: int = 60) -> DataFrame:
    """Tile: log events whose event_time is in the last hour; 0 when none."""
    df = trailing(_log(spark, root), "event_time", minutes, as_of)
    return df.agg(F.count(F.lit(1)).alias("events"))


def events_per_minute(spark: SparkSession, root: str, as_of=C.LOG_AS_OF, minutes: int = 60) -> DataFrame:
    """Chart: log events per minute of event time over the last hour; empty minutes give no row."""
    df = trailing(_log(spark, root), "event_time", minutes, as_of)
    return (df.groupBy(F.date_trunc("minute", "event_time").alias("time"))
            .agg(F.count(F.lit(1)).alias("events")).orderBy("time"))


def session_funnel_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per hour of their first product view, and how many went on to cart, checkout and purchase in order.

    Each step counts from the earliest event of its type at or after the step before. Per step, a
    session is reduced to one time, so a session with many events never meets in one task.
    """
    log = read_table(spark, root, "event_log").filter("session_id IS NOT NULL").select("session_id", "event_type", "event_time")
    path = log.filter("event_type = 'product_view'").groupBy("session_id").agg(F.min("event_time").alias("viewed"))
    before = "viewed"
    for step, kind in (("carted", "add_to_cart"), ("checked_out", "checkout"), ("purchased", "purchase")):
        events = log.filter(F.col("event_type") == kind).select("session_id", "event_time")
        reached = (events.join(path.select("session_id", before), "session_id").filter(F.col("event_time") >= F.col(before))
                   .groupBy("session_id").agg(F.min("event_time").alias(step)))
        path, before = path.join(reached, "session_id", "left"), step
    return path.groupBy(F.date_trunc("hour", "viewed").alias("hour")).agg(
        *(F.count(c).alias(c) for c in ("viewed", "carted", "checked_out", "purchased")))


def log_freshness(spark: SparkSession, root: str, as_of=C.LOG_AS_OF,
                  max_age_seconds: float = C.FRESHNESS_MAX_AGE_SECONDS) -> DataFrame:
    """Age of the newest logged event at as_of and whether it is under the limit."""
    newest = _log(spark, root).agg(F.max("event_time").alias("newest_event_time"))
    age = seconds_between(ts_lit(instant(as_of)), F.col("newest_event_time"))
    return newest.select("newest_event_time", age.alias("age_seconds"),
                         F.coalesce(age < F.lit(float(max_age_seconds)), F.lit(False)).alias("fresh"))


def ingest_delay_by_hour(spark: SparkSession, root: str, late_after_seconds: int = 120,
                         bin_micros: int = 1000) -> DataFrame:
    """Per hour of event time: events, median and p99 of ingested_at - event_time, max, late count.

    The median and p99 are the delays at ascending ranks ceil(0.5 n) and
    ceil(0.99 n), found exactly by the binned selection of
    ``exact_quantiles``; delays are negative under clock skew.
    """
    log = _log(spark, root).select(
        F.date_trunc("hour", "event_time").alias("hour"),
        (F.unix_micros("ingested_at") - F.unix_micros("event_time")).alias("delay_us"))
    q = exact_quantiles(
        log, ["hour"], "delay_us", {"median_us": Decimal("0.5"), "p99_us": Decimal("0.99")}, bin_micros,
        extra_aggs=[F.max("delay_us").alias("max_delay_us"),
                    F.count(F.when(F.col("delay_us") > late_after_seconds * 1_000_000, 1)).alias("sum_late")])
    us = F.lit(1_000_000.0)
    return q.select("hour", F.col("n").cast("long").alias("events"),
                    (F.col("median_us") / us).alias("median_delay"),
                    (F.col("p99_us") / us).alias("p99_delay"),
                    (F.col("max_delay_us") / us).alias("max_delay"),
                    F.col("sum_late").cast("long").alias("late_events"))


def event_gaps(spark: SparkSession, root: str, min_gap_seconds: float = 300.0) -> DataFrame:
    """Stretches between consecutive distinct event times longer than min_gap.

    Times are reduced to the first and last event of each epoch-aligned block
    of length min_gap: a gap longer than a block can only lie between the last
    time of one non-empty block and the first of the next, so only the block
    summary (one row per non-empty block) is ordered, by a paged scan.
    """
    width = max(1, int(round(min_gap_seconds * 1_000_000)))
    blocks = (_log(spark, root)
              .groupBy(F.floor(F.unix_micros("event_time") / F.lit(width)).cast("long").alias("_b"))
              .agg(F.min("event_time").alias("first_t"), F.max("event_time").alias("last_t"))
              .withColumn("_page", F.floor(F.col("_b") / F.lit(4096)).cast("long")))
    pairs = previous_row(blocks, ["_b"], ["last_t"], "_page")
    gap = F.unix_micros("first_t") - F.unix_micros("prev_last_t")
    return (pairs.filter(F.col("prev_last_t").isNotNull() & (gap > F.lit(width)))
            .select(F.col("prev_last_t").alias("gap_start"), F.col("first_t").alias("gap_end"),
                    (gap / F.lit(1_000_000.0)).alias("gap_seconds")))


# Reference SQL (DuckDB, tables registered as views under their names) for the
# default parameters, used by the tests to check the jobs above.
_LOG_CUTOFF = "TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 60 MINUTE"
RECENT_EVENTS_SQL = f"""
SELECT {", ".join(RECENT_COLUMNS)} FROM event_log ORDER BY event_time DESC, event_id LIMIT 50"""
EVENTS_INGESTED_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS events FROM event_log WHERE event_time >= {_LOG_CUTOFF}"""
EVENTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', event_time) AS time, CAST(COUNT(*) AS BIGINT) AS events
FROM event_log WHERE event_time >= {_LOG_CUTOFF} GROUP BY 1 ORDER BY 1"""
LOG_FRESHNESS_SQL = """
SELECT MAX(event_time) AS newest_event_time,
       (epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(MAX(event_time))) / 1e6 AS age_seconds,
       COALESCE((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(MAX(event_time))) / 1e6 < 120, false)
         AS fresh
FROM event_log"""
INGEST_DELAY_BY_HOUR_SQL = """
WITH d AS (
  SELECT date_trunc('hour', event_time) AS hour, epoch_us(ingested_at) - epoch_us(event_time) AS us
  FROM event_log),
r AS (SELECT hour, us, ROW_NUMBER() OVER (PARTITION BY hour ORDER BY us) AS k, COUNT(*) OVER (PARTITION BY hour) AS n
      FROM d)
SELECT hour, CAST(MAX(n) AS BIGINT) AS events,
       MAX(CASE WHEN k = CAST(ceil(n * 0.5) AS BIGINT) THEN us END) / 1e6 AS median_delay,
       MAX(CASE WHEN k = (99 * n + 99) // 100 THEN us END) / 1e6 AS p99_delay,
       MAX(us) / 1e6 AS max_delay,
       CAST(COUNT(*) FILTER (WHERE us > 120000000) AS BIGINT) AS late_events
FROM r GROUP BY hour"""
EVENT_GAPS_SQL = """
WITH t AS (SELECT DISTINCT event_time FROM event_log),
p AS (SELECT LAG(event_time) OVER (ORDER BY event_time) AS gap_start, event_time AS gap_end FROM t)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 300000000"""

SESSION_FUNNEL_BY_HOUR_SQL = """
WITH v AS (SELECT session_id, min(event_time) t FROM event_log WHERE event_type = 'product_view' GROUP BY 1),
c AS (SELECT e.session_id, min(event_time) t FROM event_log e JOIN v USING (session_id)
      WHERE event_type = 'add_to_cart' AND event_time >= v.t GROUP BY 1),
o AS (SELECT e.session_id, min(event_time) t FROM event_log e JOIN c USING (session_id)
      WHERE event_type = 'checkout' AND event_time >= c.t GROUP BY 1),
p AS (SELECT e.session_id, min(event_time) t FROM event_log e JOIN o USING (session_id)
      WHERE event_type = 'purchase' AND event_time >= o.t GROUP BY 1)
SELECT date_trunc('hour', v.t) AS hour, count(*) AS viewed, count(c.t) AS carted, count(o.t) AS checked_out,
       count(p.t) AS purchased
FROM v LEFT JOIN c USING (session_id) LEFT JOIN o USING (session_id) LEFT JOIN p USING (session_id) GROUP BY 1
"""
