"""Monitoring jobs over scraped API metrics and the event log: rates, availability and alerts.

Metric samples are reduced first (NaN samples dropped, a repeated series and
timestamp counted once); every ordered step is partitioned by series and by a
time block, so work spreads with the number of series and the time span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import config as C
from eventlens.functions.timecols import between, floor_to, instant, instants
from eventlens.operators import alerts as A
from eventlens.operators.counters import counter_rate, increases
from eventlens.operators.sequence import page_of, previous_row
from eventlens.sources.tables import read_table

SERIES = ["instance", "handler", "method", "status"]
API_DOWN = ("api-down", "critical", 120)          # rule, severity, hold in seconds
NO_NEW_EVENTS = ("no-new-events", "warning", 300)
STALL_START = dt.datetime(2026, 11, 1, 0, 5, tzinfo=C.UTC)
STALL_END = C.LOG_AS_OF


def _samples(spark, root) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def counter_samples(spark: SparkSession, root: str) -> DataFrame:
    """Request counter samples of job api, one per series and ts, NaN dropped."""
    ms = _samples(spark, root)
    c = ms.filter((F.col("metric") == "http_requests_total") & (F.col("job") == "api") & ~F.isnan("value"))
    return c.groupBy(*SERIES, "ts").agg(F.max("value").alias("value"))


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Per counter series over the whole table: samples, restarts (a drop in value), first and last ts."""
    s = counter_samples(spark, root).withColumn("_page", page_of(F.col("ts"), 86400))
    p = previous_row(s, ["ts"], ["value"], "_page", SERIES)
    return (p.groupBy(*SERIES)
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count(F.when(F.col("value") < F.col("prev_value"), 1)).alias("resets"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def daily_requests_by_handler(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC day and handler from the counters, corrected for resets; 4xx part separately.

    Increases between the last sample of one day and the first of the next count in neither day.
    """
    s = increases(counter_samples(spark, root), SERIES, F.to_date("ts"))
    return (s.groupBy(F.col("block").alias("day"), "handler")
            .agg(F.sum("inc").alias("requests"),
                 F.coalesce(F.sum(F.when(F.col("status") == "4xx", F.col("inc"))), F.lit(0.0)).alias("client_errors")))


def request_rate_by_handler(spark: SparkSession, root: str, window_seconds: int = 300) -> DataFrame:
    """Per-second request rate per handler in epoch-aligned windows, counting counter resets.

    Per series and window: reset-corrected increase over the seconds between
    its first and last sample (no extrapolation); fewer than two samples give
    no rate. Rates of a handler's series are summed.
    """
    return counter_rate(counter_samples(spark, root), SERIES, ["handler"], window_seconds)


def up_samples(samples: DataFrame) -> DataFrame:
    """The scrapes of the API's instances among metric samples, NaN dropped."""
    return samples.filter((F.col("metric") == "up") & (F.col("job") == "api") & ~F.isnan("value"))


def _up(spark, root) -> DataFrame:
    return up_samples(_samples(spark, root))


def latest_sample() -> Column:
    """Aggregate: a minute's latest sample; of several at that instant, the one with the smallest value."""
    return F.max(F.struct("ts", (-F.col("value")).alias("neg"), "value"))


def availability_by_instance_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of successful scrapes (up = 1) per API instance and UTC day; missed scrapes are not counted."""
    up = _up(spark, root).groupBy("instance", "ts").agg(F.min("value").alias("value"))
    g = (up.groupBy("instance", F.to_date("ts").alias("day"))
         .agg(F.count(F.lit(1)).alias("scrapes"), F.count(F.when(F.col("value") == 1, 1)).alias("healthy")))
    return g.withColumn("availability", F.col("healthy") / F.col("scrapes"))


def _availability_timeline(spark, root, start=None, end=None) -> DataFrame:
    up = _up(spark, root)
    if start is None or end is None:
        lo, hi = instants(up, F.min("ts"), F.max("ts"))
        if lo is None:                      # no samples at all: no default ticks
            lo = hi = dt.datetime(1970, 1, 1, 0, 0, 30, tzinfo=C.UTC)
        start = A.whole_minutes(instant(lo), up=True) if start is None else instant(start)
        end = A.whole_minutes(instant(hi), up=False) if end is None else instant(end)
    latest = up.groupBy(floor_to(F.col("ts"), 60).alias("minute")).agg(latest_sample().alias("s"))
    return availability_ticks(latest, start, end)


def availability_ticks(latest: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The API-down rule at each minute from start to end, from the latest sample (s) of each minute."""
    per_tick = (A.trailing_minutes(latest, "minute", 5)
                .groupBy("tick").agg(F.max("s").alias("s")))
    t = A.ticks(latest.sparkSession, start, end).join(per_tick, "tick", "left").select("tick", F.col("s.value").alias("value"))
    rule, severity, hold = API_DOWN
    return A.alert_states(t, F.col("value").isNull() | (F.col("value") < 1), start, hold, severity)


def availability_alert(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The API-down rule each minute: latest up in the last 5 minutes below 1, or none, held 2 minutes.

    Default ticks run from the first whole minute at or after the earliest up
    sample to the last whole minute at or before the latest.
    """
    t = _availability_timeline(spark, root, start, end)
    return t.select("tick", "value", "breach", "state", "resolved", "severity")


def _stall_timeline(spark, root, start=STALL_START, end=STALL_END) -> DataFrame:
    start, end = instant(start), instant(end)
    log = between(read_table(spark, root, "event_log"), "event_time", start - dt.timedelta(minutes=5), end)
    per_minute = log.groupBy(floor_to(F.col("event_time"), 60).alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    return stall_ticks(per_minute, start, end)


def stall_ticks(per_minute: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The stall rule at each minute from start to end, from the number of events (n) of each minute."""
    per_tick = A.trailing_minutes(per_minute, "minute", 5).groupBy("tick").agg(F.sum("n").alias("n"))
    t = (A.ticks(per_minute.sparkSession, start, end).join(per_tick, "tick", "left")
         .select("tick", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("event_count")))
    rule, severity, hold = NO_NEW_EVENTS
    return A.alert_states(t, F.col("event_count") < 1, start, hold, severity)


def event_stall_alert(spark: SparkSession, root: str, start=STALL_START, end=STALL_END) -> DataFrame:
    """The stall rule each minute: no log events in [t - 5 min, t), held 5 minutes (event time only)."""
    t = _stall_timeline(spark, root, start, end)
    return t.select("tick", "event_count", "breach", "state", "resolved", "severity")


def alert_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Notifications both rules send with their default ticks: each start of firing and each resolution."""
    return (A.transitions(_availability_timeline(spark, root), API_DOWN[0])
            .unionByName(A.transitions(_stall_timeline(spark, root), NO_NEW_EVENTS[0])))


# Reference SQL (DuckDB, tables registered as views under their names) for the
# default parameters, used by the tests to check the jobs above. The alert SQL
# is a brute-force formulation: lookback by range join, states by plain lag.
_COUNTERS = """s AS (
  SELECT instance, handler, method, status, ts, MAX(value) AS value FROM metric_samples
  WHERE metric = 'http_requests_total' AND job = 'api' AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'
  GROUP BY instance, handler, method, status, ts)"""
COUNTER_RESETS_SQL = f"""
WITH {_COUNTERS},
p AS (SELECT *, LAG(value) OVER (PARTITION BY instance, handler, method, status ORDER BY ts) AS pv FROM s)
SELECT instance, handler, method, status, CAST(COUNT(*) AS BIGINT) AS samples,
       CAST(COUNT(*) FILTER (WHERE value < pv) AS BIGINT) AS resets, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM p GROUP BY instance, handler, method, status"""
DAILY_REQUESTS_BY_HANDLER_SQL = f"""
WITH {_COUNTERS},
p AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
             LAG(value) OVER (PARTITION BY instance, handler, method, status, CAST(ts AT TIME ZONE 'UTC' AS DATE)
                              ORDER BY ts) AS pv FROM s),
i AS (SELECT *, CASE WHEN pv IS NULL THEN 0.0 WHEN value >= pv THEN value - pv ELSE value END AS inc FROM p)
SELECT day, handler, SUM(inc) AS requests, COALESCE(SUM(inc) FILTER (WHERE status = '4xx'), 0.0) AS client_errors
FROM i GROUP BY day, handler"""
REQUEST_RATE_BY_HANDLER_SQL = f"""
WITH {_COUNTERS},
p AS (SELECT *, to_timestamp((epoch_us(ts) // 300000000) * 300) AS window_start FROM s),
q AS (SELECT *, LAG(value) OVER (PARTITION BY instance, handler, method, status, window_start ORDER BY ts) AS pv
      FROM p),
r AS (SELECT instance, handler, method, status, window_start,
             SUM(CASE WHEN pv IS NULL THEN 0.0 WHEN value >= pv THEN value - pv ELSE value END) AS inc,
             COUNT(*) AS n, (epoch_us(MAX(ts)) - epoch_us(MIN(ts))) / 1e6 AS secs
      FROM q GROUP BY ALL)
SELECT window_start, handler, SUM(inc / secs) AS rate FROM r WHERE n >= 2 GROUP BY window_start, handler"""
AVAILABILITY_BY_INSTANCE_DAY_SQL = """
WITH u AS (SELECT instance, ts, MIN(value) AS value FROM metric_samples
           WHERE metric = 'up' AND job = 'api' AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%' GROUP BY instance, ts)
SELECT instance, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS scrapes,
       CAST(COUNT(*) FILTER (WHERE value = 1) AS BIGINT) AS healthy,
       COUNT(*) FILTER (WHERE value = 1) / COUNT(*) AS availability
FROM u GROUP BY ALL"""


def _states_sql(breach_cte: str, start: str, hold_seconds: int, severity: str, columns: str) -> str:
    return f"""{breach_cte},
st AS (SELECT *, MAX(CASE WHEN NOT breach THEN tick END)
                   OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_ok FROM b),
st2 AS (SELECT *, CASE WHEN NOT breach THEN 'ok'
                       WHEN epoch_us(tick) - epoch_us(COALESCE(last_ok + INTERVAL 1 MINUTE, {start}))
                            >= {hold_seconds * 1_000_000} THEN 'firing' ELSE 'pending' END AS state FROM st),
st3 AS (SELECT *, LAG(state) OVER (ORDER BY tick) AS prev_state FROM st2)
SELECT {columns}, breach, state, COALESCE(state = 'ok' AND prev_state = 'firing', false) AS resolved,
       '{severity}' AS severity,
       state = 'firing' AND (prev_state IS NULL OR prev_state <> 'firing') AS firing_started
FROM st3"""


_AVAILABILITY_BREACH = """WITH u AS (
  SELECT ts, value FROM metric_samples WHERE metric = 'up' AND job = 'api' AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'),
bounds AS (SELECT CASE WHEN date_trunc('minute', MIN(ts)) = MIN(ts) THEN MIN(ts)
                       ELSE date_trunc('minute', MIN(ts)) + INTERVAL 1 MINUTE END AS lo,
                  date_trunc('minute', MAX(ts)) AS hi FROM u),
t AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS tick FROM bounds),
v AS (SELECT t.tick, arg_max(u.value, (u.ts, -u.value)) AS value
      FROM t JOIN u ON u.ts >= t.tick - INTERVAL 5 MINUTE AND u.ts < t.tick GROUP BY t.tick),
b AS (SELECT t.tick, v.value, v.value IS NULL OR v.value < 1 AS breach FROM t LEFT JOIN v ON t.tick = v.tick)"""
_STALL_BREACH = """WITH t AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-11-01 00:05:00+00', TIMESTAMPTZ '2026-12-01 00:00:00+00',
                                INTERVAL 1 MINUTE)) AS tick),
c AS (SELECT t.tick, COUNT(*) AS n FROM t JOIN event_log e
      ON e.event_time >= t.tick - INTERVAL 5 MINUTE AND e.event_time < t.tick GROUP BY t.tick),
b AS (SELECT t.tick, CAST(COALESCE(c.n, 0) AS BIGINT) AS event_count, COALESCE(c.n, 0) < 1 AS breach
      FROM t LEFT JOIN c ON t.tick = c.tick)"""
_AVAILABILITY_TIMELINE_SQL = _states_sql(
    _AVAILABILITY_BREACH, "(SELECT MIN(tick) FROM t)", 120, "critical", "tick, value")
_STALL_TIMELINE_SQL = _states_sql(
    _STALL_BREACH, "TIMESTAMPTZ '2026-11-01 00:05:00+00'", 300, "warning", "tick, event_count")
AVAILABILITY_ALERT_SQL = f"""
SELECT tick, value, breach, state, resolved, severity FROM ({_AVAILABILITY_TIMELINE_SQL})"""
EVENT_STALL_ALERT_SQL = f"""
SELECT tick, event_count, breach, state, resolved, severity FROM ({_STALL_TIMELINE_SQL})"""
ALERT_TRANSITIONS_SQL = f"""
SELECT 'api-down' AS rule, tick, CASE WHEN firing_started THEN 'firing' ELSE 'resolved' END AS transition, severity
FROM ({_AVAILABILITY_TIMELINE_SQL}) WHERE firing_started OR resolved
UNION ALL
SELECT 'no-new-events', tick, CASE WHEN firing_started THEN 'firing' ELSE 'resolved' END, severity
FROM ({_STALL_TIMELINE_SQL}) WHERE firing_started OR resolved"""
# Incidents with the same brute-force timelines: a breach that fired, from its first breaching tick to the next ok one.
ALERT_INCIDENTS_SQL = f"""
WITH t AS ({ALERT_TRANSITIONS_SQL}),
n AS (SELECT *, LEAD(tick) OVER (PARTITION BY rule ORDER BY tick) AS resolved_at FROM t)
SELECT rule, tick - CASE rule WHEN 'api-down' THEN INTERVAL 2 MINUTE ELSE INTERVAL 5 MINUTE END AS breach_start,
       tick AS firing_at, resolved_at, severity
FROM n WHERE transition = 'firing'"""
