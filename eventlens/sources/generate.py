"""Seeded, distributed generator of synthetic shop events over the fixed domains.

Every field is a pure function of (seed, row id), drawn with xxhash64, so the
output does not depend on how rows are partitioned and any slice can be
regenerated alone. Event times advance at a fixed rate from the start.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import config as C
from eventlens import schema as S
from eventlens.functions.routing import topic_for
from eventlens.functions.timecols import instant, instants
from eventlens.sources.tables import read_table


def _draw(seed: int, field: str, size: int) -> Column:
    """Uniform integer in [0, size) for this row and field."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("id")), F.lit(size))


def _pick(seed: int, field: str, values) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, field, len(values)) + 1).cast("int"))


def _uuid(seed: int, field: str) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), F.col("id").cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def generate_events(spark: SparkSession, n: int, seed: int = 42, start=C.LOG_FROM,
                    events_per_second: float = 100.0, partitions: int | None = None) -> DataFrame:
    """n events as stored log rows (without ingested_at), plus kafka_topic from the routing."""
    start_us = int(instant(start).timestamp() * 1_000_000)
    step_us = max(1, int(round(1_000_000 / events_per_second)))
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    price_cents = _draw(seed, "price", 249_001) + 1000
    df = ids.select(
        _uuid(seed, "event").alias("event_id"),
        _pick(seed, "event_type", C.EVENT_TYPES).alias("event_type"),
        F.format_string("CUST-%d", _draw(seed, "customer", 9000) + 1000).alias("customer_id"),
        F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("session"), F.col("id").cast("string"))), 1, 12)
        .alias("session_id"),
        F.format_string("PROD-%d", _draw(seed, "product", 900) + 100).alias("product_id"),
        _pick(seed, "category", C.CATEGORIES).alias("category"),
        (price_cents.cast("decimal(12,0)") / 100).cast(S.PRICE).alias("price"),
        (_draw(seed, "quantity", 5) + 1).cast("int").alias("quantity"),
        _pick(seed, "country", C.COUNTRIES).alias("country"),
        _pick(seed, "device", C.DEVICES).alias("device"),
        _pick(seed, "payment", C.PAYMENT_METHODS).alias("payment_method"),
        F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(step_us)).alias("event_time"),
    )
    return df.withColumn("kafka_topic", topic_for(F.col("event_type")))


def generate_events_like_log(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many synthetic events as the stored log holds, spread over the same time span (load tests)."""
    log = read_table(spark, root, "event_log")
    n = log.count()
    lo, hi = instants(log, F.min("event_time"), F.max("event_time"))
    if lo is None:
        return generate_events(spark, 0, seed)
    span = max((hi - lo).total_seconds(), 1.0)
    return generate_events(spark, n, seed, start=lo, events_per_second=n / span)
