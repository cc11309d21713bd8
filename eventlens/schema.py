"""Schemas of the raw records, the event payload and the stored tables.

Declared once and used for reading, streaming and writing, so that no job
infers a schema from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAYLOAD_FIELDS = (
    "event_id", "event_type", "customer_id", "session_id", "product_id", "category",
    "price", "quantity", "country", "device", "payment_method", "timestamp",
)
STRING_FIELDS = tuple(f for f in PAYLOAD_FIELDS if f not in ("price", "quantity", "timestamp"))

PRICE = T.DecimalType(10, 2)
MONEY = T.DecimalType(14, 2)
MONEY_SUM = T.DecimalType(18, 2)
REVENUE = T.DecimalType(20, 2)

# Raw broker records as read from the topics.
RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

EVENT_LOG = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("kafka_topic", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])


def _sales(dim: str) -> T.StructType:
    return T.StructType([
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField(dim, T.StringType()),
        T.StructField("total_revenue", MONEY),
        T.StructField("order_count", T.IntegerType()),
        T.StructField("avg_order_value", MONEY),
        T.StructField("updated_at", T.TimestampType()),
    ])


SALES_BY_CATEGORY = _sales("category")
SALES_BY_COUNTRY = _sales("country")
DEVICE_STATS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("device", T.StringType()),
    T.StructField("event_count", T.IntegerType()),
    T.StructField("unique_sessions", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])
EVENT_TYPE_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_count", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])
METRIC_SAMPLES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("handler", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "event_records": RECORDS,
    "event_rejects": T.StructType([*RECORDS.fields, T.StructField("errors", T.ArrayType(T.StringType()))]),
    "event_log": EVENT_LOG,
    "sales_by_category": SALES_BY_CATEGORY,
    "sales_by_country": SALES_BY_COUNTRY,
    "device_stats": DEVICE_STATS,
    "event_type_counts": EVENT_TYPE_COUNTS,
    "metric_samples": METRIC_SAMPLES,
}

# Key of each stored table, and the column its date partitions derive from.
TABLE_KEYS = {
    "event_log": ("event_id",),
    "sales_by_category": ("window_start", "category"),
    "sales_by_country": ("window_start", "country"),
    "device_stats": ("window_start", "device"),
    "event_type_counts": ("window_start", "event_type"),
}
TABLE_TIME_COLUMN = {
    "event_records": "timestamp",
    "event_rejects": "timestamp",
    "event_log": "event_time",
    "sales_by_category": "window_start",
    "sales_by_country": "window_start",
    "device_stats": "window_start",
    "event_type_counts": "window_start",
}
ROLLUP_TABLES = ("sales_by_category", "sales_by_country", "device_stats", "event_type_counts")
STORED_TABLES = ("event_log",) + ROLLUP_TABLES

# Name of the date partition column our writers add to stored tables.
DATE_PARTITION = "date"
