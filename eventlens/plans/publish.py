"""Publishing stored events as producer messages (replay to the topics).

Each event is routed to its topic by exact event type and serialised as the
JSON object the producer sends: the twelve payload fields, price as a number
with two decimals, quantity an integer and timestamp ISO-8601 UTC with
microseconds. Types without a topic get a null topic and are never sent.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.config import TRIGGER_INTERVAL
from eventlens.functions.routing import topic_for
from eventlens.sources.tables import read_table, stream_table, table_exists, table_path

#: Further attempts after a delivery that failed.
RETRIES = 5
#: Folders with one report, and one table of refused events, per batch sent.
SENT, REFUSED = "sent_events", "refused_events"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_events(events: DataFrame) -> DataFrame:
    """(event_id, topic, value): routed topic and UTF-8 JSON bytes of the payload."""
    payload = F.struct(
        "event_id", "event_type", "customer_id", "session_id", "product_id", "category", "price",
        "quantity", "country", "device", "payment_method", F.col("event_time").alias("timestamp"))
    value = F.to_json(payload, {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "false"})
    return events.select("event_id", topic_for(F.col("event_type")).alias("topic"),
                         F.encode(value, "UTF-8").alias("value"))


def publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Every stored event as the message the producer would send; write with sources.kafka.write_kafka."""
    return encode_events(read_table(spark, root, "event_log"))


def send_events(spark: SparkSession, root: str, deliver: Callable[[DataFrame], None], checkpoint_root: str | None = None,
                retries: int = RETRIES) -> DataFrame:
    """Send every stored event that has a topic, and report per event type what was sent and refused.

    ``deliver`` gets the (event_id, topic, value) messages, such as
    ``lambda m: write_kafka(m, servers)`` or a Parquet writer. If it fails it is called again with the
    same messages, up to ``retries`` times, so it should write all or nothing or skip known ids. Events
    without a topic are refused, kept with the reason in the table refused_events, and never stop the
    others. With checkpoint_root, the log is read as a stream and only events stored since the
    last call are sent. Returns event_type, topic, sent, refused of this call.
    """
    if checkpoint_root is None:
        batch = uuid.uuid4().hex
        _send(read_table(spark, root, "event_log"), root, batch, deliver, retries)
        return _report(spark, [f"{table_path(root, SENT)}/{batch}"])
    done = []
    start_sending(spark, stream_table(spark, root, "event_log"), root, deliver, checkpoint_root, "availableNow", retries, done).awaitTermination()
    return _report(spark, done)


def start_sending(spark: SparkSession, events: DataFrame, root: str, deliver: Callable[[DataFrame], None], checkpoint_root: str,
                  trigger: str | None = None, retries: int = RETRIES, done: list[str] | None = None) -> StreamingQuery:
    """Send a stream of events as they are stored; see send_events.

    A restart with the same checkpoint_root sends no finished batch again, nor one that was delivered
    when the job died before its batch ended. The report of each batch is added to ``done`` as a path.
    """
    folder = f"{checkpoint_root.rstrip('/')}/send_events"
    tag = hashlib.sha256(folder.encode()).hexdigest()[:12]

    def send(batch: DataFrame, batch_id: int) -> None:
        _send(batch, root, f"{tag}-{batch_id}", deliver, retries)
        if done is not None:
            done.append(f"{table_path(root, SENT)}/{tag}-{batch_id}")

    writer = events.writeStream.queryName("send_events").option("checkpointLocation", folder).foreachBatch(send)
    if trigger == "availableNow":
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger or TRIGGER_INTERVAL).start()


def _send(events: DataFrame, root: str, batch: str, deliver: Callable[[DataFrame], None], retries: int) -> None:
    """One batch: refusals first, then the messages, then the report, which marks the batch as delivered."""
    spark, topic = events.sparkSession, topic_for(F.col("event_type"))
    refused = events.filter(topic.isNull()).select(
        "event_id", "event_type", F.concat(F.lit("no topic for event type "), "event_type").alias("reason"),
        F.current_timestamp().alias("refused_at"))
    _write_once(spark, refused, f"{table_path(root, REFUSED)}/{batch}")
    report = f"{table_path(root, SENT)}/{batch}"
    if table_exists(spark, f"{report}/_SUCCESS"):
        return
    messages = encode_events(events).filter(F.col("topic").isNotNull())
    for attempt in range(retries + 1):
        try:
            deliver(messages)
            break
        except Exception:
            if attempt == retries:
                raise
            time.sleep(min(2**attempt, 30) / 10)
    n = F.count(F.lit(1))
    _write_once(spark, events.groupBy("event_type").agg(n.alias("n")).select(
        "event_type", topic.alias("topic"), F.when(topic.isNotNull(), F.col("n")).otherwise(0).alias("sent"),
        F.when(topic.isNull(), F.col("n")).otherwise(0).alias("refused")), report)


def _write_once(spark: SparkSession, rows: DataFrame, path: str) -> None:
    if not table_exists(spark, f"{path}/_SUCCESS"):
        rows.write.mode("append").parquet(path)


def _report(spark: SparkSession, batches: list[str]) -> DataFrame:
    schema = "event_type string, topic string, sent bigint, refused bigint"
    rows = spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)
    return rows.groupBy("event_type", "topic").agg(F.sum("sent").alias("sent"), F.sum("refused").alias("refused"))


def refused_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event that was refused so far, with the reason."""
    return spark.read.parquet(f"{table_path(root, REFUSED)}/*")
