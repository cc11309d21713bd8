"""Kafka source and sink for the live pipeline.

The connector jar (spark-sql-kafka) must be on the classpath; these functions
only declare the reads and writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import config as C
from eventlens.session import ensure_utc


def read_kafka(spark: SparkSession, servers: str, topics=C.TOPICS, starting_offsets: str = "latest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topics; lost offsets do not fail the query. Returns raw records."""
    ensure_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("topic", "partition", "offset", "timestamp", "value")


def write_kafka(messages: DataFrame, servers: str, retries: int = 5) -> None:
    """Write the (topic, value) messages that have a topic; the others are never sent."""
    (messages.filter(F.col("topic").isNotNull()).select("topic", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("kafka.retries", str(retries))
     .save())
