"""Jobs that rewrite stored events: compaction, erasure of customers, and recovery of rejected messages.

Tables must be partitioned by date, as eventlens writes them. Each job takes the table's lock.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import parse as P
from eventlens.sources import tables as TB


def compact_event_log(spark: SparkSession, root: str, target_size: int = 128 << 20) -> DataFrame:
    """Merge the small files of the event log; returns rows and files per date.

    Only dates with more files than one plus one per full target_size bytes are rewritten.
    """
    with TB.only_writer(spark, root, "event_log"):
        crowded = TB.date_files(TB.read_table(spark, root, "event_log")).filter(
            F.col("files") > 1 + F.floor(F.col("bytes") / target_size))
        TB.compact(spark, root, "event_log", [r.date for r in crowded.select("date").collect()], target_size)
    return TB.date_files(TB.read_table(spark, root, "event_log")).select(
        F.col("date").alias("event_date"), F.col("rows").alias("row_count"), "files")


def _checked(stored: DataFrame, relaxed: bool = False) -> DataFrame:
    """Stored messages as the column row, beside their parsed fields."""
    return P.check_records(stored.select(F.struct("*").alias("row"), "value"), relaxed)


def _may_name(text: Column, ids: Sequence[str]) -> Column:
    """False for messages that can't name any of the customers, so that only the others need parsing.

    JSON holds an id as it is or with escapes. A number may be written in several ways, and text that
    isn't ASCII may stand for unreadable bytes, so with such ids every message may.
    """
    if all(i.isascii() and re.search(r"[^0-9.eE+-]", i) for i in ids):
        return reduce(or_, (text.contains(i) for i in ids), text.contains("\\"))
    return F.lit(True)


def erase_customer_data(spark: SparkSession, root: str, customer_ids: Sequence[str] | str = ("CUST-1000",)) -> DataFrame:
    """Delete the given customers' rows from the log, the raw feed and the rejects; returns counts per table.

    One id may be given as plain text. A raw message is theirs if it is a JSON object with such a customer_id, or if it is unreadable
    and its text holds such an id as a whole word. The rollups name no customers.
    """
    ids = [customer_ids] if isinstance(customer_ids, str) else list(customer_ids)
    text = F.col("value").cast("string")
    word = f"(?<![A-Za-z0-9])(?:{'|'.join(map(re.escape, ids))})(?![A-Za-z0-9])"
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False))
    theirs = F.when(is_object, F.col("customer_id").isin(ids)).otherwise(text.rlike(word) if ids else F.lit(False))
    named = F.coalesce(_may_name(text, ids), F.lit(False))
    counts = []
    for name in ("event_log", "event_records", "event_rejects"):
        if name == "event_rejects" and not TB.table_exists(spark, TB.table_path(root, name)):
            continue
        with TB.only_writer(spark, root, name):
            table = TB.read_table(spark, root, name)
            if name == "event_log":
                marked = table.withColumn("gone", F.col("customer_id").isin(ids))
            else:
                marked = _checked(table.filter(named)).select("row.*", theirs.alias("gone")).union(
                    table.filter(~named).withColumn("gone", F.lit(False)))
            counts.append((name, *TB.delete_rows(marked, root, name)))
    return spark.createDataFrame(counts[:2], "table_name string, deleted_rows bigint, kept_rows bigint")


def recover_rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """Append rejected messages whose only fault is how a number is written to the log; returns the new rows.

    Ids that the log or a valid message holds are skipped, and the first copy of an id wins.
    Recovered messages leave the rejects table; the others stay there with their errors.
    """
    messages = P.distinct_messages(TB.read_table(spark, root, "event_records"))
    known = P.parse_records(TB.read_table(spark, root, "event_records")).select("event_id")
    with TB.only_writer(spark, root, "event_log"):
        known = known.union(TB.read_table(spark, root, "event_log").select("event_id"))
        order = ["event_time", "partition", "offset", "kafka_topic"]
        rest = [c for c in P.PARSED_COLUMNS if c not in (*order, "event_id")]
        # Valid messages pass the relaxed rules too; their own ids are among the known ones.
        found = (P.parsed_events(P.check_records(messages, relaxed=True)).join(known, "event_id", "left_anti")
                 .groupBy("event_id").agg(F.min(F.struct(*order, *rest)).alias("first")).select("event_id", "first.*"))
        new = TB.conform(found.withColumn("ingested_at", F.current_timestamp()), "event_log").checkpoint()
        TB.write_table(new, root, "event_log", mode="append")
    if TB.table_exists(spark, TB.table_path(root, "event_rejects")):
        with TB.only_writer(spark, root, "event_rejects"):
            rejects = TB.read_table(spark, root, "event_rejects")
            TB.delete_rows(_checked(rejects, relaxed=True).select("row.*", F.col("valid").alias("gone")), root, "event_rejects")
    return new
