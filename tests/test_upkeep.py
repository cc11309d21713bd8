"""Compaction, erasure and recovery on small tables; all messages are made up for the tests."""

import json

from pyspark.sql import functions as F

from eventlens.operators import parse as P
from eventlens.plans import upkeep
from eventlens.sources import tables as TB
from tests.helpers import fresh_dir, message, records_df

AT = "2026-05-04T10:00:00Z"


def _changed(event_id, **fields) -> bytes:
    return json.dumps(json.loads(message(event_id, "purchase", AT)) | fields).encode()


def _store(spark, messages, logged=()) -> str:
    """Folder with the messages as the raw feed, their rejects, and the log of the `logged` ones."""
    root, records = fresh_dir(), records_df(spark, messages)
    TB.write_table(records, root, "event_records")
    TB.write_table(P.rejected_records(records), root, "event_rejects")
    log = P.parse_records(records_df(spark, logged or [message("old", "login", AT)]))
    TB.write_table(log.withColumn("ingested_at", F.current_timestamp()), root, "event_log")
    return root


def test_compaction_merges_files_and_keeps_rows(spark, sf0001):
    root, log = fresh_dir(), TB.read_table(spark, sf0001, "event_log")
    for part in log.randomSplit([1.0] * 3, 5):
        TB.write_table(part, root, "event_log", mode="append")
    found = upkeep.compact_event_log(spark, root)
    assert found.agg(F.sum("row_count"), F.max("files")).first()[:] == (log.count(), 1)
    after = TB.stored_columns(TB.read_table(spark, root, "event_log"), "event_log")
    assert after.exceptAll(log).isEmpty() and log.exceptAll(after).isEmpty()
    files = set(TB.read_table(spark, root, "event_log").inputFiles())
    upkeep.compact_event_log(spark, root)
    assert files == set(TB.read_table(spark, root, "event_log").inputFiles())


def test_erasure_takes_one_id_as_plain_text(spark):
    root = _store(spark, [], logged=[_changed("a", customer_id="CUST-1000"), _changed("b", customer_id="C")])
    assert upkeep.erase_customer_data(spark, root, "CUST-1000").first()[:] == ("event_log", 1, 1)


def test_erasure_finds_ids_in_unreadable_messages_too(spark):
    mine, other = {"customer_id": "CUST-1000"}, {"customer_id": "CUST-10001"}
    cut_off = _changed("c", **mine)[:60]
    root = _store(spark, [_changed("a", **mine), _changed("b", **other), cut_off, b'["CUST-1000"]', b'["CUST-10001"]',
                          _changed("d", **mine, price="x"), _changed("e", note="CUST-1000")],
                  logged=[_changed("a", **mine), _changed("b", **other)])
    hits = 3 + (b"CUST-1000" in cut_off)
    assert [tuple(r) for r in upkeep.erase_customer_data(spark, root).collect()] == [
        ("event_log", 1, 1), ("event_records", hits, 7 - hits)]
    assert TB.read_table(spark, root, "event_rejects").count() == 1 + (b"CUST-1000" not in cut_off)
    assert [r.deleted_rows for r in upkeep.erase_customer_data(spark, root).collect()] == [0, 0]


def test_erasure_parses_only_messages_that_may_name_a_customer(spark):
    escaped = _changed("a", customer_id="CUST-1000").replace(b"CUST-", b"CUST\\u002d")
    sent = records_df(spark, [escaped, _changed("b", customer_id="CUST-1000"), _changed("c", customer_id=1000)])
    text = F.col("value").cast("string")
    assert [sent.filter(upkeep._may_name(text, ids)).count() for ids in (["CUST-1000"], ["1000"], [])] == [2, 3, 1]
    root = _store(spark, [bytes(r.value) for r in sent.collect()])
    assert upkeep.erase_customer_data(spark, root).collect()[1][:] == ("event_records", 2, 1)
    assert upkeep.erase_customer_data(spark, root, "1000").collect()[1][:] == ("event_records", 1, 0)


def test_recovery_takes_numbers_written_otherwise(spark):
    good = [_changed("a", price="12.50"), _changed("b", quantity=2.0), _changed("c", quantity="3", price="-1")]
    bad = [_changed("d", price="NaN"), _changed("e", quantity=2.5), _changed("f", price="1e3"), _changed("g", quantity="3\n")]
    held = [_changed("old", price="1"), message("h", "login", AT), _changed("h", price="1")]
    root = _store(spark, good + bad + held + [_changed("a", price="99")])
    new = {r.event_id: (float(r.price), r.quantity) for r in upkeep.recover_rejected_records(spark, root).collect()}
    assert new == {"a": (12.5, 1), "b": (3.4, 2), "c": (-1.0, 3)}
    assert TB.read_table(spark, root, "event_log").count() == 4
    left = TB.read_table(spark, root, "event_rejects")
    assert left.count() == 4 and left.filter("size(errors) = 0").isEmpty()
    assert upkeep.recover_rejected_records(spark, root).isEmpty()
