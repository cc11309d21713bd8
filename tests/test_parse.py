"""Validation and parsing of raw messages, on small records built here (all made up for the test)."""

import datetime as dt
import json
from decimal import Decimal

from eventlens import schema as S
from eventlens.operators import parse as P
from tests.helpers import message

T0 = dt.datetime(2026, 12, 1, 12, 0, tzinfo=dt.timezone.utc)
BASE = json.loads(message("tent-order", "purchase", "2026-11-17T21:45:09.5-05:00"))


def records(spark, values, topic="orders"):
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v)
        rows.append((topic, 0, i, T0, None if v is None else bytearray(v.encode("utf-8"))))
    return spark.createDataFrame(rows, S.RECORDS)


def with_(**kw):
    d = dict(BASE)
    for k, v in kw.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return d


def errors_of(spark, values):
    out = P.validate_records(records(spark, values)).orderBy("offset").collect()
    return [r.errors for r in out]


def test_valid_messages_become_whole_typed_rows(spark):
    refund = message("r1", "purchase ", "2026-03-29T00:30:00+01:00", "Électronique", -0.125, 7, "s", "tv", "Peru")
    visit = message("v1", "login", "2026-02-28T23:59:59.999999Z", "Books", 0, 0, "s", "tv", "Peru")
    text = ("event_id", "event_type", "customer_id", "session_id", "product_id", "category", "country", "device", "payment_method", "kafka_topic")
    found = P.parse_records(records(spark, [refund.decode(), visit.decode()], "payments")).orderBy("event_id").collect()
    same = ("CUST-4417", "s", "PROD-308")
    assert [tuple(r[c] for c in text) for r in found] == [
        ("r1", "purchase ", *same, "Électronique", "Peru", "tv", "Google Pay", "payments"),
        ("v1", "login", *same, "Books", "Peru", "tv", "Google Pay", "payments")]
    assert [(r.price, r.quantity, r.revenue, r.event_time) for r in found] == [
        (Decimal("-0.13"), 7, Decimal("-0.91"), dt.datetime(2026, 3, 28, 23, 30)),
        (Decimal("0.00"), 0, Decimal("0.00"), dt.datetime(2026, 2, 28, 23, 59, 59, 999999))]


def test_unreadable_values_have_every_field_missing(spark):
    all_missing = sorted(f"missing:{f}" for f in S.PAYLOAD_FIELDS)
    errs = errors_of(spark, [None, "", "not json", "[1, 2]", '{"event_id": "x"'])
    assert all(e == all_missing for e in errs)


def test_missing_and_unknown_fields(spark):
    errs = errors_of(spark, [with_(price=...), with_(coupon="WINTER99"), with_(timestamp=None)])
    assert errs == [["missing:price"], [], ["missing:timestamp"]]


def test_number_in_string_field_becomes_text(spark):
    r = P.parse_records(records(spark, ['{"event_id": "e2", "event_type": "purchase", "customer_id": 12345, '
                                        '"session_id": "s", "product_id": "p", "category": "Books", '
                                        '"price": 1.5, "quantity": 1, "country": "Spain", "device": "Mobile", '
                                        '"payment_method": "PayPal", "timestamp": 1796091744}'])).collect()
    assert r[0].customer_id == "12345"
    assert r[0].event_time == dt.datetime(2026, 12, 1, 2, 22, 24)


def test_numbers_keep_the_text_they_were_sent_as(spark):
    raw = json.dumps(BASE).replace('"CUST-4417"', "12.50").replace('"PROD-308"', "1e3").replace('"visit-a7"', "100.0")
    r = P.parse_records(records(spark, [raw])).collect()[0]
    assert (r.customer_id, r.product_id, r.session_id) == ("12.50", "1e3", "100.0")


def test_a_time_needs_a_full_date_and_no_zone_name(spark):
    errs = errors_of(spark, [with_(timestamp=t) for t in (
        "10:15:00", "2026", "2026-11-17", "2026-11-17T10:15:00 Europe/Paris", "2026-11-17T10:15", "2026-11-17 10:15:00.25Z")])
    assert errs == [["missing:timestamp"]] * 4 + [[], []]


def test_other_json_types_in_string_fields_are_missing(spark):
    errs = errors_of(spark, [with_(device=True), with_(device={"a": 1}), with_(device=None)])
    assert errs == [["missing:device"]] * 3


def test_price_rules(spark):
    errs = errors_of(spark, [with_(price="9.5"), with_(price="NaN"), '{"price": 1e400}',
                             with_(price=1.0e12), with_(price=-3.5), with_(price=99999999.99),
                             with_(price=99999999.995)])
    assert errs[0] == ["missing:price"]
    assert errs[1] == ["bad_price"]
    assert "bad_price" in errs[2]
    assert errs[3] == ["bad_price"]
    assert errs[4] == [] and errs[5] == []
    assert errs[6] == ["bad_price"]


def test_price_rounds_half_up_from_exact_text(spark):
    raw = json.dumps(with_(price=0)).replace('"price": 0', '"price": 10.005')
    r = P.parse_records(records(spark, [raw])).collect()[0]
    assert r.price == Decimal("10.01")


def test_quantity_must_be_an_integer(spark):
    raw = json.dumps(with_(quantity=0)).replace('"quantity": 0', '"quantity": 2.0')
    errs = errors_of(spark, [with_(quantity=0), raw, with_(quantity="3"), with_(quantity=2 ** 40)])
    assert errs == [[], ["missing:quantity"], ["missing:quantity"], ["missing:quantity"]]


def test_timestamps(spark):
    vals = [with_(timestamp="2026-12-03T20:06:37.049184+01:00"), with_(timestamp="03/12/2026 10:00"),
            with_(timestamp=1796091744.5)]
    out = P.validate_records(records(spark, vals)).orderBy("offset").collect()
    assert out[0].valid and out[0].event_time == dt.datetime(2026, 12, 3, 19, 6, 37, 49184)
    assert out[1].errors == ["missing:timestamp"]
    assert out[2].errors == ["missing:timestamp"]


def test_lengths_and_sorted_errors(spark):
    errs = errors_of(spark, [with_(session_id="x" * 33, category="c" * 65, price=...),
                             with_(session_id="x" * 32, category="c" * 64),
                             with_(event_id="e" * 100)])
    assert errs == [["missing:price", "too_long:category", "too_long:session_id"], [], []]


def test_text_is_kept_as_sent(spark):
    r = P.parse_records(records(spark, [with_(event_type="Purchase ", category="Électronique")])).collect()[0]
    assert r.event_type == "Purchase " and r.category == "Électronique"


def test_copies_collapse_but_retries_stay(spark):
    rows = [("orders", 0, 7, T0, bytearray(json.dumps(BASE).encode()))] * 2
    rows.append(("orders", 0, 8, T0, bytearray(json.dumps(BASE).encode())))
    df = spark.createDataFrame(rows, S.RECORDS)
    assert P.validate_records(df).count() == 2
    assert P.parse_records(df).count() == 2
