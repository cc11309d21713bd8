"""Validate and parse raw topic records into typed shop events.

Each message value is UTF-8 JSON. It is parsed once into a VARIANT, and every
payload field is read by its JSON token type, so the rules below are exact
and run inside the JVM:

* a null, empty, malformed or non-object value has every field absent;
* string fields take JSON strings, and a JSON number becomes its text as sent;
* price must be a JSON number (the string "NaN" reads as NaN);
* quantity must be a JSON integer that fits in an int;
* timestamp is ISO-8601 text with a date and a time (offsets converted to UTC) or integer epoch seconds.

``errors`` lists, ascending, ``missing:<field>`` for absent or unreadable
fields, ``too_long:<field>`` for strings over the stored bounds and
``bad_price`` for NaN, infinite or out-of-range prices. A record is valid when
it has no errors. Text is kept as sent: no trimming, case folding or
normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens import config as C
from eventlens import schema as S
from eventlens.functions.money import revenue, round_cents

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_KINDS = ("DOUBLE", "FLOAT")
# Epoch seconds beyond year 9999 cannot be a timestamp.
_MAX_EPOCH_SECONDS = 253402300799
# A cast alone would also take times without a date (as today's), lone years and zone names.
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$"


def _path(field: str) -> str:
    return f"$.{field}"


def _kind(v: Column, field: str) -> Column:
    """JSON token type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(F.variant_get(v, _path(field), "variant"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | kind.startswith("DECIMAL")


def _number_text(v: Column, field: str) -> Column:
    """A number field as it was written, found by its name and checked against its value."""
    said = F.regexp_extract(F.col("value").cast("string"), rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    value = F.try_variant_get(v, _path(field), "double")
    return F.when(said.try_cast("double") == value, said).otherwise(F.try_variant_get(v, _path(field), "string"))


def _read_fields(records: DataFrame, relaxed: bool = False) -> DataFrame:
    """Add typed payload columns (null when absent) and helper flags to records.

    Three steps: parse the JSON once into a VARIANT, take the JSON type of
    each field once, then build the typed fields in a generator. A filter on
    anything derived from the typed fields (such as validity) cannot be pushed
    below the generator, so the JSON is never parsed again per expression.
    """
    keep = list(records.columns)
    v = F.col("_v")
    kinds = records.withColumn("_v", F.try_parse_json(F.col("value").cast("string"))).select(
        *keep, "_v", *[_kind(v, f).alias(f"_k_{f}") for f in S.PAYLOAD_FIELDS])

    def kind(f: str) -> Column:
        return F.col(f"_k_{f}")

    cols = []
    for f in S.STRING_FIELDS:
        k = kind(f)
        # A variant keeps a number's value, not its text (12.50, 1e3), so the text is read again where one occurs.
        cols.append(F.when(k == "STRING", F.try_variant_get(v, _path(f), "string"))
                    .when(_is_number(k), _number_text(v, f)).alias(f))

    pk = kind("price")
    p_number = _is_number(pk)
    if relaxed:
        p_number = p_number | ((pk == "STRING") & F.try_variant_get(v, "$.price", "string").rlike(r"^-?[0-9]+(\.[0-9]+)?\z"))
    p_nan_text = (pk == "STRING") & (F.try_variant_get(v, "$.price", "string") == "NaN")
    p_double = F.when(p_number, F.try_variant_get(v, "$.price", "double"))
    p_exact = F.when(p_number, F.try_variant_get(v, "$.price", "decimal(38,18)"))
    cols += [
        F.coalesce(p_number | p_nan_text, F.lit(False)).alias("_price_present"),
        F.coalesce(p_nan_text | F.isnan(p_double) | (F.abs(p_double) == float("inf"))
                   | (p_number & p_exact.isNull())
                   | (F.abs(round_cents(p_exact)) >= F.lit(C.PRICE_LIMIT)), F.lit(False)).alias("_price_bad"),
        p_exact.alias("_price_exact"),
    ]

    qk = kind("quantity")
    quantity = F.when(qk.isin(*_INTEGER_KINDS), F.try_variant_get(v, "$.quantity", "int"))
    if relaxed:
        exact = F.try_variant_get(v, "$.quantity", "decimal(38,18)")
        digits = (qk == "STRING") & F.try_variant_get(v, "$.quantity", "string").rlike(r"^[0-9]+\z")
        quantity = F.when((_is_number(qk) | digits) & (exact == F.floor(exact)), exact.try_cast("int"))
    cols.append(quantity.alias("quantity"))

    tk = kind("timestamp")
    secs = F.try_variant_get(v, "$.timestamp", "bigint")
    text = F.try_variant_get(v, "$.timestamp", "string")
    from_text = F.when(text.rlike(_ISO_TIME), F.upper(F.translate(text, ",", ".")).try_cast("timestamp"))
    from_secs = F.when(F.abs(secs) <= F.lit(_MAX_EPOCH_SECONDS), F.timestamp_seconds(secs))
    cols.append(F.when(tk == "STRING", from_text)
                .when(tk.isin(*_INTEGER_KINDS), from_secs).alias("event_time"))
    return kinds.select(*keep, F.inline(F.array(F.struct(*cols))))


def _errors(df: DataFrame) -> Column:
    checks = []
    for f in S.PAYLOAD_FIELDS:
        if f == "price":
            absent = ~F.col("_price_present")
        elif f == "timestamp":
            absent = F.col("event_time").isNull()
        else:
            absent = F.col(f).isNull()
        checks.append(F.when(absent, F.lit(f"missing:{f}")))
    for f in C.MAX_LEN_32:
        checks.append(F.when(F.length(f) > 32, F.lit(f"too_long:{f}")))
    for f in C.MAX_LEN_64:
        checks.append(F.when(F.length(f) > 64, F.lit(f"too_long:{f}")))
    checks.append(F.when(F.col("_price_present") & F.col("_price_bad"), F.lit("bad_price")))
    return F.array_sort(F.array_compact(F.array(*checks)))


def distinct_messages(records: DataFrame) -> DataFrame:
    """One row per message (topic, partition, offset).

    Copies of a message (the same topic, partition and offset read twice) are
    identical rows, so a hash-based distinct over the record columns removes
    them with a map-side partial step.
    """
    return records.select("topic", "partition", "offset", "timestamp", "value").distinct()


def check_records(records: DataFrame, relaxed: bool = False) -> DataFrame:
    """Every message with its typed fields, ``errors`` and ``valid``; copies not removed.

    relaxed also takes a price written as text (a plain decimal number) and a quantity written as
    text (digits) or as a number of whole value (2.0).
    """
    df = _read_fields(records, relaxed)
    df = df.withColumn("errors", _errors(df))
    df = df.withColumn("valid", F.size("errors") == 0)
    price = F.when(F.col("valid"), round_cents(F.col("_price_exact")).cast(S.PRICE))
    return df.withColumn("price", price)


def validate_records(records: DataFrame) -> DataFrame:
    """One row per distinct message: identity, event_id, event_time, errors, valid."""
    checked = check_records(distinct_messages(records))
    return checked.select("topic", "partition", "offset", "event_id", "event_time", "errors", "valid")


PARSED_COLUMNS = (
    "kafka_topic", "partition", "offset", "event_id", "event_type", "customer_id", "session_id",
    "product_id", "category", "price", "quantity", "country", "device", "payment_method",
    "event_time", "revenue",
)


def parsed_events(checked: DataFrame) -> DataFrame:
    """Valid checked records as typed events with revenue = price x quantity."""
    return (checked.filter(F.col("valid"))
            .withColumnRenamed("topic", "kafka_topic")
            .withColumn("revenue", revenue(F.col("price"), F.col("quantity")))
            .select(*PARSED_COLUMNS))


def parse_records(records: DataFrame) -> DataFrame:
    """Typed events from raw records: one row per distinct valid message."""
    return parsed_events(check_records(distinct_messages(records)))


def rejected_records(records: DataFrame) -> DataFrame:
    """Invalid distinct messages with their errors, for the quarantine table."""
    checked = check_records(distinct_messages(records))
    return (checked.filter(~F.col("valid"))
            .select("topic", "partition", "offset", "timestamp", "value", "errors"))
