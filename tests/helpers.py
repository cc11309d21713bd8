"""Small inputs built by the tests (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

from eventlens import schema as S

UTC = dt.timezone.utc


def fresh_dir(prefix: str = "eventlens-") -> str:
    return tempfile.mkdtemp(prefix=prefix)


def message(event_id: str, event_type: str, ts: str, category: str = "Sports", price: float = 3.4,
            quantity: int = 1, session: str = "visit-a7", device: str = "Tablet", country: str = "Tunisia") -> bytes:
    return json.dumps({
        "event_id": event_id, "event_type": event_type, "customer_id": "CUST-4417", "session_id": session,
        "product_id": "PROD-308", "category": category, "price": price, "quantity": quantity,
        "country": country, "device": device, "payment_method": "Google Pay", "timestamp": ts,
    }).encode()


def records_df(spark, messages, topic: str = "orders", start_offset: int = 0):
    arrival = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(topic, 0, start_offset + i, arrival, bytearray(m)) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, S.RECORDS)


def write_batches(spark, folder: str, batches, offset: int = 0) -> None:
    """Write each batch of messages as its own file, in order (file streams read by modification time)."""
    for i, batch in enumerate(batches):
        df = records_df(spark, batch, start_offset=offset)
        offset += len(batch)
        tmp = os.path.join(folder, f"_b{i}")
        df.coalesce(1).write.parquet(tmp)
        for f in sorted(os.listdir(tmp)):
            if f.endswith(".parquet"):
                os.replace(os.path.join(tmp, f), os.path.join(folder, f"batch-{i:03d}.parquet"))
        time.sleep(1.1)
