"""Topic routing of event types."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.config import TOPIC_BY_EVENT_TYPE


def topic_for(event_type: Column, mapping: dict | None = None) -> Column:
    """The topic an event type routes to, exact and case-sensitive; null when unmapped."""
    mapping = TOPIC_BY_EVENT_TYPE if mapping is None else mapping
    pairs = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(pairs, event_type)
