"""Fixed domains and default parameters of the shop event pipeline."""

from __future__ import annotations

import datetime as _dt

# Domains the producer draws from. Stored text may hold other spellings; jobs
# compare text exactly and never fold case or trim.
EVENT_TYPES = (
    "login", "logout", "search", "product_view", "add_to_cart",
    "remove_from_cart", "checkout", "payment", "purchase", "review",
)
CATEGORIES = ("Electronics", "Books", "Fashion", "Gaming", "Sports", "Furniture", "Health", "Beauty")
COUNTRIES = ("France", "Germany", "USA", "Canada", "Italy", "Spain", "Tunisia")
DEVICES = ("Desktop", "Mobile", "Tablet")
PAYMENT_METHODS = ("Credit Card", "PayPal", "Apple Pay", "Google Pay")

# Topic each event type is published to. Types not listed have no topic.
TOPIC_BY_EVENT_TYPE = {
    "login": "user-events",
    "logout": "user-events",
    "search": "user-events",
    "product_view": "user-events",
    "add_to_cart": "orders",
    "remove_from_cart": "orders",
    "checkout": "orders",
    "purchase": "orders",
    "payment": "payments",
    "review": "notifications",
}
# Topics the ingest subscribes to (inventory is subscribed but never routed to).
TOPICS = ("user-events", "orders", "payments", "inventory", "notifications")

# Only these event types are sales.
PURCHASE_TYPES = ("purchase",)

# Streaming defaults.
WINDOW = "1 minute"
WATERMARK_DELAY = "2 minutes"
TRIGGER_INTERVAL = "10 seconds"

# Report defaults: trailing period in minutes and its allowed range.
DEFAULT_MINUTES = 60
MIN_MINUTES, MAX_MINUTES = 1, 1440
DEFAULT_RECENT_LIMIT = 50
MIN_RECENT_LIMIT, MAX_RECENT_LIMIT = 1, 500

RETENTION_DAYS = 30
FRESHNESS_MAX_AGE_SECONDS = 120

UTC = _dt.timezone.utc
# Reports over stored data need a fixed instant to be reproducible. The rollup
# tables end at REPORT_AS_OF and the stored event log at LOG_AS_OF; both are
# parameters of every job that uses them.
REPORT_AS_OF = _dt.datetime(2026, 12, 6, tzinfo=UTC)
LOG_AS_OF = _dt.datetime(2026, 12, 1, tzinfo=UTC)
LOG_FROM = _dt.datetime(2026, 11, 1, tzinfo=UTC)

# String length limits of the stored columns.
MAX_LEN_32 = ("event_type", "customer_id", "session_id", "product_id", "device", "payment_method")
MAX_LEN_64 = ("category", "country")

# Prices must stay below this magnitude once rounded to cents (NUMERIC(10,2)).
PRICE_LIMIT = 10 ** 8
