"""Named batch jobs, for running them by name (see ``python -m eventlens``)."""

from __future__ import annotations

from eventlens.plans import backfill, catch_up, checks, customers, feed, forecast, log_reports, monitoring, publish, rebuild, reports, retention, session_counts, sessions, upkeep
from eventlens.sources import generate

_MODULES = (rebuild, reports, log_reports, feed, checks, monitoring, retention, publish, sessions, session_counts, customers, forecast, catch_up, upkeep)
_EXCLUDED = {"cutoff_of", "valid_messages", "counter_samples", "encode_events", "send_events", "start_sending"}


def batch_jobs() -> dict:
    """Every public job function of the plan modules that takes (spark, root, **params)."""
    out = {}
    for mod in _MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if (callable(fn) and not name.startswith("_") and name not in _EXCLUDED
                    and getattr(fn, "__module__", "") == mod.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "root")):
                out[name] = fn
    out["backfill_sales_by_category"] = backfill.backfill_sales_by_category
    out["generate_events_like_log"] = generate.generate_events_like_log
    return dict(sorted(out.items()))
