"""sessionweave: incremental sessionization of device event logs on Spark.

The main entry points:

* :func:`enrich_sessions` labels new events against stored sessions;
* :func:`sessionize` labels events from scratch;
* :func:`daily_incremental_run` processes one arrival date's delivery files
  end to end (ledger, CSV, history lookback, labelling, partitioned append);
* :mod:`sessionweave.plans.reports` holds one job per report over the tables.
"""

from sessionweave.operators.sessionize import enrich_sessions, label_sessions, label_sessions_by_gap, sessionize
from sessionweave.plans.daily import backfill_arrival_range, daily_incremental_run, enrich_files

__all__ = [
    "backfill_arrival_range",
    "daily_incremental_run",
    "enrich_files",
    "enrich_sessions",
    "label_sessions",
    "label_sessions_by_gap",
    "sessionize",
]
