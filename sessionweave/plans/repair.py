"""Repair of the stored sessions table: rows without a label, and rows in the wrong day folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sessionweave.functions.columns import event_date, folder_date
from sessionweave.operators.sessionize import enrich_sessions
from sessionweave.schema import DEFAULT_GAP_MINUTES, USER_EVENTS
from sessionweave.sources.sessions_table import (
    SESSION_FIELDS,
    data_files,
    read_session_history,
    replace_files,
    with_partition_folders,
)


def repair_session_history(
    spark: SparkSession,
    root: str,
    *,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    user_events: Iterable[str] = USER_EVENTS,
    before_switch: Callable[[], None] | None = None,
) -> list[dt.date]:
    """Label stored rows whose id is null and file every row under its UTC event date.

    The labels are those that the next daily run would give these rows; without a repair
    it appends them a second time. Only folders with such rows are rewritten, all in one
    step for readers; a stop before it changes nothing, and rows appended meanwhile stay.
    Returns the dates of the folders rewritten; a second repair returns none.
    """
    table = read_session_history(spark, root)
    seen = {path.rsplit("/", 1)[-1] for path in table.inputFiles()}
    filed = folder_date()
    wrong = F.col("session_id").isNull() | F.coalesce(event_date() != filed, F.lit(False))
    days = [r["filed"] for r in table.where(wrong).select(filed.alias("filed")).distinct().collect()]
    if not days:
        return []
    labelled = enrich_sessions(table.select(*SESSION_FIELDS[:4]).limit(0), table, gap_minutes=gap_minutes, user_events=user_events)
    kept = table.where(filed.isin(days) & F.col("session_id").isNotNull())
    rows = with_partition_folders(kept.select(*SESSION_FIELDS).unionByName(labelled.select(*SESSION_FIELDS)))
    # Only files that the rows above were read from; newer ones stay.
    replaced = {
        folder: [path for path in paths if path.rsplit("/", 1)[-1] in seen]
        for folder, paths in data_files(spark, root, days).items()
    }
    replace_files(spark, root, rows, replaced, before_switch)
    return sorted(days)
