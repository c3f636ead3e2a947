"""Jobs over the tables folder: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``raw_events``, ``landed_files``, ``ingest_ledger`` and
``session_history`` as Parquet. The jobs only compose loaders from
:mod:`sessionweave.sources.tables` with operators; the work is in the operators.
Keyword parameters carry each report's defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.functions.columns import is_direct_csv
from sessionweave.operators import delivered, ingest, quality, stored
from sessionweave.operators.learned_gap import learned_inactivity_gap
from sessionweave.operators.sessionize import (
    EVENT_COLUMNS,
    enrich_sessions,
    label_sessions,
    sessionize,
    sessions_by_gap,
)
from sessionweave.operators.skew import hot_group_slices
from sessionweave.schema import DEFAULT_GAP_MINUTES, DEFAULT_LOOKBACK_DAYS, MS_PER_MINUTE, NA
from sessionweave.sources.tables import (
    INGEST_LEDGER,
    LANDED_FILES,
    RAW_EVENTS,
    SESSION_HISTORY,
    invalid_rows,
    read_table,
    valid_events,
)

# The run date a report assumes when none is given.
DEFAULT_RUN_DATE = dt.date(2026, 3, 4)
DEFAULT_AS_OF = dt.date(2026, 4, 10)
DEFAULT_STALE_DAYS = 2
DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_SAMPLE_SEED = 20260304
# Inactivity gaps compared by the sweep, in minutes.
SWEEP_GAPS = (1, 2, 5, 10, 30, 60, 720)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_EVENTS)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_events(_raw(spark, tables_dir))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SESSION_HISTORY)


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_FILES)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INGEST_LEDGER)


# --- sessionization -------------------------------------------------------------------


def enrich_sessions_job(spark: SparkSession, tables_dir: str, *, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Label every valid delivered event (and never-labelled stored row) against stored sessions."""
    return enrich_sessions(_events(spark, tables_dir), _history(spark, tables_dir), gap_minutes=gap_minutes)


def sessionize_cold_job(spark: SparkSession, tables_dir: str, *, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Label every valid delivered event from scratch, ignoring stored sessions."""
    events = _events(spark, tables_dir).select(*EVENT_COLUMNS)
    return sessionize(events, gap_minutes=gap_minutes)


def full_resessionize_job(spark: SparkSession, tables_dir: str, *, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Recompute sessions over delivered and stored events together, ignoring stored ids."""
    raw = _events(spark, tables_dir).select(*EVENT_COLUMNS, F.lit("raw").alias("source"))
    kept = _history(spark, tables_dir).select(*EVENT_COLUMNS, F.lit("stored").alias("source"))
    return sessionize(raw.unionByName(kept), gap_minutes=gap_minutes)


def gap_sensitivity_sweep_job(spark: SparkSession, tables_dir: str, *, gaps=SWEEP_GAPS) -> DataFrame:
    """Sessions, ``n/a`` rows and rows for several gaps, from one pass over the events."""
    return sessions_by_gap(_events(spark, tables_dir).select(*EVENT_COLUMNS), gaps)


def learned_inactivity_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the pauses between user events as a mixture of two kinds, and the gap that parts them."""
    return learned_inactivity_gap(_events(spark, tables_dir))


def incremental_vs_full_diff_job(spark: SparkSession, tables_dir: str, *, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Delivered events whose incremental label differs from a full recompute.

    Every row is first labelled as if nothing was stored, then the delivered ones
    against the stored ids, so both labels stand side by side.
    """
    unlabelled = F.lit(None).cast("string")
    events = _events(spark, tables_dir).select(*EVENT_COLUMNS, unlabelled.alias("_stored_id"), F.lit(True).alias("_raw"))
    history = _history(spark, tables_dir).select(
        *EVENT_COLUMNS, F.col("session_id").alias("_stored_id"), F.lit(False).alias("_raw")
    )
    full = sessionize(events.unionByName(history), gap_minutes=gap_minutes)
    rows = full.withColumnRenamed("session_id", "full_id").withColumnRenamed("_stored_id", "session_id")
    labelled = label_sessions(rows, gap_minutes * MS_PER_MINUTE)
    return labelled.where(F.col("_raw") & (F.col("session_id") != F.col("full_id"))).select(
        *EVENT_COLUMNS, F.col("session_id").alias("incremental_id"), "full_id"
    )


def hot_key_slices_job(spark: SparkSession, tables_dir: str, *, share: float = 0.01) -> DataFrame:
    """Slices into which session labelling cuts each key with over ``share`` of all rows, to tune that share."""
    key = ("device_id", "product", "timestamp")
    rows = _events(spark, tables_dir).select(*key).unionByName(_history(spark, tables_dir).select(*key))
    return hot_group_slices(rows, key[:2], share=share)


def sessions_continued_from_history_job(spark: SparkSession, tables_dir: str, *, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Stored sessions that new events continue, with new and stored row counts."""
    history = _history(spark, tables_dir)
    labelled = enrich_sessions(_events(spark, tables_dir), history, gap_minutes=gap_minutes)
    new_rows = labelled.groupBy("session_id").agg(F.count(F.lit(1)).alias("new_rows"))
    sid = F.col("session_id")
    stored_rows = (
        history.where(sid.isNotNull() & (sid != F.lit(NA)))
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("stored_rows"))
    )
    return new_rows.join(stored_rows, "session_id")


# --- delivered events -----------------------------------------------------------------


def daily_activity_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event date: rows, distinct devices, distinct device-product keys, user events."""
    return delivered.daily_activity_counts(_events(spark, tables_dir))


def top_keys_by_events_job(spark: SparkSession, tables_dir: str, *, k: int = 20) -> DataFrame:
    """The ``k`` device-product keys with the most rows, with their share of all rows."""
    return delivered.top_keys_by_events(_events(spark, tables_dir), k)


def inter_event_gap_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of minutes between consecutive user events of a key, capped at ``cap_minutes``."""
    return delivered.inter_event_gap_histogram(_events(spark, tables_dir))


def key_first_last_event_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device-product key: first and last timestamp, row count, and the first event code."""
    return delivered.key_first_last_event(_events(spark, tables_dir))


def hourly_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per tumbling UTC hour and exact event code."""
    return delivered.hourly_event_counts(_events(spark, tables_dir))


def sliding_active_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices and rows per sliding window (aligned to the epoch, so to UTC)."""
    return delivered.sliding_active_devices(_events(spark, tables_dir))


def next_day_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC date: active devices, and how many of them are active the next day."""
    return delivered.next_day_return(_events(spark, tables_dir))


def product_switches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, consecutive rows (by time, product, event) whose products differ."""
    return delivered.product_switches(_events(spark, tables_dir))


def late_arrival_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per arrival date and lateness in days (arrival date minus UTC event date)."""
    return delivered.late_arrival_profile(_events(spark, tables_dir))


def events_beyond_lookback_job(spark: SparkSession, tables_dir: str, *, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Rows of daily-run files whose event date is older than the history lookback."""
    return delivered.events_beyond_lookback(_events(spark, tables_dir), lookback_days)


def devices_without_user_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose delivered rows hold no user event, so they never open a session."""
    return delivered.devices_without_user_events(_events(spark, tables_dir))


def approx_distinct_devices_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per UTC date (relative standard error ``rsd``)."""
    return delivered.approx_distinct_devices_by_day(_events(spark, tables_dir))


def approx_heavy_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least ``support`` of all rows, with their row counts."""
    return delivered.approx_heavy_keys(_events(spark, tables_dir))


# --- quality --------------------------------------------------------------------------


def validate_raw_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, valid rows and the rows failing each check."""
    return quality.validate_raw_rows(_raw(spark, tables_dir))


def quarantine_invalid_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid delivered rows, as stored, with the first failing check."""
    return invalid_rows(_raw(spark, tables_dir)).select(
        "file_path", "arrival_date", "device_id", "timestamp", "event", "product", "reason"
    )


def exact_duplicate_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once (same device, timestamp value, code and product)."""
    return quality.exact_duplicate_events(_events(spark, tables_dir))


def dedupe_raw_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct event, keeping its earliest arrival and, then, the smallest path."""
    return quality.dedupe_raw_events(_events(spark, tables_dir))


def device_id_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device ids that differ only in surrounding white space or case."""
    return quality.device_id_variants(_raw(spark, tables_dir), _history(spark, tables_dir))


def event_code_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event codes outside the known set, their cleaned form and whether that is a user event."""
    return quality.event_code_variants(_raw(spark, tables_dir))


# --- stored sessions ------------------------------------------------------------------


def session_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored session: first and last timestamp, duration and event counts."""
    return stored.session_summary(_history(spark, tables_dir))


def session_duration_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC start date: sessions, mean and longest duration, one-row sessions."""
    return stored.session_duration_by_day(_history(spark, tables_dir))


def sessions_per_device_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: stored sessions, products, rows, ``n/a`` rows and never-labelled rows."""
    return stored.sessions_per_device(_history(spark, tables_dir))


def top_products_by_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` products with the most stored sessions; ties to the smaller product."""
    return stored.top_products_by_sessions(_history(spark, tables_dir))


def events_per_session_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored sessions hold each row count."""
    return stored.events_per_session_histogram(_history(spark, tables_dir))


def na_share_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: rows, ``n/a`` rows, never-labelled rows and the ``n/a`` share."""
    return stored.na_share_by_product(_history(spark, tables_dir))


def service_attachment_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact event code: rows, rows inside a session, that share, and whether it is a user event."""
    return stored.service_attachment_rate(_history(spark, tables_dir))


def cross_midnight_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sessions whose first and last rows fall on different UTC dates."""
    return stored.cross_midnight_sessions(_history(spark, tables_dir))


def partition_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored day folder: rows, distinct session ids, first and last timestamp."""
    return stored.partition_row_counts(_history(spark, tables_dir))


def history_null_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder date: rows, rows never labelled, rows labelled ``n/a``."""
    return stored.history_null_ids(_history(spark, tables_dir))


def history_partition_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows filed under a day folder other than their UTC event date."""
    return stored.history_partition_mismatch(_history(spark, tables_dir))


def key_open_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the session the stored rows leave open: the id and time of the deciding row."""
    return stored.key_open_state(_history(spark, tables_dir))


def approx_session_duration_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: stored sessions and approximate 50th, 90th and 99th percentile durations."""
    return stored.approx_session_duration_quantiles(_history(spark, tables_dir))


def sample_sessions_job(
    spark: SparkSession, tables_dir: str, *, fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SAMPLE_SEED
) -> DataFrame:
    """All rows of a seeded random sample of stored sessions."""
    return stored.sample_sessions(_history(spark, tables_dir), fraction, seed)


def session_event_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored session, its event codes in (timestamp, code) order."""
    return stored.session_event_sequences(_history(spark, tables_dir))


def common_event_trigrams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` most frequent runs of three consecutive codes within stored sessions."""
    return stored.common_event_trigrams(_history(spark, tables_dir))


def session_funnel_abc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: sessions, those with an ``a``, an ``a`` then ``b``, and ``a`` then ``b`` then ``c``."""
    return stored.session_funnel_abc(_history(spark, tables_dir))


def overlapping_product_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one device's stored sessions on different products whose spans overlap."""
    return stored.overlapping_product_sessions(_history(spark, tables_dir))


# --- ingest bookkeeping ---------------------------------------------------------------


def select_unprocessed_files_job(spark: SparkSession, tables_dir: str, *, arrival_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Direct ``.csv`` files of one arrival date that the ledger has not recorded."""
    return ingest.select_unprocessed_files(_listing(spark, tables_dir), _ledger(spark, tables_dir), arrival_date)


def stale_pending_files_job(
    spark: SparkSession, tables_dir: str, *, as_of: dt.date = DEFAULT_AS_OF, threshold_days: int = DEFAULT_STALE_DAYS
) -> DataFrame:
    """Direct ``.csv`` files not yet recorded that have waited more than ``threshold_days``."""
    return ingest.stale_pending_files(_listing(spark, tables_dir), _ledger(spark, tables_dir), as_of, threshold_days)


def pending_work_by_date_job(
    spark: SparkSession, tables_dir: str, *, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Per arrival date, what its daily run would read now: a dry run of the run's input."""
    return ingest.pending_work_by_date(
        _listing(spark, tables_dir), _ledger(spark, tables_dir), _raw(spark, tables_dir), lookback_days
    )


def ignored_landing_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files the daily run never reads, why, and how many delivered rows they hold."""
    return ingest.ignored_landing_files(_listing(spark, tables_dir), _raw(spark, tables_dir))


def ledger_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorded path: recordings, first recording, whether it is listed and well formed."""
    return ingest.ledger_audit(_ledger(spark, tables_dir), _listing(spark, tables_dir))


def legacy_marker_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markers of the older ingest, the data file each names, and what the listing and ledger say."""
    return ingest.legacy_marker_files(_listing(spark, tables_dir), _ledger(spark, tables_dir))


def scan_arrival_partition_job(spark: SparkSession, tables_dir: str, *, arrival_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Rows of one arrival date's daily-run files, as delivered (the table form of the scan)."""
    files = _listing(spark, tables_dir).where(
        (F.col("arrival_date") == F.lit(arrival_date)) & is_direct_csv("file_path")
    ).select("file_path")
    rows = _raw(spark, tables_dir).where(F.col("arrival_date") == F.lit(arrival_date))
    # A day's listing is small, but its size is not bounded here: adaptive execution
    # broadcasts it only when the measured size allows.
    return rows.join(files, "file_path", "left_semi").select(
        "file_path", "device_id", "timestamp", "event", "product"
    )


def scan_history_lookback_job(
    spark: SparkSession, tables_dir: str, *, arrival_date: dt.date = DEFAULT_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Stored rows whose day folder lies in the ``lookback_days`` before the run date."""
    # One equality triple per folder date: pushable to the reader and usable for partition pruning.
    days = [arrival_date - dt.timedelta(days=k) for k in range(lookback_days, 0, -1)]
    wanted = F.lit(False)
    for d in days:
        wanted = wanted | ((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
    return _history(spark, tables_dir).where(wanted)


__all__ = [name for name in dir() if name.endswith("_job")]
