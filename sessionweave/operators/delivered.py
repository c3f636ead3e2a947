"""Reports over delivered events: activity, timing, lateness and hot keys.

Inputs are typed delivered rows (see :func:`sessionweave.sources.tables.valid_events`):
``file_path, arrival_date, device_id, timestamp (epoch ms), event, product``.
Every count is a partially aggregated ``groupBy`` (map-side combine), so a hot
key never concentrates raw rows in one task; ordered per-key work goes through
:mod:`sessionweave.operators.skew`.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.functions.columns import event_date, instant, is_direct_csv, is_user_event, utc_hour
from sessionweave.operators.skew import DEFAULT_MIN_SLICE_ROWS, with_previous
from sessionweave.schema import DEFAULT_LOOKBACK_DAYS, MS_PER_MINUTE


def daily_activity_counts(events: DataFrame) -> DataFrame:
    """Per UTC event date: rows, distinct devices, distinct device-product keys, user events."""
    return events.groupBy(event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("device_id").alias("devices"),
        F.countDistinct("device_id", "product").alias("keys"),
        F.count(F.when(is_user_event(), 1)).alias("user_events"),
    )


def top_keys_by_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` device-product keys with the most rows, with their share of all rows."""
    counts = events.groupBy("device_id", "product").agg(F.count(F.lit(1)).alias("events"))
    total = counts.select(F.sum("events")).scalar()
    top = counts.orderBy(F.desc("events"), "device_id", "product").limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("events"), "device_id", "product"))
    )
    return ranked.select(
        F.col("rank").cast("int"), "device_id", "product", "events", (F.col("events") / total).alias("share")
    )


def key_first_last_event(events: DataFrame) -> DataFrame:
    """Per device-product key: first and last timestamp, row count, and the first event code."""
    return events.groupBy("device_id", "product").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.min(F.struct("timestamp", "event")).getField("event").alias("first_event"),
    )


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Rows per tumbling UTC hour and exact event code."""
    return events.groupBy(utc_hour().alias("hour"), "event").agg(F.count(F.lit(1)).alias("events"))


def sliding_active_devices(events: DataFrame, length: str = "1 hour", step: str = "15 minutes") -> DataFrame:
    """Distinct devices and rows per sliding window (aligned to the epoch, so to UTC).

    Rows are first counted per device and slot, the longest time that no window divides. A
    window counts each device at the last slot that the device has in it, so that only counts
    are spread over the windows.
    """
    lengths = events.sparkSession.sql(f"SELECT INTERVAL {length}, INTERVAL {step}").first()
    slot = f"{math.gcd(*[t // dt.timedelta(microseconds=1) for t in lengths])} microseconds"
    slots = (
        events.groupBy("device_id", F.window(instant("timestamp"), slot).alias("_slot"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("device_id", F.col("_slot.start").alias("_at"), "_rows")
    )
    following = F.lead("_at").over(Window.partitionBy("device_id").orderBy("_at"))
    last_in_window = F.col("_next").isNull() | (F.col("_next") >= F.col("w.end"))
    return (
        slots.withColumn("_next", following)
        .select(F.window("_at", length, step).alias("w"), "_next", "_rows")
        .groupBy("w")
        .agg(F.count_if(last_in_window).alias("devices"), F.sum("_rows").alias("events"))
        .select(F.col("w.start").alias("window_start"), "devices", "events")
    )


def next_day_return(events: DataFrame) -> DataFrame:
    """Per UTC date: active devices, and how many of them are active the next day."""
    active = events.select("device_id", event_date().alias("event_date")).distinct()
    # One row per device and active day, so each device's window is at most the span in days.
    following = F.lead("event_date").over(Window.partitionBy("device_id").orderBy("event_date"))
    flagged = active.withColumn("returned", following == F.date_add("event_date", 1))
    return flagged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count(F.when(F.col("returned"), 1)).alias("returned"),
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Rows per arrival date and lateness in days (arrival date minus UTC event date)."""
    lateness = F.datediff("arrival_date", event_date()).alias("lateness_days")
    return events.groupBy("arrival_date", lateness).agg(F.count(F.lit(1)).alias("events"))


def events_beyond_lookback(events: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Rows of daily-run files whose event date is older than the history lookback."""
    day = event_date()
    return events.where(is_direct_csv("file_path") & (day < F.date_sub("arrival_date", lookback_days))).select(
        "file_path",
        "arrival_date",
        "device_id",
        "timestamp",
        "event",
        "product",
        F.datediff("arrival_date", day).alias("lateness_days"),
    )


def inter_event_gap_histogram(
    events: DataFrame, cap_minutes: int = 60, *, min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS
) -> DataFrame:
    """Histogram of minutes between consecutive user events of a key, capped at ``cap_minutes``."""
    users = events.where(is_user_event()).select("device_id", "product", "timestamp")
    paired = with_previous(
        users, ["device_id", "product"], ["timestamp"], "timestamp", "_prev", min_slice_rows=min_slice_rows
    )
    bucket = F.least(F.floor((F.col("timestamp") - F.col("_prev")) / MS_PER_MINUTE), F.lit(cap_minutes))
    return (
        paired.where(F.col("_prev").isNotNull())
        .groupBy(bucket.cast("int").alias("gap_minutes"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def product_switches(events: DataFrame, *, min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS) -> DataFrame:
    """Per device, consecutive rows (by time, product, event) whose products differ."""
    rows = events.select("device_id", "timestamp", "product", "event")
    paired = with_previous(
        rows, ["device_id"], ["timestamp", "product", "event"], "product", "_prev", min_slice_rows=min_slice_rows
    )
    switched = F.col("_prev").isNotNull() & (F.col("_prev") != F.col("product"))
    per_device = paired.groupBy("device_id").agg(
        F.count(F.when(switched, 1)).alias("switches"), F.countDistinct("product").alias("products")
    )
    return per_device.where(F.col("switches") > 0).select("device_id", "switches", "products")


def approx_distinct_devices_by_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per UTC date (relative standard error ``rsd``)."""
    return events.groupBy(event_date().alias("event_date")).agg(
        F.approx_count_distinct("device_id", rsd).alias("devices")
    )


def approx_heavy_keys(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Keys holding at least ``support`` of all rows, with their row counts.

    Counting every key exactly is a partially aggregated ``groupBy``: each task
    folds its rows into one counter per key before the shuffle, so the shuffle
    carries at most one row per key and task, and a hot key costs nothing extra.
    The counts are exact, so they meet any stated error bound; only keys at or
    above the support are returned (at most ``1 / support`` of them).
    """
    counts = events.groupBy("device_id", "product").agg(F.count(F.lit(1)).alias("est_events"))
    total = counts.select(F.sum("est_events")).scalar()
    return counts.where(F.col("est_events") >= total * F.lit(support))


def devices_without_user_events(events: DataFrame) -> DataFrame:
    """Devices whose delivered rows hold no user event, so they never open a session.

    Per device: rows, distinct products, distinct event codes seen, first and
    last timestamp. A device that only ever sends service events points at a
    client that never reports user actions.
    """
    per_device = events.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_user_event(), 1)).alias("_user"),
        F.countDistinct("product").alias("products"),
        F.countDistinct("event").alias("event_codes"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per_device.where(F.col("_user") == 0).drop("_user")
