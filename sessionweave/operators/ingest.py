"""Ingest bookkeeping: which landed files are pending, ignored, stale or recorded.

The listing of the landing folder (``file_path, arrival_date, size_bytes, ...``)
and the ledger of consumed files (``file_path, arrival_date, recorded_at``) are
small tables, one row per file; paths compare as exact strings throughout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.functions.columns import event_date, is_direct_csv, is_valid_raw, parse_timestamp

MARKER_SUFFIX = ".processed"


def select_unprocessed_files(listing: DataFrame, ledger: DataFrame, arrival_date: dt.date) -> DataFrame:
    """Direct ``.csv`` files of one arrival date that the ledger has not recorded."""
    day = listing.where((F.col("arrival_date") == F.lit(arrival_date)) & is_direct_csv("file_path"))
    return day.join(ledger.select("file_path"), "file_path", "left_anti").select("file_path", "size_bytes")


def pending_work_by_date(
    listing: DataFrame, ledger: DataFrame, raw: DataFrame, lookback_days: int
) -> DataFrame:
    """Per arrival date, what its daily run would read now: a dry run of the run's input.

    Pending files are direct ``.csv`` files not in the ledger; their delivered
    rows are counted, with the valid ones, the oldest UTC event date among
    them and the valid rows older than the history lookback.
    """
    pending = listing.where(is_direct_csv("file_path")).join(ledger.select("file_path"), "file_path", "left_anti")
    per_date = pending.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("pending_files"), F.sum("size_bytes").alias("pending_bytes")
    )
    # A run picks whole files by the listing's date; the rows' own date does not matter.
    rows = raw.drop("arrival_date").join(pending.select("file_path", "arrival_date"), "file_path")
    day = event_date(parse_timestamp("timestamp"))
    valid = is_valid_raw()
    counted = rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.min(F.when(valid, day)).alias("oldest_event_date"),
        F.count(F.when(valid & (day < F.date_sub("arrival_date", lookback_days)), 1)).alias("beyond_lookback_rows"),
    )
    return per_date.join(counted, "arrival_date", "left").select(
        "arrival_date",
        "pending_files",
        "pending_bytes",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        "oldest_event_date",
        F.coalesce("beyond_lookback_rows", F.lit(0)).cast("bigint").alias("beyond_lookback_rows"),
    )


def stale_pending_files(listing: DataFrame, ledger: DataFrame, as_of: dt.date, threshold_days: int) -> DataFrame:
    """Direct ``.csv`` files not yet recorded that have waited more than ``threshold_days``."""
    waiting = F.datediff(F.lit(as_of), F.col("arrival_date"))
    pending = listing.where(is_direct_csv("file_path")).join(ledger.select("file_path"), "file_path", "left_anti")
    return pending.select("file_path", "arrival_date", waiting.alias("days_waiting"), "size_bytes").where(
        F.col("days_waiting") > threshold_days
    )


def ignored_landing_files(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Landed files the daily run never reads, why, and how many delivered rows they hold."""
    parts = F.split("file_path", "/", -1)
    reason = F.when(F.size(parts) > 4, F.lit("nested")).when(
        ~F.element_at(parts, -1).endswith(".csv"), F.lit("not_csv")
    )
    ignored = listing.select("file_path", "arrival_date", reason.alias("reason")).where(F.col("reason").isNotNull())
    rows = raw.join(ignored.select("file_path"), "file_path", "left_semi").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return ignored.join(rows, "file_path", "left").select(
        "file_path", "arrival_date", "reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def ledger_audit(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Per recorded path: recordings, first recording, whether it is listed and well formed."""
    per_path = ledger.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("recordings"), F.min("recorded_at").alias("first_recorded")
    )
    listed = listing.select("file_path").distinct().withColumn("listed", F.lit(True))
    path = F.col("file_path")
    clean = (path == F.regexp_replace(path, r"(?U)^\s+|\s+$", "")) & ~path.startswith("./")
    return per_path.join(listed, "file_path", "left").select(
        "file_path",
        "recordings",
        "first_recorded",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        clean.alias("clean"),
    )


def legacy_marker_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Markers of the older ingest, the data file each names, and what the listing and ledger say."""
    markers = listing.where(F.col("file_path").endswith(".csv" + MARKER_SUFFIX)).select(
        F.col("file_path").alias("marker_path"),
        F.expr(f"substring(file_path, 1, length(file_path) - {len(MARKER_SUFFIX)})").alias("data_path"),
    )
    listed = listing.select(F.col("file_path").alias("data_path")).distinct().withColumn("data_listed", F.lit(True))
    recorded = ledger.select(F.col("file_path").alias("data_path")).distinct().withColumn("in_ledger", F.lit(True))
    return (
        markers.join(listed, "data_path", "left")
        .join(recorded, "data_path", "left")
        .select(
            "marker_path",
            "data_path",
            F.coalesce("data_listed", F.lit(False)).alias("data_listed"),
            F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
        )
    )


def ledger_rows_for_markers(listing: DataFrame, ledger: DataFrame, recorded_at: dt.datetime) -> DataFrame:
    """Ledger rows to add so that every listed data file named by a marker counts as consumed."""
    markers = legacy_marker_files(listing, ledger).where(F.col("data_listed") & ~F.col("in_ledger"))
    data_files = listing.select(F.col("file_path").alias("data_path"), "arrival_date")
    return (
        markers.select("data_path")
        .distinct()
        .join(data_files, "data_path")
        .select(
            F.col("data_path").alias("file_path"),
            "arrival_date",
            F.lit(recorded_at).cast("timestamp").alias("recorded_at"),
        )
    )
