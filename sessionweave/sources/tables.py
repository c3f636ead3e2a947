"""Loading the job's tables from a folder of Parquet files, and typing raw rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.functions.columns import invalid_reason, is_valid_raw, parse_timestamp

# Tables of the job, each stored as ``<name>.parquet`` in one folder.
RAW_EVENTS = "raw_events"
LANDED_FILES = "landed_files"
INGEST_LEDGER = "ingest_ledger"
SESSION_HISTORY = "session_history"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def valid_events(raw: DataFrame) -> DataFrame:
    """Delivered rows the session rule can use, with ``timestamp`` parsed to epoch ms.

    Values are otherwise kept as stored: no trimming or case folding of ids or codes.
    """
    return raw.where(is_valid_raw()).withColumn("timestamp", parse_timestamp("timestamp"))


def invalid_rows(raw: DataFrame) -> DataFrame:
    """Delivered rows that fail a check, as stored, with the first failing check as ``reason``."""
    return raw.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def stored_sessions(history: DataFrame) -> DataFrame:
    """Rows of labelled sessions: ``session_id`` neither null nor ``n/a``."""
    sid = F.col("session_id")
    return history.where(sid.isNotNull() & (sid != F.lit("n/a")))
