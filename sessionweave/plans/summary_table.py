"""A one-row-per-session summary table, maintained by idempotent batch merges.

The table stores per-batch partial aggregates of each session (first and last
timestamp, row and user-event counts) in a ``batch`` partition. Merging a
batch rewrites only its own partition (dynamic overwrite), so merging the
same batch again replaces its earlier contribution instead of adding to it.
Reading combines the partials of every batch per session; partials are tiny
(one row per session and batch), so the combine is a small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.functions.columns import is_user_event
from sessionweave.operators.stored import SESSION_KEY
from sessionweave.schema import NA
from sessionweave.sources import files


def session_partials(rows: DataFrame) -> DataFrame:
    """Per-session partial aggregates of labelled rows (``n/a`` and null ids excluded)."""
    sid = F.col("session_id")
    return (
        rows.where(sid.isNotNull() & (sid != F.lit(NA)))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(is_user_event(), 1)).alias("user_events"),
        )
    )


def merge_batch(rows: DataFrame, summary_path: str, batch: str) -> None:
    """Merge labelled rows as batch ``batch``; re-merging a batch replaces it."""
    (
        session_partials(rows)
        .withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(summary_path)
    )


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The summary: one row per session over every merged batch."""
    schema = (
        "session_id string, device_id string, product string, first_ts bigint, last_ts bigint, "
        "events bigint, user_events bigint, batch string"
    )
    if not files.exists(spark, summary_path):
        parts = spark.createDataFrame([], schema)
    else:
        parts = spark.read.schema(schema).parquet(summary_path)
    combined = parts.groupBy(*SESSION_KEY).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"),
        F.sum("user_events").alias("user_events"),
    )
    return combined.select(
        *SESSION_KEY,
        "first_ts",
        "last_ts",
        (F.col("last_ts") - F.col("first_ts")).alias("duration_ms"),
        F.col("events").cast("bigint"),
        F.col("user_events").cast("bigint"),
        (F.col("events") - F.col("user_events")).cast("bigint").alias("service_events"),
    )
