"""Active devices over any range of dates, from one small stored summary per date.

A summary is a theta sketch of the devices seen on a UTC date: at most ``2 ** LOG_ENTRIES`` hashes
(128 KB), whatever the traffic. Sketches of several dates unite without counting a device twice,
and two ranges intersect, which tells how many devices came back. Up to 16,384 devices the
answer is exact; beyond, its standard error is 0.8% (for intersections, of both ranges together).

Adding the same rows again changes nothing, so an interrupted update is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.functions.columns import event_date
from sessionweave.sources import files

LOG_ENTRIES = 14
SUMMARY_SCHEMA = "event_date date, version bigint, devices binary"


def read_daily_devices(spark: SparkSession, path: str) -> DataFrame:
    """The current summary of every date: ``event_date``, ``version`` and the sketch ``devices``."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    newest = F.max_by("devices", "version").alias("devices")
    return stored.groupBy("event_date").agg(F.max("version").alias("version"), newest)


def add_to_daily_devices(spark: SparkSession, events: DataFrame, path: str) -> None:
    """Add typed events to the summaries of their dates; earlier events are not read again.

    A date's new summary lies beside the one it takes the place of. One update may run at a time.
    """
    added = events.groupBy(event_date().alias("event_date")).agg(
        F.theta_sketch_agg("device_id", LOG_ENTRIES).alias("_added")
    )
    known = read_daily_devices(spark, path)
    both = added.where(F.col("event_date").isNotNull()).join(known, "event_date", "left")
    united = F.when(F.col("devices").isNull(), F.col("_added")).otherwise(
        F.theta_union("devices", "_added", LOG_ENTRIES)
    )
    version = F.coalesce(F.col("version"), F.lit(0)) + 1
    both.select("event_date", version.alias("version"), united.alias("devices")).write.mode("append").parquet(path)


def active_devices(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per range of dates (``from_date, to_date``, both included), how many devices were active.

    ``returned`` counts those also active in the equally long range right before. ``daily`` comes
    from :func:`read_daily_devices`. Every range asked for has one row; one that ends before it
    begins holds no date.
    """
    span = ["from_date", "to_date"]
    asked = ranges.select(*span).distinct()
    days = F.datediff("to_date", "from_date") + 1
    dates = F.when(days > 0, F.sequence(F.date_sub("from_date", days), F.col("to_date")))
    wanted = asked.select(*span, F.explode(dates).alias("event_date"))
    current = F.col("event_date") >= F.col("from_date")
    unite = lambda part: F.theta_union_agg(F.when(part, F.col("devices")), LOG_ENTRIES)
    united = wanted.join(daily, "event_date").groupBy(*span).agg(
        unite(current).alias("_now"), unite(~current).alias("_before")
    )
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return asked.join(united, span, "left").select(
        *span, count("_now").alias("devices"), count(F.theta_intersection("_now", "_before")).alias("returned")
    )
