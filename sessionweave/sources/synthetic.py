"""A demo delivery: random device events landed as headed CSV for the next day's run.

Rows get a device, a product and an event code drawn uniformly from fixed
ranges, and timestamps that start at ``start`` and rise by 1 to 100 ms per row.
Every value is a seeded hash of the row id, so the delivery is the same for
any partitioning. The running sum behind the timestamps is computed in
blocks: each block sums its steps, a prefix over the (few) block totals gives
each block's offset, and a window inside each block adds the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionweave.sources.landing import day_folder

# Event codes of the demo: the user events a-c and the service events d-k.
DEMO_EVENTS = ("a", "b", "c", "d", "e", "f", "g", "h", "i", "j", "k")


def synthetic_events(
    spark: SparkSession,
    *,
    rows: int = 1_000_000,
    devices: int = 100_000,
    products: int = 50,
    events: tuple[str, ...] = DEMO_EVENTS,
    start: dt.datetime = dt.datetime(2021, 4, 13),
    max_step_ms: int = 100,
    seed: int = 0,
    blocks: int | None = None,
) -> DataFrame:
    """The demo rows: ``device_id, timestamp, event, product`` as text, ``timestamp`` in epoch ms."""
    n_blocks = blocks or max(1, spark.sparkContext.defaultParallelism)
    block_rows = -(-rows // n_blocks)
    start_ms = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    def draw(salt: int, size: int):
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")), F.lit(size))

    base = spark.range(0, rows, numPartitions=n_blocks).select(
        "id",
        (F.col("id") / F.lit(block_rows)).cast("long").alias("block"),
        F.concat(F.lit("device"), (draw(1, devices) + 1).cast("string")).alias("device_id"),
        F.concat(F.lit("product"), (draw(2, products) + 1).cast("string")).alias("product"),
        F.element_at(F.array(*[F.lit(e) for e in events]), (draw(3, len(events)) + 1).cast("int")).alias("event"),
        (draw(4, max_step_ms) + 1).alias("step"),
    )
    # Block totals number ``n_blocks`` rows, so their prefix is computed in one small task.
    totals = base.groupBy("block").agg(F.sum("step").alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("block", "_offset")
    within = Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    stepped = base.join(F.broadcast(offsets), "block").withColumn(
        "_before", F.coalesce(F.sum("step").over(within), F.lit(0))
    )
    ts = F.lit(start_ms) + F.col("_offset") + F.col("_before")
    return stepped.select(
        "id", "device_id", ts.cast("string").alias("timestamp"), "event", "product"
    )


def land_synthetic_events(spark: SparkSession, landing_root: str, **options) -> str:
    """Write the demo rows as headed CSV into the arrival folder of the day after ``start``.

    Returns the folder written. The files are direct ``.csv`` files of that
    folder, so the daily run for that date picks them up.
    """
    start = options.get("start", dt.datetime(2021, 4, 13))
    folder = day_folder(landing_root, (start + dt.timedelta(days=1)).date())
    rows = synthetic_events(spark, **options).drop("id")
    rows.write.mode("append").option("header", True).csv(folder)
    return folder
