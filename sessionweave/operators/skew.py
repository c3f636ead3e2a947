"""Splitting hot groups into ordered time slices.

Ordered per-group work (window scans, running state) runs one group per task.
When a single group, such as a bot device, holds a large share of all rows,
that task dominates the stage. ``split_hot_groups`` finds such groups by
counting a seeded sample of the rows and cuts each into contiguous time
slices, so that an ordered scan can run slice by slice and stitch the slices
afterwards. Which groups are sliced only changes how work is spread, never a
result, so estimated counts are enough.

The hot-group table is broadcast. Its size is bounded by construction: a group
is hot only if it holds more than a given share of the rows, by default
``1 / (2 * P)`` where ``P`` is the shuffle partition count, and fewer than ``2 * P``
groups can each hold that share. The share decides at every size of the data. A hot
group is cut at quantiles of its sampled times into at most ``ceil(2 * rows / target)``
slices, where ``target`` is that share of all rows, so all slices together number at
most ``6 * P``; per-slice summaries likewise. Quantiles follow where the rows are: a few
wrong timestamps far away do not leave the rest in one slice. A timestamp that fills a
slice alone gets one of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.sources.local import local_rows

# A caller may keep groups below some row count whole; by default only the share decides.
DEFAULT_MIN_SLICE_ROWS = 1
# One task orders a key with so few rows about as fast as Spark starts the steps that cut it into slices.
ROWS_OF_A_SHORT_TASK = 200_000

# Share of rows counted to find hot groups. Slicing never changes a result, only
# how work is spread, so an estimate suffices; 1.0 counts every row.
DEFAULT_SAMPLE_FRACTION = 0.02
_SAMPLE_SEED = 20260304

SLICE = "_slice"
SPLIT = "_split"


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, the unit of parallelism for slicing."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(value))


def _cuts_before(ts: Column, most: int) -> Column:
    """How many of the ascending ``_cuts`` lie before ``ts``, by binary search."""
    steps = [2**i for i in range(most.bit_length() - 1, -1, -1)]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.get("_cuts", at + step - 1) < ts, at + step).otherwise(at),
    )


def split_hot_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    ts: str | Column = "timestamp",
    *,
    min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS,
    share: float | None = None,
    sample_fraction: float | None = None,
) -> tuple[DataFrame, bool]:
    """Add ``_slice`` (0 for ordinary groups) and ``_split`` (true for sliced groups).

    Also returns whether any group was sliced; when none is, callers skip the
    slice hand-over entirely. A group is sliced when it holds more than ``share`` of
    the rows (by default half a shuffle partition's), into slices of about half to all
    of that many rows. Group sizes are estimated from a seeded sample of
    ``sample_fraction`` of the rows (module default when None), so finding hot
    groups shuffles a small fraction of the keys rather than one counter per
    key and task.

    Slices are contiguous, ascending ranges of ``ts`` inside a group, so the
    order ``(group, _slice, ts, ...)`` equals the order ``(group, ts, ...)``.
    Rows with equal ``ts`` always share a slice.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    share = 1 / (2 * shuffle_partitions(df)) if share is None else share
    fraction = DEFAULT_SAMPLE_FRACTION if sample_fraction is None else sample_fraction
    counted = df if fraction >= 1 else df.sample(fraction=fraction, seed=_SAMPLE_SEED)
    scale = 1.0 if fraction >= 1 else 1.0 / fraction
    counts = counted.groupBy(*group_cols).agg(
        (F.count(F.lit(1)) * F.lit(scale)).alias("_n")
    )
    total = counts.select(F.sum("_n")).scalar()
    target = F.greatest(F.lit(float(min_slice_rows)), total * F.lit(share))
    hot = counts.where(F.col("_n") > target).select(
        *group_cols, F.ceil(F.col("_n") * F.lit(2) / target).cast("int").alias("_k")
    )
    # Fewer than 1 / share rows (see module notes): small enough to decide the plan on the driver.
    hot_rows = hot.collect()
    if not hot_rows:
        return df.withColumn(SLICE, F.lit(0).cast("long")).withColumn(SPLIT, F.lit(False)), False
    hot_table = local_rows(df.sparkSession, hot_rows, hot.schema)
    most = max(r["_k"] for r in hot_rows)
    grid = [i / most for i in range(1, most)]
    quantiles = F.percentile_approx(ts_col, grid, 20 * most) if grid else F.array().cast("array<long>")
    # A group with fewer slices than the hottest takes evenly spaced ones of its quantiles.
    steps = lambda i: F.floor(i * F.col("_k") / F.lit(most))
    own_cuts = F.filter("_q", lambda _, i: steps(i + 1) > steps(i))
    # A time that two cuts in a row fall on holds a slice's worth of rows: cut right before it, too.
    apart = F.transform("_c", lambda cut, i: F.when(cut == F.get("_c", i + 1), cut - 1).otherwise(cut))
    cuts = (
        counted.join(F.broadcast(hot_table), on=list(group_cols))
        .groupBy(*group_cols, "_k")
        .agg(quantiles.alias("_q"))
        .select(*group_cols, own_cuts.alias("_c"))
        .select(*group_cols, F.array_distinct(apart).alias("_cuts"))
    )
    joined = df.join(F.broadcast(cuts), on=list(group_cols), how="left")
    sliced = joined.withColumn(
        SLICE, F.when(F.col("_cuts").isNotNull(), _cuts_before(ts_col, most)).otherwise(0).cast("long")
    ).withColumn(SPLIT, F.col("_cuts").isNotNull()).drop("_cuts")
    return sliced, True


def running(
    sliced: DataFrame,
    any_split: bool,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[str, str], Column],
    value: str,
    alias: str,
    *,
    current: bool,
) -> DataFrame:
    """Add ``alias``: ``aggregate`` of ``value`` over the group's rows before this one.

    ``sliced`` comes from :func:`split_hot_groups`, whose time column leads the order. The
    aggregate must be associative: ``combine(alias, earlier)`` joins a slice's own result with
    that of all earlier slices. ``current`` counts in the row itself and all that tie with it.
    """
    slice_keys = [*group_cols, SLICE]
    order = Window.partitionBy(*slice_keys).orderBy(*order_cols)
    if current:
        rows = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        rows = order.rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn(alias, aggregate(value).over(rows))
    if not any_split:
        return local
    earlier = Window.partitionBy(*group_cols).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    handed_over = (
        sliced.where(F.col(SPLIT))
        .groupBy(*slice_keys)
        .agg(aggregate(value).alias("_total"))
        .select(*slice_keys, aggregate("_total").over(earlier).alias("_earlier"))
    )
    joined = local.join(F.broadcast(handed_over), slice_keys, "left")
    return joined.withColumn(alias, combine(alias, "_earlier")).drop("_earlier")


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: str,
    alias: str,
    *,
    min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS,
) -> DataFrame:
    """Add ``alias``: ``value`` of the previous row of the group in ``order_cols`` order.

    The first column of ``order_cols`` must be the time column used for slicing.
    Hot groups are sliced; the first row of a slice takes the last value of the
    nearest earlier non-empty slice from a per-slice summary (bounded in size,
    see module notes). Null for the first row of a group.
    """
    slice_keys = [*group_cols, SLICE]
    sliced, any_split = split_hot_groups(df, group_cols, order_cols[0], min_slice_rows=min_slice_rows)
    w = Window.partitionBy(*slice_keys).orderBy(*order_cols)
    if not any_split:
        return sliced.withColumn(alias, F.lag(value).over(w)).drop(SLICE, SPLIT)
    order = F.struct(*order_cols)
    tails = (
        sliced.where(F.col(SPLIT))
        .groupBy(*slice_keys)
        .agg(F.max_by(F.col(value), order).alias("_tail"))
        .withColumn("_carry", F.lag("_tail").over(Window.partitionBy(*group_cols).orderBy(SLICE)))
        .select(*slice_keys, "_carry")
    )
    local = sliced.withColumn("_first", F.row_number().over(w) == 1).withColumn(
        alias, F.lag(value).over(w)
    )
    joined = local.join(F.broadcast(tails), on=slice_keys, how="left")
    return joined.withColumn(
        alias, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(alias))
    ).drop("_first", "_carry", SLICE, SPLIT)


def hot_group_slices(df: DataFrame, group_cols: Sequence[str], ts: str = "timestamp", *, share: float) -> DataFrame:
    """The slices of every group that holds more than ``share`` of the rows, with their sizes.

    Counts every row, so the report is exact where the ordered jobs estimate. One row per
    slice: its number in time order from 1, its first and last time, and its rows. A slice
    holds at most twice ``share`` of all rows unless they all have one time.
    """
    sliced, _ = split_hot_groups(df, group_cols, ts, share=share, sample_fraction=1.0)
    sizes = (
        sliced.where(F.col(SPLIT))
        .groupBy(*group_cols, SLICE)
        .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("rows"))
    )
    number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(SLICE))
    return sizes.select(*group_cols, number.alias("slice"), "first_ts", "last_ts", "rows")
