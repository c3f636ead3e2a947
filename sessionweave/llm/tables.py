"""Shared helpers: cutting lineage, size-checked broadcasts, ranks without hot tasks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000

#: Bytes of texts handed to Python at once, where the session sets no limit of its own.
PYTHON_BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate data, from ``spark.checkpoint.dir``.

    Where the session names none, a local session gets a folder of its own; a cluster
    needs one that every executor reaches.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, cut its lineage and go on from there."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, as compressed Parquet: for large tables that are read more than once."""
    path = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def limit_python_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers by bytes, since the default counts mostly rows.

    Ten thousand long texts at once fill a worker and the buffers that feed it. A limit
    that the session already has stays; the one set here lasts as long as the session.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, PYTHON_BATCH_BYTES)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row.

    Spark copies a column's expression into a lambda that mentions it once, and then
    computes it anew for every element; a value bound here is not copied.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows; else leave the join to Spark.

    ``df`` should be cheap to compute, since its rows are counted first.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def ranked_within(df: DataFrame, group: str, order: list[str | Column], name: str, salts: int = 64) -> DataFrame:
    """Add ``name``: the place of each row in its ``group``, gapless from 0.

    Each group is numbered in ``salts`` parts of about equal size, and the parts'
    counts give where each begins, so that no task sorts a whole large group.
    Rows equal in all of ``order`` stay in one part; their places are interchangeable.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    before = Window.partitionBy(group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        salted.groupBy(group, "_salt")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    own = Window.partitionBy(group, "_salt").orderBy(*order)
    return (
        salted.withColumn("_place", F.row_number().over(own) - 1)
        .join(starts, [group, "_salt"])
        .withColumn(name, (F.col("_start") + F.col("_place")).cast("long"))
        .drop("_salt", "_start", "_place")
    )
