"""Delivered CSV files in the landing folder ``year=YYYY/month=MM/day=DD/<name>.csv``."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionweave.functions.columns import is_direct_csv
from sessionweave.schema import RAW_FIELDS
from sessionweave.sources import files
from sessionweave.sources.local import local_rows

RAW_CSV_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in RAW_FIELDS]
)


def work_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach)")
    return folder


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path of its own for one intermediate table in the shared folder."""
    return files.join(work_folder(spark), f"{name}-{uuid.uuid4().hex}")


def day_folder(root: str, day: dt.date) -> str:
    """The landing (or sessions) folder of one date, zero-padded."""
    return files.join(root, f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}")


def relative_path(root: str) -> Column:
    """A reader's file path relative to ``root``, whatever URI scheme the reader reports."""
    anchor = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return F.substring_index(F.col("_metadata.file_path"), anchor, -1)


# One column more than the files should have, to notice a header that names more.
_LINE_SCHEMA = "_c0 string, _c1 string, _c2 string, _c3 string, _c4 string"
# Two bits per column say which field a line names there; this number stands for any other line.
_NO_HEADER = 4 ** len(RAW_FIELDS)


def _header_code() -> Column:
    """The order in which a line names the raw columns, as a number."""
    columns = [F.col(f"_c{i}") for i in range(len(RAW_FIELDS))]
    places = [F.array_position(F.lit(list(RAW_FIELDS)), c) - 1 for c in columns]
    code = sum((place * 4**i for i, place in enumerate(places)), F.lit(0))
    named = F.col("_c4").isNull()
    for c in columns:
        named = named & c.isin(*RAW_FIELDS)
    return F.when(named, code).otherwise(_NO_HEADER)


def read_raw_csv(spark: SparkSession, root: str, relative_paths: Sequence[str], *, parsed_at: str | None = None) -> DataFrame:
    """Read headed CSV files under ``root`` as text rows, binding columns by header name.

    The files are parsed once, headers included, and the parsed lines are
    written as Parquet to ``parsed_at`` (by default a new path under the session's
    checkpoint folder), so later passes over the rows (validation, counts, labelling,
    quarantine) read compact columns instead of CSV text, and a lost executor never
    re-parses files. A caller that names the path can delete it when done. Each file's header is its first line; a small per-file
    mapping (one row per file read) then binds the four columns by name, so
    files may order their columns differently. Empty fields read as null;
    spaces, case and leading zeros are kept. Raises ``ValueError`` when a file's
    header does not name exactly the four raw columns.
    """
    if not relative_paths:
        return spark.createDataFrame([], RAW_CSV_SCHEMA)
    full = [files.join(root, p) for p in relative_paths]
    lines = (
        spark.read.schema(_LINE_SCHEMA)
        .option("header", False)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(full)
        .select(
            relative_path(root).alias("file_path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_pos"),
            "_c0", "_c1", "_c2", "_c3", "_c4",
        )
    )
    parsed_at = parsed_at or new_work_path(spark, "raw-lines")
    lines.write.parquet(parsed_at)
    lines = spark.read.parquet(parsed_at)
    fields = F.array("_c0", "_c1", "_c2", "_c3")
    # A file's first line and what it names in one number, whose minimum needs no sorting.
    first = F.min(F.col("_pos") * (2 * _NO_HEADER) + _header_code()).alias("_first")
    heads = {
        row["file_path"]: divmod(row["_first"], 2 * _NO_HEADER)
        for row in lines.where(F.col("_start") == 0).groupBy("file_path").agg(first).collect()
    }
    headers = {
        path: tuple(RAW_FIELDS[code // 4**i % 4] for i in range(len(RAW_FIELDS)))
        for path, (_, code) in heads.items()
        if code != _NO_HEADER
    }
    others = [pos for path, (pos, _) in heads.items() if path not in headers]
    if others:
        whole = lines.where(F.col("_pos").isin(others)).select("file_path", F.array_append(fields, F.col("_c4")).alias("names"))
        for row in whole.collect():
            names = tuple((n or "").strip().lstrip("\ufeff") for n in row["names"])
            headers[row["file_path"]] = names if names[-1] else names[:-1]
    mapping = []
    for path, names in headers.items():
        if sorted(names) != sorted(RAW_FIELDS):
            raise ValueError(f"{path}: header {names} does not name the columns {RAW_FIELDS}")
        mapping.append((path, heads[path][0], *[names.index(f) + 1 for f in RAW_FIELDS]))
    # One row per file read; the caller chose these files, so the table is as small as their list.
    layout = local_rows(spark, mapping, "file_path string, _hpos bigint, " + ", ".join(f"_i_{f} int" for f in RAW_FIELDS))
    bound = lines.join(F.broadcast(layout), "file_path").where(
        (F.col("_start") != 0) | (F.col("_pos") != F.col("_hpos"))
    )
    return bound.select(
        "file_path", *[F.element_at(fields, F.col(f"_i_{f}")).alias(f) for f in RAW_FIELDS]
    )


def list_landing_day(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Direct ``.csv`` files of one arrival date: ``file_path`` (relative), ``arrival_date``, ``size_bytes``."""
    folder = day_folder(root, day)
    # The folder is listed by its file system: Spark's file readers leave out empty files.
    sizes = files.list_sizes(spark, folder)
    prefix = folder.rstrip("/")[len(root.rstrip("/")) + 1 :]
    listed = local_rows(
        spark,
        [(f"{prefix}/{name}", day, size) for name, size in sizes],
        "file_path string, arrival_date date, size_bytes bigint",
    )
    return listed.where(is_direct_csv("file_path"))
