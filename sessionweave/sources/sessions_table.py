"""The sessions table: Parquet under ``year=YYYY/month=MM/day=DD`` folders by UTC event date.

Folder names are zero-padded strings on write and read back as integers.
Readers name the day folders they need (with ``basePath``), so a run never
lists the whole table; a missing root or folder simply contributes no rows.

A compaction puts its larger files beside the ones they replace and then writes one
small manifest under ``_compactions``. Readers go by the manifests: until one exists they
read the old files, from then on the new ones. So read the table through
``read_session_history``. Replaced files stay until someone removes them
(``replaced_files`` names them); runs' manifests may still refer to them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.functions.columns import event_date
from sessionweave.schema import STORED_SESSION_SCHEMA
from sessionweave.sources import files
from sessionweave.sources.landing import day_folder

SESSION_FIELDS = ("device_id", "timestamp", "event", "product", "session_id")

COMPACTIONS_FOLDER = "_compactions"
_COMPACTED = "compacted-"

# Shuffled bytes of session rows that one task writes. They hold several times as many rows
# as other tables' bytes do, so Spark's usual size leaves a busy day to one or two tasks.
BYTES_PER_TASK = "8MB"
_TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def read_session_history(spark: SparkSession, root: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Stored rows of the given day folders (all folders when ``days`` is None).

    ``year``, ``month``, ``day`` come from the folder names as integers. A
    missing root, missing folders or an empty list give a typed empty table.
    """
    finished = _compactions(spark, root)
    if days is None and not finished:
        if not files.exists(spark, root):
            return spark.createDataFrame([], STORED_SESSION_SCHEMA)
        # A compaction under way has no manifest yet; its files are left out by name.
        return spark.read.schema(STORED_SESSION_SCHEMA).parquet(root).where(
            ~F.startswith(F.col("_metadata.file_name"), F.lit(_COMPACTED))
        )
    folders = _day_folders(spark, root) if days is None else [day_folder("", d).strip("/") for d in sorted(set(days))]
    present = [path for folder in folders for path in _current_files(spark, root, folder, finished)]
    if not present:
        return spark.createDataFrame([], STORED_SESSION_SCHEMA)
    return spark.read.schema(STORED_SESSION_SCHEMA).option("basePath", root).parquet(*present)


def _compactions(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The files that each finished compaction replaced, relative to ``root``, by its id."""
    found = {}
    for path in files.list_files(spark, files.join(root, COMPACTIONS_FOLDER), recursive=False):
        name = path.rsplit("/", 1)[-1]
        if name.endswith(".json"):
            found[name.removesuffix(".json")] = json.loads(files.read_text(spark, path))
    return found


def _current_files(spark: SparkSession, root: str, folder: str, finished: dict[str, list[str]]) -> list[str]:
    """The data files of a day folder without replaced ones and those of unfinished compactions."""
    replaced = {path for paths in finished.values() for path in paths}
    current = []
    for path in files.list_files(spark, files.join(root, folder), recursive=False):
        name = path.rsplit("/", 1)[-1]
        pending = name.startswith(_COMPACTED) and name.split("-")[1] not in finished
        if not (name.startswith(("_", ".")) or pending or f"{folder}/{name}" in replaced):
            current.append(path)
    return current


def replaced_files(spark: SparkSession, root: str) -> list[str]:
    """Files that finished compactions replaced and no reader of the table needs."""
    return sorted(files.join(root, path) for paths in _compactions(spark, root).values() for path in paths)


def lookback_days(arrival_date: dt.date, lookback: int) -> list[dt.date]:
    """The ``lookback`` dates before ``arrival_date``; the run date itself is excluded."""
    return [arrival_date - dt.timedelta(days=k) for k in range(lookback, 0, -1)]


def with_partition_folders(df: DataFrame) -> DataFrame:
    """Zero-padded ``year``, ``month``, ``day`` strings of each row's UTC event date."""
    day = event_date("timestamp")
    return df.select(
        *SESSION_FIELDS,
        F.lpad(F.year(day).cast("string"), 4, "0").alias("year"),
        F.lpad(F.month(day).cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0").alias("day"),
    )


def write_sessions_partitioned(df: DataFrame, root: str, *, rebalance: bool = True) -> None:
    """Append session rows to ``root`` by UTC event date; never overwrites.

    ``rebalance`` lets adaptive execution cut the output into evenly sized
    tasks per date, so a busy day yields several files rather than one huge
    task, and a quiet day does not yield a file per upstream task.
    """
    out = with_partition_folders(df)
    if not rebalance:
        out.write.mode("append").partitionBy("year", "month", "day").parquet(root)
        return
    conf = df.sparkSession.conf
    usual = conf.get(_TASK_SIZE)
    conf.set(_TASK_SIZE, BYTES_PER_TASK)
    try:
        out.hint("rebalance", "year", "month", "day").write.mode("append").partitionBy("year", "month", "day").parquet(root)
    finally:
        conf.set(_TASK_SIZE, usual)


def stage_sessions(df: DataFrame, root: str, run_id: str) -> str:
    """Write a run's rows to a hidden staging folder of the table; returns that folder."""
    staging = files.join(root, "_staging", run_id)
    write_sessions_partitioned(df, staging)
    return staging


def _staged_files(spark: SparkSession, root: str, staging: str) -> list[tuple[str, str]]:
    prefix = staging.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    out = []
    for path in files.list_files(spark, staging):
        name = path.rsplit("/", 1)[-1]
        if name.startswith(("_", ".")):
            continue
        out.append((path, files.join(root, path.split(prefix, 1)[-1])))
    return out


def staged_targets(spark: SparkSession, root: str, staging: str) -> list[str]:
    """Where each staged data file will live once published."""
    return [target for _, target in _staged_files(spark, root, staging)]


def publish_staged(spark: SparkSession, root: str, staging: str) -> list[str]:
    """Move staged data files into the live day folders (metadata renames only).

    Spark names every file with its write job's id, so names never collide
    with files already in a folder. Files already moved are skipped, which makes
    a repeated call after a crash finish the move instead of duplicating rows.
    """
    moved = []
    for path, target in _staged_files(spark, root, staging):
        files.rename(spark, path, target)
        moved.append(target)
    return moved


def _day_folders(spark: SparkSession, root: str) -> list[str]:
    """Relative ``year=/month=/day=`` folders of the table (metadata listing only)."""
    out = []
    for year_dir in files.list_dirs(spark, root):
        if not year_dir.rstrip("/").rsplit("/", 1)[-1].startswith("year="):
            continue
        for month_dir in files.list_dirs(spark, year_dir):
            for day_dir in files.list_dirs(spark, month_dir):
                out.append("/".join(day_dir.rstrip("/").split("/")[-3:]))
    return sorted(out)


def compact_session_partitions(
    spark: SparkSession,
    root: str,
    *,
    days: Iterable[dt.date] | None = None,
    min_files: int = 2,
    before_switch: Callable[[], None] | None = None,
) -> list[str]:
    """Rewrite fragmented day folders into fewer, larger files, keeping every row in its folder.

    Folders are chosen from the listing alone: those of ``days`` when given,
    and only those holding at least ``min_files`` data files, so a routine
    compaction reads just the folders that need it, never the whole table.
    One Spark job rewrites the chosen folders into a hidden staging tree, with
    adaptive rebalancing sizing the files. These move beside the old ones, where readers
    pass them over until the compaction's manifest appears, by one rename for all
    folders. A stop at any point leaves the table as it was, and rows appended
    meanwhile stay. ``before_switch`` is called just before that rename; an exception
    there stops the compaction. Returns the folders rewritten.
    """
    if not files.exists(spark, root):
        return []
    wanted = None if days is None else {
        f"year={d.year:04d}/month={d.month:02d}/day={d.day:02d}" for d in days
    }
    finished = _compactions(spark, root)
    chosen = {}
    for rel in _day_folders(spark, root):
        if wanted is not None and rel not in wanted:
            continue
        data = _current_files(spark, root, rel, finished)
        if len(data) >= min_files:
            chosen[rel] = data
    if not chosen:
        return []
    table = spark.read.schema(STORED_SESSION_SCHEMA).option("basePath", root).parquet(
        *[path for data in chosen.values() for path in data]
    )
    padded = table.select(
        *SESSION_FIELDS,
        F.lpad(F.col("year").cast("string"), 4, "0").alias("year"),
        F.lpad(F.col("month").cast("string"), 2, "0").alias("month"),
        F.lpad(F.col("day").cast("string"), 2, "0").alias("day"),
    )
    replace_files(spark, root, padded, chosen, before_switch)
    return list(chosen)


def replace_files(
    spark: SparkSession,
    root: str,
    rows: DataFrame | None,
    replaced: dict[str, list[str]],
    before_switch: Callable[[], None] | None = None,
    run: str | None = None,
) -> None:
    """Put ``rows`` in place of data files, given by day folder, in one step for readers.

    ``rows`` have their folder in ``year``, ``month`` and ``day`` as padded strings; without
    any, the files just go. Fails, and changes nothing, when another rewrite has replaced one
    of the files meanwhile. ``run`` names this attempt (see :func:`is_replaced`).
    """
    run = run or uuid.uuid4().hex
    staging = files.join(root, "_staging", f"compact-{run}")
    if rows is not None:
        rows.hint("rebalance", "year", "month", "day").write.partitionBy("year", "month", "day").parquet(staging)
        for path, target in _staged_files(spark, root, staging):
            folder, name = target.rsplit("/", 1)
            files.rename(spark, path, f"{folder}/{_COMPACTED}{run}-{name}")
    names = [f"{folder}/{path.rsplit('/', 1)[-1]}" for folder, data in replaced.items() for path in data]
    manifest = files.join(root, COMPACTIONS_FOLDER, f"{run}.json")
    files.write_text(spark, f"{manifest}.new", json.dumps(names))
    if before_switch:
        before_switch()
    taken = {path for paths in _compactions(spark, root).values() for path in paths}.intersection(names)
    if taken:
        raise RuntimeError(f"another rewrite replaced {len(taken)} of the same files; run this one again")
    files.rename(spark, f"{manifest}.new", manifest)
    files.delete(spark, staging)


def is_replaced(spark: SparkSession, root: str, run: str) -> bool:
    """Whether the attempt ``run`` of :func:`replace_files` got as far as its switch."""
    return files.exists(spark, files.join(root, COMPACTIONS_FOLDER, f"{run}.json"))


def take_out_files(spark: SparkSession, root: str, paths: Iterable[str], run: str) -> None:
    """Take the rows of data files out of a partitioned table, in one step for readers.

    Where a compaction has put other files in place of these, their rows are subtracted from
    the compacted ones; that needs the replaced files still to be there.
    """
    finished = _compactions(spark, root)
    wanted: dict[str, list[str]] = {}
    for path in paths:
        folder, _, name = path.removeprefix(root.rstrip("/") + "/").rpartition("/")
        wanted.setdefault(folder, []).append(name)
    gone, merged, lost = {}, [], []
    for folder, names in wanted.items():
        current = {path.rsplit("/", 1)[-1]: path for path in _current_files(spark, root, folder, finished)}
        gone[folder] = [current[name] for name in names if name in current]
        missing = [files.join(root, folder, name) for name in names if name not in current]
        if missing:
            compacted = [path for name, path in current.items() if name.startswith(_COMPACTED)]
            gone[folder] += compacted
            merged, lost = merged + compacted, lost + missing
    rows = None
    if merged:
        read = lambda found: spark.read.schema(STORED_SESSION_SCHEMA).option("basePath", root).parquet(*found)
        rows = read(merged).exceptAll(read(lost)) if lost else read(merged)
        rows = rows.select(*SESSION_FIELDS, *[F.lpad(F.col(c).cast("string"), n, "0").alias(c) for c, n in (("year", 4), ("month", 2), ("day", 2))])
    replace_files(spark, root, rows, gone, run=run)


def data_files(spark: SparkSession, root: str, days: Iterable[dt.date]) -> dict[str, list[str]]:
    """The files that readers now see in the folders of ``days``, by folder."""
    finished = _compactions(spark, root)
    folders = [day_folder("", d).strip("/") for d in sorted(set(days))]
    return {folder: _current_files(spark, root, folder, finished) for folder in folders}


def all_data_files(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The files that readers now see in every day folder, by folder."""
    finished = _compactions(spark, root)
    return {folder: _current_files(spark, root, folder, finished) for folder in _day_folders(spark, root)}


def visible_files(spark: SparkSession, root: str, folders: Iterable[str]) -> list[str]:
    """The data files in ``folders`` of a partitioned table that no rewrite has replaced."""
    finished = _compactions(spark, root)
    return [path for folder in folders for path in _current_files(spark, root, folder, finished)]
