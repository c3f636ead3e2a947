"""The daily incremental run and the jobs built on it.

A run for arrival date ``D``:

1. lists the direct ``.csv`` files of ``D`` and drops those the ledger has recorded;
2. reads them by header name, quarantines invalid rows, types the rest;
3. reads the sessions table's folders ``D-N .. D-1`` as history;
4. labels the new rows (:mod:`sessionweave.operators.sessionize`);
5. stages the labelled rows and the quarantined rows under hidden folders,
   writes a manifest, publishes the staged files into the live folders by
   renames, records the consumed files in the ledger, and marks the manifest done.

The manifest makes the run restartable: a run that stopped after staging but
before its ledger rows were written is rolled forward by the next run (the
remaining staged files are moved, the files are recorded), never repeated, so
no row is appended twice and no file is consumed twice.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.operators.ingest import select_unprocessed_files
from sessionweave.operators.sessionize import enrich_sessions, label_sessions, rows_to_label
from sessionweave.operators.skew import ROWS_OF_A_SHORT_TASK
from sessionweave.plans.compressed_history import read_compressed_history, update_intervals
from sessionweave.schema import (
    DEFAULT_GAP_MINUTES,
    DEFAULT_LOOKBACK_DAYS,
    MS_PER_MINUTE,
    QUARANTINE_SCHEMA,
    SESSION_SCHEMA,
    STORED_SESSION_SCHEMA,
    USER_EVENTS,
)
from sessionweave.sources import files
from sessionweave.sources.landing import list_landing_day, new_work_path, read_raw_csv, relative_path
from sessionweave.sources.ledger import read_ledger, record_processed
from sessionweave.sources.sessions_table import (
    lookback_days,
    publish_staged,
    staged_targets,
    read_session_history,
    stage_sessions,
    write_sessions_partitioned,
)
from sessionweave.sources.tables import invalid_rows, valid_events

RUNS_FOLDER = "_runs"
WITHDRAWALS_FOLDER = "_withdrawals"


@dataclass
class RunResult:
    """What a daily run did: the rows it appended and the files it recorded."""

    arrival_date: dt.date
    appended: DataFrame
    recorded: list[str] = field(default_factory=list)
    published_files: list[str] = field(default_factory=list)


@dataclass
class ParsedFiles:
    """Delivery files, their rows as text, and the folder that holds these."""

    names: list[str]
    rows: DataFrame
    parsed_at: str


def _empty_sessions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STORED_SESSION_SCHEMA)


def _read_published(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    data = [p for p in paths if p.endswith(".parquet")]
    if not data:
        return _empty_sessions(spark)
    return spark.read.schema(STORED_SESSION_SCHEMA).option("basePath", root).parquet(*data)


def _manifest_path(sessions_root: str, arrival_date: dt.date, run_id: str) -> str:
    return files.join(sessions_root, RUNS_FOLDER, arrival_date.isoformat(), f"{run_id}.json")


def _write_manifest(spark: SparkSession, path: str, doc: dict) -> None:
    files.write_text(spark, path, json.dumps(doc, sort_keys=True))


def _finish(spark: SparkSession, doc: dict, manifest: str, sessions_root: str, ledger_path: str, quarantine_path: str) -> RunResult:
    """Publish a staged run and record its files; safe to repeat after a crash."""
    day = dt.date.fromisoformat(doc["arrival_date"])
    publish_staged(spark, sessions_root, doc["staging"])
    publish_staged(spark, quarantine_path, doc["quarantine_staging"])
    published = doc["published"]
    doc.update(state="published", settled_later=True)
    _write_manifest(spark, manifest, doc)
    recorded_now = read_ledger(spark, ledger_path).where(F.col("file_path").isin(doc["pending"]))
    already = {r["file_path"] for r in recorded_now.select("file_path").distinct().collect()}
    missing = [p for p in doc["pending"] if p not in already]
    record_processed(spark, ledger_path, missing, day)
    doc.update(state="done")
    _write_manifest(spark, manifest, doc)
    return RunResult(day, _read_published(spark, sessions_root, published), list(doc["pending"]), published)


def published_runs(spark: SparkSession, sessions_root: str) -> dict[str, dict]:
    """The manifests of all runs whose rows are in the sessions table, by their paths."""
    docs = {}
    for day_dir in files.list_dirs(spark, files.join(sessions_root, RUNS_FOLDER)):
        for path in files.list_files(spark, day_dir, recursive=False):
            docs[path] = json.loads(files.read_text(spark, path) or "{}")
    return {path: doc for path, doc in docs.items() if doc.get("state") in ("published", "done")}


def withdrawals(spark: SparkSession, sessions_root: str) -> dict[str, dict]:
    """The records of withdrawn deliveries, by their paths."""
    found = files.list_files(spark, files.join(sessions_root, WITHDRAWALS_FOLDER), recursive=False)
    return {path: json.loads(files.read_text(spark, path) or "{}") for path in sorted(found)}


def published_rows(spark: SparkSession, sessions_root: str) -> DataFrame:
    """All rows that daily runs appended, with the ``run_date`` of their run.

    The runs' manifests name the files that each one published, so nothing has to be
    logged a second time. A compaction leaves those files in place.
    """
    files_of_runs = [
        (path, dt.date.fromisoformat(doc["arrival_date"]))
        for doc in published_runs(spark, sessions_root).values()
        for path in doc["published"]
        if path.endswith(".parquet")
    ]
    rows = _read_published(spark, sessions_root, [path for path, _ in files_of_runs])
    if not files_of_runs:
        return rows.withColumn("run_date", F.lit(None).cast("date"))
    # One task writes files of the same name into several day folders, so the folder counts too.
    below_root = lambda path: path.removeprefix(sessions_root.rstrip("/") + "/")
    runs = spark.createDataFrame([(below_root(p), day) for p, day in files_of_runs], "_file string, run_date date")
    return rows.withColumn("_file", relative_path(sessions_root)).join(runs, "_file").drop("_file")


def daily_run_log(spark: SparkSession, sessions_root: str) -> DataFrame:
    """One row per daily run, from its manifest: what it read, appended and quarantined.

    ``settled_later`` tells that the run stopped before its files were recorded and a
    later run completed it. Rows are counted in the very files that the run published.
    """
    docs = list(published_runs(spark, sessions_root).values())
    runs = spark.createDataFrame(
        [(d["run_id"], dt.date.fromisoformat(d["arrival_date"]), len(d["pending"]), d.get("settled_later", False)) for d in docs],
        "run_id string, arrival_date date, files bigint, settled_later boolean",
    )
    for kind, name in (("published", "rows_appended"), ("quarantined", "rows_quarantined")):
        paths = [(p, d["run_id"]) for d in docs for p in d.get(kind, []) if p.endswith(".parquet")]
        if not paths:
            runs = runs.withColumn(name, F.lit(0).cast("long"))
            continue
        owners = spark.createDataFrame([(p.rsplit("/", 1)[-1], run) for p, run in paths], "_file string, run_id string")
        per_file = (
            spark.read.schema("device_id string").parquet(*[p for p, _ in paths])
            .groupBy(F.col("_metadata.file_name").alias("_file"))
            .count()
        )
        # One run's files may share a name across day folders.
        counts = per_file.join(owners.distinct(), "_file").groupBy("run_id").agg(F.sum("count").alias(name))
        runs = runs.join(counts, "run_id", "left").fillna(0, [name])
    return runs.select("arrival_date", "files", "rows_appended", "rows_quarantined", "settled_later")


def settle_interrupted_runs(
    spark: SparkSession, sessions_root: str, ledger_path: str, quarantine_path: str, arrival_date: dt.date | None = None
) -> list[RunResult]:
    """Roll forward runs that staged their output but did not finish recording it.

    With ``arrival_date``, those of that date and of earlier ones, in date order: a
    later run must see their rows.
    """
    settled = []
    days_root = files.join(sessions_root, RUNS_FOLDER)
    for day_dir in sorted(files.list_dirs(spark, days_root)):
        if arrival_date is not None and day_dir.rstrip("/").rsplit("/", 1)[-1] > arrival_date.isoformat():
            continue
        for path in files.list_files(spark, day_dir, recursive=False):
            text = files.read_text(spark, path)
            doc = json.loads(text) if text else {}
            if doc.get("state") in ("staged", "published"):
                settled.append(_finish(spark, doc, path, sessions_root, ledger_path, quarantine_path))
    return settled


def _pending_files(
    spark: SparkSession, landing_root: str, sessions_root: str, ledger_path: str, arrival_date: dt.date, listing: DataFrame | None
) -> list[str]:
    """One day's file names: the exact set that its run reads and then records."""
    day_listing = listing if listing is not None else list_landing_day(spark, landing_root, arrival_date)
    ledger = read_ledger(spark, ledger_path)
    withdrawn = {path for doc in withdrawals(spark, sessions_root).values() for path in doc["files"]}
    return sorted(
        r["file_path"]
        for r in select_unprocessed_files(day_listing, ledger, arrival_date).select("file_path").collect()
        if r["file_path"] not in withdrawn
    )


def _parse(spark: SparkSession, landing_root: str, names: list[str], parsed_at: str) -> ParsedFiles:
    return ParsedFiles(names, read_raw_csv(spark, landing_root, names, parsed_at=parsed_at), parsed_at)


def daily_incremental_run(
    spark: SparkSession,
    *,
    landing_root: str,
    sessions_root: str,
    ledger_path: str,
    quarantine_path: str,
    arrival_date: dt.date,
    listing: DataFrame | None = None,
    lookback: int = DEFAULT_LOOKBACK_DAYS,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    user_events: Iterable[str] = USER_EVENTS,
    intervals_root: str | None = None,
    before_publish: Callable[[], None] | None = None,
    before_record: Callable[[], None] | None = None,
    parsed_ahead: Future[ParsedFiles] | None = None,
) -> RunResult:
    """Process one arrival date; see the module notes. No pending file: no write at all.

    ``listing`` replaces the folder listing of the landing root when the caller
    already has it (columns ``file_path``, ``arrival_date``, ``size_bytes``).
    With ``intervals_root`` the run reads history as intervals kept there, with the same
    labels, and adds its own rows to them (:mod:`sessionweave.plans.compressed_history`).
    ``before_publish`` and ``before_record`` are called between the steps; an
    exception there stops the run exactly at that point. ``parsed_ahead`` are files parsed
    before the run (see :func:`daily_runs`), used if they are just the pending ones.
    """
    # Runs that stopped after staging are finished first; the rows of this date's count as this run's.
    finished = settle_interrupted_runs(spark, sessions_root, ledger_path, quarantine_path, arrival_date)
    settled = [r for r in finished if r.arrival_date == arrival_date]
    pending = _pending_files(spark, landing_root, sessions_root, ledger_path, arrival_date, listing)
    if not pending:
        return _combine(spark, arrival_date, settled)

    if parsed_ahead is not None and not parsed_ahead.exception() and parsed_ahead.result().names == pending:
        parsed = parsed_ahead.result()
    else:
        parsed = _parse(spark, landing_root, pending, new_work_path(spark, "raw-lines"))
    raw = parsed.rows.withColumn("arrival_date", F.lit(arrival_date))
    quarantined = invalid_rows(raw).select(*QUARANTINE_SCHEMA.names)
    run_id = f"{arrival_date.isoformat()}-{uuid.uuid4().hex[:12]}"
    quarantine_staging = files.join(quarantine_path, "_staging", run_id)
    stage_quarantined = inheritable_thread_target(spark)(
        lambda: quarantined.write.mode("append").partitionBy("arrival_date").parquet(quarantine_staging)
    )
    new_events = valid_events(raw)
    days = lookback_days(arrival_date, lookback)
    if intervals_root is None:
        history = read_session_history(spark, sessions_root, days)
    else:
        update_intervals(spark, sessions_root, intervals_root, gap_minutes=gap_minutes)
        history = read_compressed_history(spark, sessions_root, intervals_root, days, gap_minutes=gap_minutes)
    gap_ms = gap_minutes * MS_PER_MINUTE
    with ThreadPoolExecutor(1) as beside:
        # The quarantine is written while rows are labelled, whose small steps leave cores idle.
        invalid_staged = beside.submit(stage_quarantined)
        # Held, since the session rule looks at its rows several times.
        rows = rows_to_label(new_events, history, prune_history=True, reach_ms=gap_ms).persist()
        labelled = label_sessions(rows, gap_ms, user_events=user_events, min_slice_rows=ROWS_OF_A_SHORT_TASK)
        staging = stage_sessions(labelled, sessions_root, run_id)
        rows.unpersist()
        invalid_staged.result()
    manifest = _manifest_path(sessions_root, arrival_date, run_id)
    doc = {
        "run_id": run_id,
        "arrival_date": arrival_date.isoformat(),
        "pending": pending,
        "staging": staging,
        "quarantine_staging": quarantine_staging,
        "published": staged_targets(spark, sessions_root, staging),
        "quarantined": staged_targets(spark, quarantine_path, quarantine_staging),
        "settled_later": False,
        "state": "staged",
    }
    _write_manifest(spark, manifest, doc)
    if before_publish:
        before_publish()
    publish_staged(spark, sessions_root, staging)
    publish_staged(spark, quarantine_path, quarantine_staging)
    published = doc["published"]
    doc.update(state="published")
    _write_manifest(spark, manifest, doc)
    if before_record:
        before_record()
    record_processed(spark, ledger_path, pending, arrival_date)
    doc.update(state="done")
    _write_manifest(spark, manifest, doc)
    files.delete(spark, parsed.parsed_at)  # this run's own copy, no longer read
    if intervals_root is not None:
        update_intervals(spark, sessions_root, intervals_root, gap_minutes=gap_minutes)
    fresh = RunResult(arrival_date, _read_published(spark, sessions_root, published), pending, published)
    return _combine(spark, arrival_date, [*settled, fresh])


def _combine(spark: SparkSession, arrival_date: dt.date, results: list[RunResult]) -> RunResult:
    """One result for several runs of a date (a settled earlier run and this one)."""
    if not results:
        return RunResult(arrival_date, _empty_sessions(spark))
    if len(results) == 1:
        return results[0]
    appended = results[0].appended
    for r in results[1:]:
        appended = appended.unionByName(r.appended)
    recorded = sorted({f for r in results for f in r.recorded})
    published = [f for r in results for f in r.published_files]
    return RunResult(arrival_date, appended, recorded, published)


def daily_runs(
    spark: SparkSession,
    dates: Sequence[dt.date],
    *,
    landing_root: str,
    sessions_root: str,
    ledger_path: str,
    listing: DataFrame | None = None,
    **run_options,
) -> Iterator[RunResult]:
    """The daily run for each of ``dates``, one after another, each seeing what earlier ones did.

    While a date's rows are labelled, the files of the next date are parsed already. What
    its run reads is still decided when it starts.
    """
    where = {"landing_root": landing_root, "sessions_root": sessions_root, "ledger_path": ledger_path}

    def parse(day: dt.date, parsed_at: str) -> ParsedFiles:
        return _parse(spark, landing_root, _pending_files(spark, **where, arrival_date=day, listing=listing), parsed_at)

    folders = [new_work_path(spark, "raw-lines") for _ in dates]
    parsed: dict[dt.date, Future[ParsedFiles]] = {}
    with ThreadPoolExecutor(1) as beside:
        try:
            for i, day in enumerate(dates):
                for following in dates[i + 1 : i + 2]:
                    parsed[following] = beside.submit(inheritable_thread_target(spark)(parse), following, folders[i + 1])
                yield daily_incremental_run(
                    spark, **where, arrival_date=day, listing=listing, parsed_ahead=parsed.pop(day, None), **run_options
                )
        finally:
            for left in parsed.values():
                left.exception()  # waits for it
            for folder in folders:
                files.delete(spark, folder)  # made above; a run that used its own has deleted it


def backfill_arrival_range(
    spark: SparkSession,
    *,
    landing_root: str,
    sessions_root: str,
    ledger_path: str,
    quarantine_path: str,
    first_date: dt.date,
    last_date: dt.date,
    listing: DataFrame | None = None,
    **run_options,
) -> DataFrame:
    """Run the daily run for every date from ``first_date`` to ``last_date``, in order.

    Each run sees what earlier runs appended and recorded. Returns every
    appended row with ``run_date``, read from the exact files each run published.
    """
    dates = [first_date + dt.timedelta(days=k) for k in range((last_date - first_date).days + 1)]
    runs = daily_runs(
        spark,
        dates,
        landing_root=landing_root,
        sessions_root=sessions_root,
        ledger_path=ledger_path,
        quarantine_path=quarantine_path,
        listing=listing,
        **run_options,
    )
    outputs = [run.appended.withColumn("run_date", F.lit(run.arrival_date)) for run in runs]
    out = _empty_sessions(spark).withColumn("run_date", F.lit(None).cast("date"))
    for part in outputs:
        out = out.unionByName(part)
    return out


def enrich_files(
    spark: SparkSession,
    *,
    landing_root: str,
    raw_files: list[str],
    session_files: list[str],
    result_path: str,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    user_events: Iterable[str] = USER_EVENTS,
) -> DataFrame:
    """Label the given delivery files against the given stored-session files; append by date.

    Invalid rows go to the hidden ``_quarantine`` folder of ``result_path``.
    Returns what ``result_path`` holds afterwards.
    """
    parsed_at = new_work_path(spark, "raw-lines")
    raw = read_raw_csv(spark, landing_root, raw_files, parsed_at=parsed_at).withColumn("arrival_date", F.lit(None).cast("date"))
    if session_files:
        history = spark.read.schema(SESSION_SCHEMA).parquet(*session_files)
    else:
        history = spark.createDataFrame([], SESSION_SCHEMA)
    labelled = enrich_sessions(valid_events(raw), history, gap_minutes=gap_minutes, user_events=user_events)
    if raw_files:
        write_sessions_partitioned(labelled, result_path)
        invalid_rows(raw).select(*QUARANTINE_SCHEMA.names).drop("arrival_date").write.mode("append").parquet(
            files.join(result_path, "_quarantine")
        )
        files.delete(spark, parsed_at)  # this call's own copy, no longer read
    if not files.exists(spark, result_path):
        return _empty_sessions(spark)
    return spark.read.schema(STORED_SESSION_SCHEMA).parquet(result_path)

