"""File-based jobs on small made-up deliveries: CSV binding, daily runs, restarts, compaction."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionweave.operators import sessionize, skew
from sessionweave.plans import daily, repair
from sessionweave.sources import files
from sessionweave.sources.landing import read_raw_csv
from sessionweave.sources.sessions_table import (
    compact_session_partitions,
    read_session_history,
    replaced_files,
    write_sessions_partitioned,
)

D = dt.date(2026, 3, 4)


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _landing(root):
    # Made-up deliveries: two column orders, an all-digit device id, an empty field, a bad timestamp.
    _write(root, "year=2026/month=03/day=04/a.csv",
           "device_id,timestamp,event,product\n007,1772582400000,a,p1\ndv1,1772582460000,d,p1\n,1772582470000,a,p1\n")
    _write(root, "year=2026/month=03/day=04/b.csv",
           "product,event,timestamp,device_id\np1,b,1772582700000,dv1\np2,a,1.7E+12,dv2\n")
    _write(root, "year=2026/month=03/day=04/retry/c.csv", "device_id,timestamp,event,product\ndv9,1772582400000,a,p\n")
    _write(root, "year=2026/month=03/day=04/notes.txt", "ignored")


def test_read_raw_csv_binds_by_header(spark, scratch):
    root = os.path.join(scratch, "landing")
    _landing(root)
    got = read_raw_csv(spark, root, ["year=2026/month=03/day=04/a.csv", "year=2026/month=03/day=04/b.csv"])
    rows = Counter(tuple(r) for r in got.collect())
    assert rows == Counter({
        ("year=2026/month=03/day=04/a.csv", "007", "1772582400000", "a", "p1"): 1,
        ("year=2026/month=03/day=04/a.csv", "dv1", "1772582460000", "d", "p1"): 1,
        ("year=2026/month=03/day=04/a.csv", None, "1772582470000", "a", "p1"): 1,
        ("year=2026/month=03/day=04/b.csv", "dv1", "1772582700000", "b", "p1"): 1,
        ("year=2026/month=03/day=04/b.csv", "dv2", "1.7E+12", "a", "p2"): 1,
    })


def test_read_raw_csv_rejects_other_columns(spark, scratch):
    root = os.path.join(scratch, "landing")
    _write(root, "year=2026/month=03/day=04/x.csv", "device_id,ts,event,product\nd,1,a,p\n")
    with pytest.raises(ValueError):
        read_raw_csv(spark, root, ["year=2026/month=03/day=04/x.csv"])


def _paths(scratch):
    return {
        "landing_root": os.path.join(scratch, "landing"),
        "sessions_root": os.path.join(scratch, "sessions"),
        "ledger_path": os.path.join(scratch, "ledger"),
        "quarantine_path": os.path.join(scratch, "quarantine"),
    }


def test_missing_folders_are_empty(spark, scratch):
    result = daily.daily_incremental_run(spark, arrival_date=D, **_paths(scratch))
    assert result.appended.count() == 0
    assert not files.exists(spark, _paths(scratch)["ledger_path"])


def test_history_from_lookback_continues_sessions(spark, scratch):
    p = _paths(scratch)
    _landing(p["landing_root"])
    stored = spark.createDataFrame(
        [("dv1", 1772582340000, "a", "p1", "dv1#p1#X"), ("dv1", 1772582340000, "a", "p1", "dv1#p1#OLD")],
        "device_id string, timestamp bigint, event string, product string, session_id string",
    )
    # The first row is filed on D-1 (read); a copy filed on D itself is outside the lookback.
    write_sessions_partitioned(stored.limit(1), p["sessions_root"])
    out = daily.daily_incremental_run(spark, arrival_date=D, **p).appended
    labels = {r["event"]: r["session_id"] for r in out.where(F.col("device_id") == "dv1").collect()}
    assert labels["d"] == "dv1#p1#X"


def test_partitions_are_utc_whatever_the_session_zone(spark, scratch):
    root = os.path.join(scratch, "sessions")
    rows = spark.createDataFrame(
        [("d", 1772582399999, "a", "p", "x"), ("d", 1772582400000, "a", "p", "x")],
        "device_id string, timestamp bigint, event string, product string, session_id string",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        write_sessions_partitioned(rows, root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    days = sorted(os.listdir(os.path.join(root, "year=2026")))
    assert days == ["month=03"]
    assert sorted(os.listdir(os.path.join(root, "year=2026", "month=03"))) == ["day=03", "day=04"]


def test_compaction_keeps_every_row_in_its_folder(spark, scratch):
    root = os.path.join(scratch, "sessions")
    rows = spark.createDataFrame(
        [("d", 1772582400000 + i, "a", "p", None if i % 5 == 0 else "x") for i in range(200)] * 2,
        "device_id string, timestamp bigint, event string, product string, session_id string",
    )
    rows.repartition(20).transform(lambda df: write_sessions_partitioned(df, root, rebalance=False) or df)
    before = Counter(tuple(r) for r in read_session_history(spark, root).collect())
    n_before = len(files.list_files(spark, os.path.join(root, "year=2026/month=03/day=04")))
    compact_session_partitions(spark, root)
    after = Counter(tuple(r) for r in read_session_history(spark, root).collect())
    n_after = len(read_session_history(spark, root).inputFiles())
    assert before == after
    assert n_after < n_before
    assert len(replaced_files(spark, root)) == n_before


def test_a_stopped_compaction_changes_nothing_and_appended_rows_survive_one(spark, scratch):
    root = os.path.join(scratch, "sessions")
    schema = "device_id string, timestamp bigint, event string, product string, session_id string"
    append = lambda *ids: write_sessions_partitioned(
        spark.createDataFrame([(i, 1772582400000, "a", "p", "x") for i in ids], schema).repartition(4), root, rebalance=False
    )
    read = lambda days=None: sorted(r["device_id"] for r in read_session_history(spark, root, days).collect())
    append("a", "b", "c")
    append("d")

    def stop():
        append("late")
        assert read() == read([D]) == ["a", "b", "c", "d", "late"]
        raise RuntimeError("stopped before the switch")

    with pytest.raises(RuntimeError):
        compact_session_partitions(spark, root, before_switch=stop)
    assert read() == read([D]) == ["a", "b", "c", "d", "late"]
    compact_session_partitions(spark, root, before_switch=lambda: append("later"))
    assert read() == read([D]) == ["a", "b", "c", "d", "late", "later"]
    compact_session_partitions(spark, root)
    assert read() == read([D]) == ["a", "b", "c", "d", "late", "later"]
    assert len(read_session_history(spark, root).inputFiles()) == 1


def test_header_with_byte_order_mark(spark, scratch):
    root = os.path.join(scratch, "landing")
    _write(root, "year=2026/month=03/day=04/bom.csv", "\ufeffevent,device_id,timestamp,product\na,d,12,p\n")
    rows = read_raw_csv(spark, root, ["year=2026/month=03/day=04/bom.csv"]).collect()
    assert [tuple(r) for r in rows] == [("year=2026/month=03/day=04/bom.csv", "d", "12", "a", "p")]


def test_far_timestamps_do_not_fail_hour_reports(spark):
    from sessionweave.operators.delivered import hourly_event_counts, sliding_active_devices

    # Made-up rows: one valid 18-digit timestamp far beyond the calendar.
    rows = spark.createDataFrame(
        [("d", 999999999999999999, "a", "p"), ("d", 1772582400000, "a", "p")],
        "device_id string, timestamp bigint, event string, product string",
    )
    hours = {r["hour"] for r in hourly_event_counts(rows).collect()}
    assert None in hours and len(hours) == 2
    assert sliding_active_devices(rows).count() == 4


def test_compaction_touches_only_fragmented_folders(spark, scratch):
    root = os.path.join(scratch, "sessions")
    day3 = spark.createDataFrame(
        [("d", 1772582399000 - i, "a", "p", "x") for i in range(50)],
        "device_id string, timestamp bigint, event string, product string, session_id string",
    )
    day4 = spark.createDataFrame(
        [("d", 1772582400000 + i, "a", "p", "x") for i in range(50)],
        "device_id string, timestamp bigint, event string, product string, session_id string",
    )
    write_sessions_partitioned(day3.coalesce(1), root, rebalance=False)
    write_sessions_partitioned(day4.repartition(8), root, rebalance=False)
    untouched = sorted(files.list_files(spark, os.path.join(root, "year=2026/month=03/day=03")))
    rewritten = compact_session_partitions(spark, root)
    assert rewritten == ["year=2026/month=03/day=04"]
    assert sorted(files.list_files(spark, os.path.join(root, "year=2026/month=03/day=03"))) == untouched
    assert read_session_history(spark, root).count() == 100


def test_a_new_file_on_a_processed_date_adds_only_its_rows(spark, scratch):
    p = _paths(scratch)
    _landing(p["landing_root"])
    daily.daily_incremental_run(spark, arrival_date=D, **p)
    # Made-up late file for the same date, plus an archive the run must ignore.
    _write(p["landing_root"], "year=2026/month=03/day=04/c.csv",
           "device_id,timestamp,event,product\ndv1,1772582760000,d,p1\n")
    _write(p["landing_root"], "year=2026/month=03/day=04/d.csv.gz", "not read")
    again = daily.daily_incremental_run(spark, arrival_date=D, **p)
    rows = [(r["device_id"], r["event"], r["session_id"]) for r in again.appended.collect()]
    # The session it would join was stored under D itself, which a run of D does not read.
    assert rows == [("dv1", "d", "n/a")]
    assert again.recorded == ["year=2026/month=03/day=04/c.csv"]


def test_lookback_reads_d_minus_6_to_d_minus_1(spark, scratch):
    p = _paths(scratch)
    day_ms = 86_400_000
    midnight_d = 1772582400000
    # Made-up stored rows, one per folder: D-7, D-6, D-1 and D, each opening its own session.
    stored = spark.createDataFrame(
        [("k", midnight_d + off * day_ms + 1000, "a", "p", f"S{off}") for off in (-7, -6, -1, 0)],
        "device_id string, timestamp bigint, event string, product string, session_id string",
    )
    write_sessions_partitioned(stored, p["sessions_root"])
    got = read_session_history(spark, p["sessions_root"], daily.lookback_days(D, 6))
    assert sorted(r["session_id"] for r in got.collect()) == ["S-1", "S-6"]


@pytest.mark.parametrize("header", ["device_id,timestamp,event,product,site", "site,device_id,timestamp,event,product", "device_id,timestamp,event", "device_id,timestamp,event,event"])
def test_headers_with_other_columns_are_refused(spark, scratch, header):
    folder = os.path.join(scratch, "landing", "year=2026", "month=03", "day=05")
    os.makedirs(folder)
    with open(os.path.join(folder, "f.csv"), "w") as out:
        out.write(header + "\n" + ",".join("1" for _ in header.split(",")) + "\n")
    with pytest.raises(ValueError, match="does not name"):
        read_raw_csv(spark, os.path.join(scratch, "landing"), ["year=2026/month=03/day=05/f.csv"])


def test_repair_labels_and_refiles_rows_once(spark, scratch):
    root, t = os.path.join(scratch, "sessions"), 1772582400000
    # Made-up rows: an unlabelled event that continues a stored session, one beyond the gap, and a misfiled row.
    rows = [
        ("d", t, "a", "p", f"d#p#{t}", "04"), ("d", t + 60_000, "b", "p", None, "04"), ("d", t + 60_000, "b", "p", None, "04"),
        ("d", t + 9_000_000, "k", "p", None, "04"), ("e", t, "a", "p", "x", "05"), ("f", t + 2 * 86_400_000, "a", "p", "y", "06"),
    ]
    table = spark.createDataFrame(rows, "device_id string, timestamp bigint, event string, product string, session_id string, day string")
    table.select("*", F.lit("2026").alias("year"), F.lit("03").alias("month")).write.partitionBy("year", "month", "day").parquet(root)
    late = spark.createDataFrame([("late", t, "a", "p", "z")], table.drop("day").schema)
    done = repair.repair_session_history(spark, root, before_switch=lambda: write_sessions_partitioned(late, root))
    assert done == [dt.date(2026, 3, 4), dt.date(2026, 3, 5)]
    got = Counter((r["device_id"], r["timestamp"] - t, r["session_id"], r["day"]) for r in read_session_history(spark, root).collect())
    assert got == Counter([
        ("d", 0, f"d#p#{t}", 4), ("d", 60_000, f"d#p#{t}", 4), ("d", 60_000, f"d#p#{t}", 4), ("d", 9_000_000, "n/a", 4),
        ("e", 0, "x", 4), ("f", 2 * 86_400_000, "y", 6), ("late", 0, "z", 4),
    ])
    assert repair.repair_session_history(spark, root) == []


def test_several_tasks_write_a_busy_day(spark, scratch):
    root = os.path.join(scratch, "sessions")
    rows = spark.range(0, 400_000, numPartitions=8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("device_id"), (F.lit(1772582400000) + F.col("id")).alias("timestamp"),
        F.lit("a").alias("event"), F.lit("p").alias("product"), F.lit("n/a").alias("session_id"),
    )
    write_sessions_partitioned(rows, root)
    written = [f for f in files.list_files(spark, root) if f.endswith(".parquet")]
    assert len(written) > 1
    assert read_session_history(spark, root).count() == 400_000


def test_a_daily_run_with_few_rows_cuts_no_key_into_slices(spark, scratch, monkeypatch):
    monkeypatch.setattr(skew, "DEFAULT_SAMPLE_FRACTION", 1.0)
    cut = []
    split = sessionize.split_hot_groups

    def noted(*args, **options):
        sliced, any_split = split(*args, **options)
        cut.append(any_split)
        return sliced, any_split

    monkeypatch.setattr(sessionize, "split_hot_groups", noted)
    root = os.path.join(scratch, "landing")
    # Made-up delivery in which one device sends everything.
    lines = "".join(f"dv1,{1772582400000 + i * 1000},a,p1\n" for i in range(100))
    _write(root, "year=2026/month=03/day=04/a.csv", "device_id,timestamp,event,product\n" + lines)
    where = {k: os.path.join(scratch, k.split("_")[0]) for k in ("sessions_root", "ledger_path", "quarantine_path")}
    result = daily.daily_incremental_run(spark, landing_root=root, arrival_date=D, **where)
    assert cut == [False]
    assert {r["session_id"] for r in result.appended.collect()} == {"dv1#p1#1772582400000"}
