"""Backfill across days, marker migration and engine session windows, on made-up inputs."""

from __future__ import annotations

import datetime as dt
import os
import threading
import time

import pytest
from sessionweave.plans import daily
from sessionweave.sources.sessions_table import read_session_history

MARCH_4_MIDNIGHT = 1772582400000


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _two_deliveries(scratch):
    """Made-up deliveries of two dates, and the paths of a run over them."""
    paths = {f"{name}_root": os.path.join(scratch, name) for name in ("landing", "sessions")}
    paths |= {f"{name}_path": os.path.join(scratch, name) for name in ("ledger", "quarantine")}
    for day in (5, 6):
        text = f"device_id,timestamp,event,product\nd{day},{MARCH_4_MIDNIGHT},a,p\n"
        _write(paths["landing_root"], f"year=2026/month=03/day=0{day}/e.csv", text)
    return paths


def test_the_next_delivery_is_parsed_during_a_run(spark, scratch, monkeypatch):
    begun, in_time, read = threading.Event(), [], daily.read_raw_csv

    def reading(spark, root, names, **options):
        if "day=06" in names[0]:
            begun.set()
        return read(spark, root, names, **options)

    monkeypatch.setattr(daily, "read_raw_csv", reading)
    out = daily.backfill_arrival_range(
        spark,
        first_date=dt.date(2026, 3, 5),
        last_date=dt.date(2026, 3, 6),
        before_record=lambda: in_time.append(begun.wait(30)),
        **_two_deliveries(scratch),
    )
    assert in_time == [True, True] and sorted(r["device_id"] for r in out.collect()) == ["d5", "d6"]


def test_files_parsed_ahead_are_not_read_again_after_an_interrupted_run(spark, scratch):
    paths = _two_deliveries(scratch)

    def stop():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        daily.daily_incremental_run(spark, arrival_date=dt.date(2026, 3, 6), before_record=stop, **paths)
    daily.backfill_arrival_range(spark, first_date=dt.date(2026, 3, 5), last_date=dt.date(2026, 3, 6), **paths)
    stored = read_session_history(spark, paths["sessions_root"])
    assert sorted(r["device_id"] for r in stored.collect()) == ["d5", "d6"]


def test_a_run_first_finishes_interrupted_runs_of_earlier_dates(spark, scratch):
    p = {
        "landing_root": os.path.join(scratch, "landing"),
        "sessions_root": os.path.join(scratch, "sessions"),
        "ledger_path": os.path.join(scratch, "ledger"),
        "quarantine_path": os.path.join(scratch, "quarantine"),
    }
    # Made-up deliveries: the second date's event continues the session of the first.
    for day, at in ((5, -60_000), (6, 60_000)):
        _write(p["landing_root"], f"year=2026/month=03/day={day:02d}/e.csv",
               f"device_id,timestamp,event,product\nd1,{MARCH_4_MIDNIGHT + at},a,p\n")

    def stop():
        raise RuntimeError("stopped before publishing")

    with pytest.raises(RuntimeError):
        daily.daily_incremental_run(spark, arrival_date=dt.date(2026, 3, 5), before_publish=stop, **p)
    result = daily.daily_incremental_run(spark, arrival_date=dt.date(2026, 3, 6), **p)
    assert [r["session_id"] for r in result.appended.collect()] == [f"d1#p#{MARCH_4_MIDNIGHT - 60_000}"]


def test_run_log_counts_each_run_once_and_marks_settled_ones(spark, scratch):
    landing = os.path.join(scratch, "landing")
    # Made-up deliveries: two files with an invalid row on the first date, one file on the second.
    header = "device_id,timestamp,event,product\n"
    _write(landing, "year=2026/month=03/day=05/a.csv", f"{header}d1,{MARCH_4_MIDNIGHT},a,p\n,5,a,p\n")
    _write(landing, "year=2026/month=03/day=05/b.csv", f"{header}d2,{MARCH_4_MIDNIGHT - 60_000},a,p\n")
    _write(landing, "year=2026/month=03/day=06/c.csv", f"{header}d1,{MARCH_4_MIDNIGHT + 60_000},b,p\n")
    where = dict(
        landing_root=landing,
        sessions_root=os.path.join(scratch, "sessions"),
        ledger_path=os.path.join(scratch, "ledger"),
        quarantine_path=os.path.join(scratch, "quarantine"),
    )

    def stop():
        raise RuntimeError("stopped before recording files")

    with pytest.raises(RuntimeError):
        daily.daily_incremental_run(spark, arrival_date=dt.date(2026, 3, 5), before_record=stop, **where)
    daily.daily_incremental_run(spark, arrival_date=dt.date(2026, 3, 6), **where)
    log = sorted(tuple(r) for r in daily.daily_run_log(spark, where["sessions_root"]).collect())
    assert log == [(dt.date(2026, 3, 5), 2, 2, 1, True), (dt.date(2026, 3, 6), 1, 1, 0, False)]
