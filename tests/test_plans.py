"""Plan shape: the session rule shuffles once and no job evaluates Python per row."""

from __future__ import annotations

import io
import os
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from sessionweave.operators import skew, stored
from sessionweave.operators.delivered import sliding_active_devices
from sessionweave.operators.sessionize import sessionize
from sessionweave.plans import reference_sql, reports
from sessionweave.schema import EVENT_SCHEMA

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_session_rule_has_one_exchange_without_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "DEFAULT_SAMPLE_FRACTION", 1.0)
    rows = [(f"d{i % 40}", i * 1000, "abcd"[i % 4], "p") for i in range(200)]
    text = plan_text(sessionize(spark.createDataFrame(rows, EVENT_SCHEMA)))
    exchanges = re.findall(r"^\(\d+\) Exchange", text, flags=re.M)
    assert len(exchanges) == 1
    assert "hashpartitioning(device_id" in text
    assert "Window" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_funnel_reads_once_and_joins_nothing(spark, data_dir, monkeypatch):
    monkeypatch.setattr(skew, "DEFAULT_SAMPLE_FRACTION", 1.0)
    history = spark.read.parquet(os.path.join(data_dir, "sf0.001", "session_history.parquet"))
    text = plan_text(stored.session_funnel_abc(history, min_slice_rows=10**9))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "Join" not in text


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_reports_stay_in_the_jvm(spark, data_dir, name):
    df = getattr(reports, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES)


def test_filters_reach_the_parquet_reader(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan_text(reports.sessionize_cold_job(spark, folder))
    assert "PushedFilters: [IsNotNull(device_id), Not(EqualTo(device_id,))" in text
    assert "ReadSchema: struct<device_id:string,timestamp:string,event:string,product:string>" in text
    lookback = plan_text(reports.scan_history_lookback_job(spark, folder))
    assert "EqualTo(year,2026)" in lookback


def test_sliding_windows_spread_counts_not_devices(spark):
    """Devices are counted before rows are copied into the windows that hold them."""
    minute, length, step = 60_000, 50, 20
    rows = [(f"d{i % 7}", 1772582400000 + (i * i * 37 % 900) * minute // 3) for i in range(300)]
    events = spark.createDataFrame(rows, "device_id string, timestamp bigint")
    report = sliding_active_devices(events, f"{length} minutes", f"{step} minutes")
    expected = {}
    for device, at in rows:
        start = at // (step * minute) * step * minute
        while start + length * minute > at:
            expected.setdefault(start, []).append(device)
            start -= step * minute
    got = {r["at"]: (r["devices"], r["events"]) for r in report.withColumn("at", F.unix_millis("window_start")).collect()}
    assert got == {start: (len(set(devices)), len(devices)) for start, devices in expected.items()}
    steps = re.findall(r"^\(\d+\) (\w+)", plan_text(report), flags=re.M)
    assert "HashAggregate" in steps[: steps.index("Expand")]
