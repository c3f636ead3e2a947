"""The demo delivery: deterministic, increasing timestamps, consumable by the daily run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sessionweave.plans import daily
from sessionweave.sources.synthetic import land_synthetic_events, synthetic_events


def test_same_rows_for_any_partitioning(spark):
    a = synthetic_events(spark, rows=5000, devices=50, products=5, blocks=3).collect()
    b = synthetic_events(spark, rows=5000, devices=50, products=5, blocks=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_timestamps_start_at_midnight_and_rise_by_1_to_100_ms(spark):
    rows = sorted(
        (r["id"], int(r["timestamp"]))
        for r in synthetic_events(spark, rows=3000, blocks=4).select("id", "timestamp").collect()
    )
    assert rows[0][1] == int(dt.datetime(2021, 4, 13, tzinfo=dt.timezone.utc).timestamp() * 1000)
    steps = [b[1] - a[1] for a, b in zip(rows, rows[1:])]
    assert min(steps) >= 1 and max(steps) <= 100


def test_value_ranges(spark):
    df = synthetic_events(spark, rows=4000, devices=10, products=3)
    devices = {r[0] for r in df.select("device_id").distinct().collect()}
    products = {r[0] for r in df.select("product").distinct().collect()}
    events = {r[0] for r in df.select("event").distinct().collect()}
    assert devices == {f"device{i}" for i in range(1, 11)}
    assert products == {"product1", "product2", "product3"}
    assert events == set("abcdefghijk")


def test_daily_run_consumes_the_demo_delivery(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land_synthetic_events(spark, landing, rows=2000, devices=40, products=4)
    result = daily.daily_incremental_run(
        spark,
        landing_root=landing,
        sessions_root=os.path.join(scratch, "sessions"),
        ledger_path=os.path.join(scratch, "ledger"),
        quarantine_path=os.path.join(scratch, "quarantine"),
        arrival_date=dt.date(2021, 4, 14),
    )
    out = result.appended
    assert out.count() == 2000
    assert out.where(F.col("session_id").isNull()).count() == 0
    assert {r["day"] for r in out.select("day").distinct().collect()} == {13}
