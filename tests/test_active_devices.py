"""Active devices of date ranges from stored summaries, against counting them exactly."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sessionweave.functions.columns import event_date
from sessionweave.plans.active_devices import active_devices, add_to_daily_devices, read_daily_devices
from sessionweave.sources.tables import read_table, valid_events

FIRST = dt.date(2026, 3, 1)


def _ranges(spark, days):
    dates = [FIRST + dt.timedelta(days=i) for i in range(days)]
    return spark.createDataFrame([(a, b) for a in dates for b in dates if a <= b], "from_date date, to_date date")


def _exact(active, first, last):
    before = first - (last - first) - dt.timedelta(days=1)
    now = {d for d, day in active if first <= day <= last}
    earlier = {d for d, day in active if before <= day < first}
    return len(now), len(now & earlier), len(now | earlier)


def test_ranges_within_the_stated_error_after_late_rows(spark, data_dir, scratch):
    events = valid_events(read_table(spark, os.path.join(data_dir, "sf0.01"), "raw_events"))
    path = os.path.join(scratch, "devices")
    late = F.col("arrival_date") > F.lit(dt.date(2026, 3, 14))
    for part in (events.where(~late), events.where(late), events.where(late)):
        add_to_daily_devices(spark, part, path)
    daily = read_daily_devices(spark, path)
    assert daily.count() == daily.select("event_date").distinct().count()
    active = {tuple(r) for r in events.select("device_id", event_date()).distinct().collect()}
    got = active_devices(daily, _ranges(spark, 28)).collect()
    assert len(got) == 406
    for first, last, devices, returned in got:
        exact, back, either = _exact(active, first, last)
        assert abs(devices - exact) <= 0.05 * exact
        assert abs(returned - back) <= 0.05 * either


def test_more_devices_than_a_summary_holds(spark, scratch):
    # Made-up devices: 120,000 a day, half of them new each day.
    day = 86_400_000
    at = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    events = spark.range(360_000).select(
        F.concat(F.lit("d"), (F.col("id") % 120_000 + F.floor(F.col("id") / 120_000) * 60_000).cast("string")).alias("device_id"),
        (F.lit(at) + F.floor(F.col("id") / 120_000) * day).cast("long").alias("timestamp"),
    )
    path = os.path.join(scratch, "devices")
    add_to_daily_devices(spark, events, path)
    got = {tuple(r[:2]): r[2:] for r in active_devices(read_daily_devices(spark, path), _ranges(spark, 3)).collect()}
    devices, returned = got[(FIRST + dt.timedelta(days=1), FIRST + dt.timedelta(days=1))]
    assert abs(devices - 120_000) < 6_000 and abs(returned - 60_000) < 9_000
    assert abs(got[(FIRST, FIRST + dt.timedelta(days=2))][0] - 240_000) < 12_000


def test_ranges_without_devices(spark, scratch):
    daily = read_daily_devices(spark, os.path.join(scratch, "none"))
    backwards = spark.createDataFrame([(FIRST, FIRST), (FIRST, FIRST - dt.timedelta(days=3))], "from_date date, to_date date")
    assert sorted(tuple(r[2:]) for r in active_devices(daily, backwards).collect()) == [(0, 0), (0, 0)]
