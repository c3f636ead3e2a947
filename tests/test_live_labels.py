"""Labels of a live feed equal those of a labelling from scratch, however it is cut or stopped."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from session_model import label
from sessionweave.schema import EVENT_SCHEMA, SESSION_SCHEMA
from sessionweave.streaming.live_labels import open_sessions, start_live_labels
from test_plans import plan_text


@pytest.mark.parametrize("stop_in", [None, 2])
def test_feed_equals_the_model(spark, scratch, stop_in):
    rng = random.Random(8)
    # Made-up events in time order; events of one time stay in one delivery.
    times = sorted(rng.randrange(0, 120) * 60_000 for _ in range(400))
    rows = [(rng.choice(["d1", "d1", "d2", "d3"]), t, rng.choice("abkkk"), rng.choice("pq")) for t in times]
    feed = os.path.join(scratch, "feed")
    for first in range(0, 120, 30):
        part = [r for r in rows if first * 60_000 <= r[1] < (first + 30) * 60_000]
        spark.createDataFrame(part, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(feed)

    def stop(batch_id):
        if batch_id == stop_in:
            raise RuntimeError("stopped after writing a batch")

    out, memory = os.path.join(scratch, "out"), os.path.join(scratch, "memory")

    def run(after_batch):
        stream = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed)
        start_live_labels(
            spark, stream, output_path=out, memory_path=memory, checkpoint=os.path.join(scratch, "checkpoint"), after_batch=after_batch
        ).awaitTermination()

    if stop_in is not None:
        with pytest.raises(Exception, match="stopped after writing a batch"):
            run(stop)
    run(None)
    got = spark.read.parquet(out).select("device_id", "timestamp", "event", "product", "session_id").collect()
    new = [dict(zip(("device_id", "timestamp", "event", "product"), r), session_id=None) for r in rows]
    assert Counter(map(tuple, got)) == Counter(label(new, 300_000))
    # Only keys with an event in the last five minutes are remembered.
    remembered = spark.read.parquet(os.path.join(memory, "batch=3")).collect()
    assert all(rows[-1][1] - r["timestamp"] <= 300_000 for r in remembered)


def test_only_late_events_are_grouped_for_the_memory(spark):
    rows = [("d1", 0, "a", "p", "s1"), ("d1", 400_000, "b", "p", "s2"), ("d2", 0, "a", "p", "s3"), ("d3", 700_000, "k", "p", "n/a")]
    remembered = open_sessions(spark.createDataFrame([], SESSION_SCHEMA), spark.createDataFrame(rows, SESSION_SCHEMA))
    steps = re.findall(r"^\(\d+\) (\w+)", plan_text(remembered).split("===== Subqueries")[0], flags=re.M)
    grouped = next(i for i, step in enumerate(steps) if "Aggregate" in step)
    assert "Filter" in steps[:grouped] and "Filter" not in steps[grouped:]
    assert [tuple(r) for r in remembered.collect()] == [rows[1]]
