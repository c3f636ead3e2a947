"""Ordered operators give the same answer whether hot groups are sliced or not."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionweave.operators import delivered, skew, stored
from sessionweave.sources.tables import read_table, valid_events


@pytest.fixture(autouse=True)
def exact_hot_group_detection(monkeypatch):
    """Count every row when finding hot groups, so these small inputs are sliced as intended."""
    monkeypatch.setattr(skew, "DEFAULT_SAMPLE_FRACTION", 1.0)


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return valid_events(read_table(spark, folder, "raw_events")), read_table(spark, folder, "session_history")


@pytest.mark.parametrize(
    "op",
    ["session_event_sequences", "common_event_trigrams", "session_funnel_abc"],
)
def test_stored_session_operators(tables, op):
    _, history = tables
    fn = getattr(stored, op)
    assert _rows(fn(history, min_slice_rows=1)) == _rows(fn(history, min_slice_rows=10**9))


@pytest.mark.parametrize("op", ["inter_event_gap_histogram", "product_switches"])
def test_delivered_operators(tables, op):
    events, _ = tables
    fn = getattr(delivered, op)
    assert _rows(fn(events, min_slice_rows=1)) == _rows(fn(events, min_slice_rows=10**9))


def test_enrich_sessions_sliced_equals_whole_on_irregular_tables(spark, data_dir):
    from sessionweave.operators.sessionize import enrich_sessions

    folder = os.path.join(data_dir, "odd")
    events = valid_events(read_table(spark, folder, "raw_events"))
    history = read_table(spark, folder, "session_history")
    sliced = enrich_sessions(events, history, min_slice_rows=1)
    whole = enrich_sessions(events, history, min_slice_rows=10**9)
    assert _rows(sliced) == _rows(whole)


def test_slices_stay_even_when_some_timestamps_are_in_seconds(spark):
    # A made-up device with 20,000 rows in milliseconds and a few that were written in seconds.
    rows = spark.range(20_000).selectExpr(
        "'d' AS device_id", "'p' AS product", "IF(id % 2000 = 0, 1772532000, 1772532000000 + id * 1000) AS timestamp"
    )
    sliced, any_split = skew.split_hot_groups(rows, ["device_id", "product"], min_slice_rows=1)
    sizes = [r["count"] for r in sliced.groupBy("_slice").count().collect()]
    target = 20_000 / (2 * skew.shuffle_partitions(rows))
    assert any_split and sum(sizes) == 20_000 and max(sizes) <= 2 * target
    spans = sliced.groupBy("_slice").agg(F.min("timestamp"), F.max("timestamp")).orderBy("_slice").collect()
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))


def test_funnel_of_one_huge_session_follows_its_steps_across_slices(spark):
    # Made-up session of 9,000 rows: its only a, b and c lie in different slices, in or out of order.
    def steps_of(at):
        codes = F.create_map(*[F.lit(v) for pair in at.items() for v in pair])
        rows = spark.range(9_000).select(
            F.lit("s").alias("session_id"), F.lit("d").alias("device_id"), F.lit("p").alias("product"),
            F.col("id").alias("timestamp"), F.coalesce(codes[F.col("id").cast("int")], F.lit("d")).alias("event"),
        )
        return tuple(stored.session_funnel_abc(rows).first())

    assert steps_of({100: "a", 4_000: "b", 8_000: "c"}) == ("p", 1, 1, 1, 1)
    assert steps_of({100: "c", 4_000: "a", 8_000: "b"}) == ("p", 1, 1, 1, 0)
    assert steps_of({100: "b", 4_000: "a", 8_000: "c"}) == ("p", 1, 1, 0, 0)
    assert steps_of({100: "b", 4_000: "c"}) == ("p", 1, 0, 0, 0)


def test_reported_slices_cover_hot_keys_within_their_bounds(spark):
    # A made-up hot device; one timestamp alone holds 1,500 of its rows.
    hot = spark.range(6_000).selectExpr("'hot' AS device_id", "IF(id BETWEEN 2000 AND 3499, 2000, id) AS timestamp")
    rest = spark.range(4_000).selectExpr("concat('d', id % 200) AS device_id", "id AS timestamp")
    slices = skew.hot_group_slices(hot.unionByName(rest), ["device_id"], share=0.01).orderBy("slice").collect()
    target = 100
    assert {r["device_id"] for r in slices} == {"hot"}
    assert [r["slice"] for r in slices] == list(range(1, len(slices) + 1))
    assert sum(r["rows"] for r in slices) == 6_000 and len(slices) <= 2 * 6_000 / target + 1
    assert all(r["rows"] <= 2 * target or r["first_ts"] == r["last_ts"] for r in slices)
    assert all(a["last_ts"] < b["first_ts"] for a, b in zip(slices, slices[1:]))
