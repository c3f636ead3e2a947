"""The session rule: documented scenarios, boundary cases and a randomized model check."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionweave.operators import skew
from sessionweave.operators.sessionize import enrich_sessions, label_sessions, sessionize, rows_to_label
from sessionweave.schema import EVENT_SCHEMA, SESSION_SCHEMA

from session_model import label as model_label

GAP = 5


@pytest.fixture(autouse=True)
def exact_hot_group_detection(monkeypatch):
    """Count every row when finding hot groups, so these small inputs are sliced as intended."""
    monkeypatch.setattr(skew, "DEFAULT_SAMPLE_FRACTION", 1.0)


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def stored(spark, rows):
    return spark.createDataFrame(rows, SESSION_SCHEMA)


def result(df):
    return Counter(tuple(r) for r in df.select("device_id", "timestamp", "event", "product", "session_id").collect())


NEW = [
    ("device1", 1585735200000, "a", "product1"),
    ("device2", 1585735260000, "a", "product1"),
    ("device1", 1585735230000, "b", "product2"),
    ("device1", 1585735380000, "d", "product1"),
    ("device2", 1585735561000, "a", "product1"),
    ("device3", 1585735200000, "e", "product3"),
    ("device1", 1585821630000, "a", "product1"),
]

EXPECTED_NEW_ONLY = [
    ("device1", 1585735200000, "a", "product1", "device1#product1#1585735200000"),
    ("device2", 1585735260000, "a", "product1", "device2#product1#1585735260000"),
    ("device1", 1585735230000, "b", "product2", "device1#product2#1585735230000"),
    ("device1", 1585735380000, "d", "product1", "device1#product1#1585735200000"),
    ("device2", 1585735561000, "a", "product1", "device2#product1#1585735561000"),
    ("device3", 1585735200000, "e", "product3", "n/a"),
    ("device1", 1585821630000, "a", "product1", "device1#product1#1585821630000"),
]


def test_empty(spark):
    out = enrich_sessions(events(spark, []), stored(spark, []), gap_minutes=GAP)
    assert out.count() == 0


def test_only_new_data(spark):
    out = enrich_sessions(events(spark, NEW), stored(spark, []), gap_minutes=GAP)
    assert result(out) == Counter(EXPECTED_NEW_ONLY)


def test_new_and_stored_data(spark):
    history = [
        ("device1", 1585734960000, "g", "product1", "n/a"),
        ("device2", 1585735140000, "d", "product1", "device0#product0#0"),
    ]
    out = enrich_sessions(events(spark, NEW), stored(spark, history), gap_minutes=GAP)
    expected = [
        r if r[:2] != ("device2", 1585735260000) else r[:4] + ("device0#product0#0",)
        for r in EXPECTED_NEW_ONLY
    ]
    assert result(out) == Counter(expected)


def test_service_event_does_not_extend(spark):
    rows = [
        ("device1", 1585735200000, "a", "product1"),
        ("device1", 1585735440000, "j", "product1"),
        ("device1", 1585735710000, "a", "product1"),
    ]
    out = enrich_sessions(events(spark, rows), stored(spark, []), gap_minutes=GAP)
    assert result(out) == Counter(
        [
            ("device1", 1585735200000, "a", "product1", "device1#product1#1585735200000"),
            ("device1", 1585735440000, "j", "product1", "device1#product1#1585735200000"),
            ("device1", 1585735710000, "a", "product1", "device1#product1#1585735710000"),
        ]
    )


def S(t):
    return f"k#p#{t}"


# (history as (event, ts, id)), (new as (event, ts)), expected ids in the order of new rows
EDGE_CASES = {
    "exact gap continues, one more ms splits": ([], [("a", 0), ("a", 300000), ("a", 600001)], [S(0), S(0), S(600001)]),
    "same boundary for service events": ([], [("a", 0), ("d", 300000), ("d", 300001)], [S(0), S(0), "n/a"]),
    "user events chain beyond one gap": ([], [("a", 0), ("b", 240000), ("c", 480000)], [S(0), S(0), S(0)]),
    "no backward attachment": ([], [("d", 0), ("a", 1000)], ["n/a", S(1000)]),
    "stored service event extends": ([("a", 0, "X"), ("d", 240000, "X")], [("a", 480000)], ["X"]),
    "stored n/a cuts": ([("d", 60000, "n/a")], [("a", 0), ("a", 120000)], [S(0), S(120000)]),
    "late bridge does not merge": ([("a", 0, "X"), ("a", 480000, "Y")], [("a", 240000), ("a", 540000)], ["X", "Y"]),
    "stored id overrides open one": ([("a", 60000, "Y")], [("a", 0), ("d", 120000)], [S(0), "Y"]),
    "history with null id is new": ([("a", 0, None)], [], [S(0)]),
    "tie: user before service": ([], [("d", 0), ("a", 0)], [S(0), S(0)]),
    "duplicates survive": ([], [("a", 0), ("a", 0)], [S(0), S(0)]),
    "history is not emitted": ([("a", 0, "X")], [], []),
    "service event joins stored session": ([("a", 0, "X")], [("d", 60000)], ["X"]),
    "tie: stored n/a, stored id, new row": ([("d", 0, "n/a"), ("a", 0, "X")], [("d", 0)], ["X"]),
}


@pytest.mark.parametrize("name", list(EDGE_CASES))
def test_edge_cases(spark, name):
    hist, new, expected = EDGE_CASES[name]
    h = stored(spark, [("k", ts, ev, "p", sid) for ev, ts, sid in hist])
    n = events(spark, [("k", ts, ev, "p") for ev, ts in new])
    out = enrich_sessions(n, h, gap_minutes=GAP)
    got = Counter(r["session_id"] for r in out.collect())
    assert got == Counter(expected)
    if name == "history with null id is new":
        assert out.count() == 1


def _random_rows(seed, n_keys, n_rows, hot_share):
    rng = random.Random(seed)
    rows = []
    for i in range(n_rows):
        if rng.random() < hot_share:
            key = ("hot", "p1")
        else:
            k = rng.randrange(n_keys)
            key = (f"d{k % 17}", f"p{k % 3}")
        ts = rng.randrange(0, 3_000_000) // rng.choice([1, 1000, 60000]) * rng.choice([1, 1000, 60000])
        ev = rng.choice("abcdeffghij")
        r = rng.random()
        if r < 0.55:
            sid = None
        elif r < 0.65:
            sid = "n/a"
        elif r < 0.7:
            sid = None
        else:
            sid = f"stored{rng.randrange(20)}"
        rows.append({"device_id": key[0], "product": key[1], "timestamp": ts, "event": ev, "session_id": sid})
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_against_model_with_slicing(spark, seed):
    rows = _random_rows(seed, n_keys=40, n_rows=3000, hot_share=0.4)
    df = spark.createDataFrame(
        [(r["device_id"], r["timestamp"], r["event"], r["product"], r["session_id"]) for r in rows],
        SESSION_SCHEMA,
    )
    gap = 120_000
    expected = Counter(model_label(rows, gap))
    # min_slice_rows=1 forces the hot key (and other large keys) to be cut into slices.
    sliced = Counter(tuple(r) for r in label_sessions(df, gap, min_slice_rows=1).collect())
    assert sliced == expected
    whole = Counter(tuple(r) for r in label_sessions(df, gap, min_slice_rows=10**9).collect())
    assert whole == expected


def test_slicing_actually_splits(spark):
    rows = [("hot", t * 1000, "a" if t % 7 else "d", "p") for t in range(2000)]
    rows += [(f"d{i}", i, "a", "p") for i in range(50)]
    df = events(spark, rows).withColumn("session_id", F.lit(None).cast("string"))
    from sessionweave.operators.skew import split_hot_groups

    sliced, any_split = split_hot_groups(df, ["device_id", "product"], min_slice_rows=1)
    assert any_split
    per_key = sliced.groupBy("device_id").agg(F.countDistinct("_slice").alias("n")).collect()
    slices = {r["device_id"]: r["n"] for r in per_key}
    assert slices["hot"] > 4
    assert all(v == 1 for k, v in slices.items() if k != "hot")


def test_sessionize_passes_extra_columns(spark):
    df = events(spark, [("k", 0, "a", "p"), ("k", 10, "d", "p")]).withColumn("source", F.lit("raw"))
    out = sessionize(df, gap_minutes=GAP).collect()
    assert {r["source"] for r in out} == {"raw"}
    assert {r["session_id"] for r in out} == {"k#p#0"}


def test_several_gaps_in_one_pass_match_single_gap_runs(spark):
    from sessionweave.operators.sessionize import label_sessions_by_gap

    rows = _random_rows(7, n_keys=30, n_rows=2500, hot_share=0.3)
    df = spark.createDataFrame(
        [(r["device_id"], r["timestamp"], r["event"], r["product"], r["session_id"]) for r in rows],
        SESSION_SCHEMA,
    )
    gaps = {"g1": 60_000, "g2": 120_000, "g3": 900_000}
    for slice_rows in (1, 10**9):
        multi = label_sessions_by_gap(df, gaps, min_slice_rows=slice_rows).collect()
        for name, gap in gaps.items():
            got = Counter((r["device_id"], r["timestamp"], r["event"], r["product"], r[name]) for r in multi)
            assert got == Counter(model_label(rows, gap)), (name, slice_rows)


def test_pruning_history_keeps_labels(spark):
    rows = _random_rows(11, n_keys=40, n_rows=2000, hot_share=0.2)
    new = [r for r in rows if r["session_id"] is None and r["timestamp"] % 3 == 0]
    hist = [r for r in rows if not (r["session_id"] is None and r["timestamp"] % 3 == 0)]
    def to_df(rs, schema):
        return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rs], schema)

    new_df = to_df(new, EVENT_SCHEMA)
    hist_df = to_df(hist, SESSION_SCHEMA)
    whole = result(enrich_sessions(new_df, hist_df, gap_minutes=2))
    pruned = result(enrich_sessions(new_df, hist_df, gap_minutes=2, prune_history=True))
    assert whole == pruned


def test_stored_rows_far_from_new_ones_are_not_looked_at(spark):
    hour = 3_600_000
    new = spark.createDataFrame([("d1", 10 * hour + 1000, "a", "p")], EVENT_SCHEMA)
    at = {"long before": 7 * hour, "just before": 10 * hour - 1000, "after": 12 * hour}
    stored_rows = [("d1", ts, "a", "p", name) for name, ts in at.items()] + [("d2", 10 * hour, "a", "p", "other key")]
    hist = spark.createDataFrame(stored_rows, SESSION_SCHEMA)
    kept = rows_to_label(new, hist, prune_history=True, reach_ms=120_000).collect()
    assert {r["session_id"] for r in kept} == {None, "just before"}


def test_sampled_hot_group_detection_keeps_labels(spark, monkeypatch):
    monkeypatch.setattr(skew, "DEFAULT_SAMPLE_FRACTION", 0.3)
    rows = _random_rows(5, n_keys=40, n_rows=3000, hot_share=0.4)
    df = spark.createDataFrame(
        [(r["device_id"], r["timestamp"], r["event"], r["product"], r["session_id"]) for r in rows],
        SESSION_SCHEMA,
    )
    sliced, any_split = skew.split_hot_groups(df, ["device_id", "product"], min_slice_rows=1)
    assert any_split
    got = Counter(tuple(r) for r in label_sessions(df, 120_000, min_slice_rows=1).collect())
    assert got == Counter(model_label(rows, 120_000))
