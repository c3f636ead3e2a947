"""Approximate reports and the session sampler, against brute force on the small tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from sessionweave.plans import reference_sql, reports

SCALES = ("sf0.001", "odd")


def _con(folder):
    con = duckdb.connect()
    for t in ("raw_events", "session_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_devices_within_five_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r[0]: r[1] for r in reports.approx_distinct_devices_by_day_job(spark, folder).collect()}
    exact = dict(_con(folder).sql(
        f"WITH {reference_sql._EVENTS} SELECT {reference_sql._DAY.format('ts')}, count(DISTINCT device_id) "
        "FROM events GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_keys_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    counts = dict(
        ((d, p), n)
        for d, p, n in _con(folder).sql(
            f"WITH {reference_sql._EVENTS} SELECT device_id, product, count(*) FROM events GROUP BY ALL"
        ).fetchall()
    )
    total = sum(counts.values())
    got = {(r[0], r[1]): r[2] for r in reports.approx_heavy_keys_job(spark, folder).collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total for k in got)
    assert all(abs(got[k] - counts[k]) <= 0.005 * total for k in got)


@pytest.mark.parametrize("scale", SCALES)
def test_duration_quantiles_positions(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    durations = defaultdict(list)
    for product, dur in _con(folder).sql(
        "SELECT product, max(timestamp) - min(timestamp) FROM session_history "
        "WHERE session_id IS NOT NULL AND session_id <> 'n/a' GROUP BY session_id, device_id, product"
    ).fetchall():
        durations[product].append(dur)
    rows = reports.approx_session_duration_quantiles_job(spark, folder).collect()
    assert {r["product"] for r in rows} == set(durations)
    for r in rows:
        values = sorted(durations[r["product"]])
        n = len(values)
        assert r["sessions"] == n
        for q, got in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"]), (0.99, r["p99_ms"])):
            target = math.ceil(q * n)
            assert any(values[i - 1] == got for i in range(1, n + 1) if abs(i - target) <= 0.01 * n)


def test_sample_sessions_whole_and_seeded(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = _con(folder)
    sizes = Counter(
        dict(
            ((s, d, p), n)
            for s, d, p, n in con.sql(
                "SELECT session_id, device_id, product, count(*) FROM session_history "
                "WHERE session_id IS NOT NULL AND session_id <> 'n/a' GROUP BY ALL"
            ).fetchall()
        )
    )
    f = 0.01
    first = reports.sample_sessions_job(spark, folder, fraction=f, seed=5).collect()
    again = reports.sample_sessions_job(spark, folder, fraction=f, seed=5).collect()
    other = reports.sample_sessions_job(spark, folder, fraction=f, seed=6).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    chosen = Counter((r["session_id"], r["device_id"], r["product"]) for r in first)
    assert all(sizes[k] == n for k, n in chosen.items())
    n = len(sizes)
    assert abs(len(chosen) - f * n) <= 4 * math.sqrt(n * f * (1 - f))
    assert Counter(map(tuple, first)) != Counter(map(tuple, other))
