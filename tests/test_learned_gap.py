"""Gaps learned from pauses: known mixtures are found again, and the session job uses them."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from sessionweave.operators.learned_gap import crossing, fit_two_parts, learned_inactivity_gap
from sessionweave.operators.sessionize import enrich_sessions
from sessionweave.plans import reports
from sessionweave.schema import EVENT_SCHEMA, SESSION_SCHEMA


def _score(x, n, mixture):
    share, *rest = mixture
    parts = [
        np.log(w) - np.log(sd) - 0.5 * math.log(2 * math.pi) - 0.5 * ((x - mean) / sd) ** 2
        for w, mean, sd in ((share, *rest[:2]), (1 - share, *rest[2:]))
    ]
    return float(np.logaddexp(*parts) @ n / n.sum())


@pytest.mark.parametrize("truth", [(0.8, 9.0, 1.0, 15.0, 1.2), (0.3, 10.0, 0.1, 11.0, 2.0), (0.5, 5.0, 0.4, 18.0, 0.4)])
def test_fit_is_no_worse_than_the_truth(truth):
    rng = np.random.default_rng(3)
    short = rng.random(20_000) < truth[0]
    x = np.where(short, rng.normal(truth[1], truth[2], 20_000), rng.normal(truth[3], truth[4], 20_000))
    n = np.ones(len(x))
    found = fit_two_parts(x, n)
    assert _score(x, n, found) >= _score(x, n, truth) - 1e-4
    assert np.allclose(found, truth, atol=0.15)


def test_crossing():
    assert crossing(0.5, 2.0, 1.0, 12.0, 1.0) == round(math.exp(7))
    assert crossing(0.001, 10.0, 2.0, 10.1, 0.1) is None


def test_products_share_a_mixture_when_small_and_one_value_is_no_error(spark):
    # Made-up events: one product with a pause a minute, one with a single event, one without user events.
    rows = [("d", i * 60_000, "a", "p") for i in range(50)] + [("d", 5, "b", "q"), ("d", 7, "k", "r")]
    got = {r["product"]: r for r in learned_inactivity_gap(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert {p: r["pauses"] for p, r in got.items()} == {"p": 49, "q": 0}
    assert got["p"][2:] == got["q"][2:] and got["p"]["short_mean"] < got["p"]["long_mean"]
    none = learned_inactivity_gap(spark.createDataFrame(rows[50:], EVENT_SCHEMA)).collect()
    assert [tuple(r) for r in none] == [("q", 0, *[None] * 6)]


def test_session_job_takes_a_gap_per_product(spark):
    events = [(d, t, "a", p) for d in "xy" for p in "pq" for t in (0, 100_000, 500_000)]
    gaps = spark.createDataFrame([("p", 50_000)], "product string, gap_ms bigint")
    got = enrich_sessions(
        spark.createDataFrame(events, EVENT_SCHEMA), spark.createDataFrame([], SESSION_SCHEMA), gap_minutes=10, gaps=gaps
    )
    starts = {(r["product"], r["timestamp"]): int(r["session_id"].rsplit("#")[-1]) for r in got.collect()}
    assert starts == {(p, t): t if p == "p" else 0 for p in "pq" for t in (0, 100_000, 500_000)}


def test_every_product_with_user_events_has_a_row(spark, data_dir):
    got = reports.learned_inactivity_gap_job(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert got and len({r["product"] for r in got}) == len(got)
    assert all(r["short_mean"] < r["long_mean"] and min(r["short_sd"], r["long_sd"]) >= 0.1 for r in got)
