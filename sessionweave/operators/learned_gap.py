"""An inactivity gap per product, learned from the pauses between user events.

Pauses within a session are short, those between sessions long. On a log scale both kinds are
close to normal, so a mixture of two normal distributions is fitted to each product's pauses;
the gap is the pause from which "between sessions" is the likelier kind.

Spark reduces the pauses to one histogram per product: 100 bins per unit of ``ln(ms)``, a few
thousand at most whatever the number of events. Only histograms reach Python. Bins are a tenth
of the smallest spread allowed, so they cost next to nothing in precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.operators.sessionize import previous_user_event
from sessionweave.schema import USER_EVENTS

BINS_PER_UNIT = 100
SMALLEST_SPREAD = 0.1
# Products with fewer pauses take the mixture of all products.
FEWEST_PAUSES = 1000

_MIXTURE = "short_share double, short_mean double, short_sd double, long_mean double, long_sd double, gap_ms bigint"


def _log_densities(x: np.ndarray, share: np.ndarray, mean: np.ndarray, sd: np.ndarray) -> np.ndarray:
    """Weighted log densities, by start, part and bin."""
    z = (x - mean[..., None]) / sd[..., None]
    return np.log(np.maximum(share, 1e-300))[..., None] - np.log(sd)[..., None] - 0.5 * math.log(2 * math.pi) - 0.5 * z * z


def _improve(x, n, share, mean, sd, rounds: int):
    """Expectation-maximisation from several starts at once; also returns mean log-likelihoods."""
    best = None
    for _ in range(rounds):
        parts = _log_densities(x, share, mean, sd)
        whole = np.logaddexp(parts[:, 0], parts[:, 1])
        score = whole @ n / n.sum()
        if best is not None and np.max(score - best) < 1e-9:
            break
        best = score
        held = np.exp(parts - whole[:, None]) * n
        mass = np.maximum(held.sum(axis=2), 1e-12)
        share = mass / mass.sum(axis=1, keepdims=True)
        mean = held @ x / mass
        spread = (held * (x - mean[..., None]) ** 2).sum(axis=2) / mass
        sd = np.maximum(np.sqrt(spread), SMALLEST_SPREAD)
    whole = np.logaddexp(*np.moveaxis(_log_densities(x, share, mean, sd), 1, 0))
    return share, mean, sd, whole @ n / n.sum()


def fit_two_parts(x: np.ndarray, n: np.ndarray) -> tuple[float, float, float, float, float]:
    """The likeliest mixture for values ``x`` seen ``n`` times: short share, mean, sd, long mean, sd.

    Such a fit can end in a poor local optimum. It starts from two halves cut at many places and
    from a narrow part at many places beside a wide one, and goes on with the best.
    """
    x, n = np.asarray(x, float), np.asarray(n, float)
    centre = np.average(x, weights=n)
    wide = max(math.sqrt(np.average((x - centre) ** 2, weights=n)), SMALLEST_SPREAD)
    order = np.argsort(x)
    at = np.searchsorted(np.cumsum(n[order]), np.linspace(0.01, 0.99, 25) * n.sum())
    places = np.unique(np.concatenate([x[order][at], np.linspace(x.min(), x.max(), 25)]))
    starts = []
    for place in places:
        low = x <= place
        if 0 < low.sum() < len(x):
            halves = [(n[m].sum() / n.sum(), np.average(x[m], weights=n[m]), wide / 2) for m in (low, ~low)]
            starts.append(halves)
        starts.append([(0.2, place, SMALLEST_SPREAD), (0.8, centre, wide)])
    share, mean, sd = np.moveaxis(np.array(starts, float), 2, 0)
    share, mean, sd, score = _improve(x, n, share, mean, np.maximum(sd, SMALLEST_SPREAD), 60)
    top = np.argsort(-score)[:8]
    share, mean, sd, score = _improve(x, n, share[top], mean[top], sd[top], 3000)
    i = int(np.argmax(score))
    short, long = np.argsort(mean[i], kind="stable")
    apart = max(mean[i, long], np.nextafter(mean[i, short], np.inf))
    return share[i, short], mean[i, short], sd[i, short], apart, sd[i, long]


def crossing(share: float, short_mean: float, short_sd: float, long_mean: float, long_sd: float) -> int | None:
    """The pause in ms between both means where either kind is as likely; None where one always wins."""

    def lead(x: float) -> float:
        parts = _log_densities(
            np.array([x]), np.array([share, 1 - share]), np.array([short_mean, long_mean]), np.array([short_sd, long_sd])
        )
        return float(parts[0, 0] - parts[1, 0])

    low, high = short_mean, long_mean
    if not lead(low) > 0 > lead(high):
        return None
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if lead(middle) > 0 else (low, middle)
    return round(math.exp((low + high) / 2))


def _fit_histogram(bins: pd.DataFrame) -> pd.DataFrame:
    mixture = fit_two_parts(bins["x"].to_numpy(), bins["n"].to_numpy())
    row = [bins["product"].iloc[0], *mixture, crossing(*mixture)]
    names = ["product", *[field.split()[0] for field in _MIXTURE.split(", ")]]
    return pd.DataFrame([row], columns=names).astype({"gap_ms": "Int64"})


def learned_inactivity_gap(
    events: DataFrame, *, user_events: Iterable[str] = USER_EVENTS, fewest_pauses: int = FEWEST_PAUSES
) -> DataFrame:
    """Per product with user events: its pauses, the mixture fitted to them, and the gap.

    A pause is a difference above 0 between consecutive user events of a key. Means and
    spreads are of ``ln(ms)``. Without any pause in the whole table all but the count is null.
    """
    pause = F.col("timestamp") - F.col("previous_ts")
    users = previous_user_event(events.select("device_id", "product", "timestamp", "event"), user_events=user_events)
    logs = F.when(pause > 0, F.log(pause.cast("double")))
    bins = (
        users.where("is_user")
        .select("product", logs.alias("x"))
        .groupBy("product", F.floor(F.col("x") * BINS_PER_UNIT).alias("bin"))
        .agg(F.count("x").alias("n"), F.sum("x").alias("total"))
        .checkpoint()
    )
    products = bins.groupBy("product").agg(F.sum("n").alias("pauses"))
    large = products.where(F.col("pauses") >= fewest_pauses).select("product")
    everything = bins.groupBy("bin").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    histogram = lambda df, product: df.where("n > 0").select(product, (F.col("total") / F.col("n")).alias("x"), "n")
    fit = lambda df: df.groupBy("product").applyInPandas(_fit_histogram, f"product string, {_MIXTURE}")
    own = fit(histogram(bins.join(large, "product", "left_semi"), F.col("product")))
    shared = fit(histogram(everything, F.lit("").alias("product"))).drop("product")  # one row at most
    small = products.join(large, "product", "left_anti").join(F.broadcast(shared), how="left")
    return products.join(own, "product").unionByName(small)
