"""URL filtering by site rules and a ratio of character language models.

Two variable-order Markov models over characters, one of accepted and one of
rejected URLs, say how likely each character is after the ones before it. The mean
difference of their log-likelihoods over a URL is its score, and a cutoff between
them is calibrated on URLs held out of training.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.llm.tables import broadcast_if_small, checkpointed

#: Characters of context. URLs are folded to 26 letters, one digit and 10 signs, so
#: that at most 38 ** (ORDER + 1) different runs of characters exist.
ORDER = 3
START = "^"

#: Of each this many labelled URLs, one is held out to calibrate the cutoff.
HELD_OUT_PART = 5
#: Share of accepted held-out URLs that the cutoff may reject.
FALSE_REJECTION = 0.002


class SiteRule(NamedTuple):
    """A rule for a host with its subdomains, and paths that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)

#: Words in host names that mark a URL as rejected when no better labels exist.
JUNK_WORDS = ("casino", "pills", "bets", "adult", "spam", "ads-", "poker", "viagra", "porn", "xxx")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path up to the query or fragment; empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[SiteRule] = SITE_RULES) -> Column:
    """The longest rule that fits, as (name, verdict); null if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _folded(url: Column) -> Column:
    """Lower case without scheme; digits become ``0`` and rare signs ``~``; starts padded."""
    rest = F.regexp_replace(F.lower(url), r"^[a-z]+://", "")
    plain = F.regexp_replace(F.regexp_replace(rest, r"[0-9]", "0"), r"[^a-z0./?=&#_%:-]", "~")
    return F.concat(F.lit(START * ORDER), plain)


def _runs(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character of a URL: the character after its context, as ``run``."""
    last = F.length("_folded") - ORDER
    return urls.select(*keep, "_folded", F.explode(F.filter(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: i <= last)).alias("_i")).select(
        *keep, F.substr("_folded", F.col("_i"), F.lit(ORDER + 1)).alias("run")
    )


def log_ratios(runs: DataFrame) -> DataFrame:
    """``ratio`` per ``run``: log-probability of its last character if accepted, less that if rejected.

    ``runs`` counts each run of characters among ``accepted`` and ``rejected`` training
    URLs. Orders from none to the full context are mixed: each order's counts are
    topped up by its shorter context's estimate, with as much weight as the context has
    different successors (Witten-Bell smoothing).
    """
    models = ("accepted", "rejected")
    table = runs
    estimates = {m: F.lit(1.0 / 38) for m in models}
    for order in range(ORDER + 1):
        tail = F.right("run", F.lit(order + 1))
        context = F.substr(tail, F.lit(1), F.lit(order))
        table = table.withColumn("_tail", tail).withColumn("_context", context)
        by_tail, by_context = Window.partitionBy("_tail"), Window.partitionBy("_context")
        for m in models:
            table = table.withColumn(f"_n_{m}", F.sum(m).over(by_tail))
        # A tail occurs in several longer runs; count it once as a successor of its context.
        table = table.withColumn("_once", F.row_number().over(by_tail.orderBy("run")) == 1)
        for m in models:
            total = F.sum(m).over(by_context)
            kinds = F.sum(F.when(F.col("_once") & (F.col(f"_n_{m}") > 0), 1).otherwise(0)).over(by_context)
            table = table.withColumn(f"_t_{m}", total).withColumn(f"_k_{m}", kinds)
            mixed = (F.col(f"_n_{m}") + F.col(f"_k_{m}") * estimates[m]) / (F.col(f"_t_{m}") + F.col(f"_k_{m}"))
            table = table.withColumn(f"_p{order}_{m}", F.when(F.col(f"_t_{m}") > 0, mixed).otherwise(estimates[m]))
            estimates[m] = F.col(f"_p{order}_{m}")
    return table.select("run", (F.log(estimates["accepted"]) - F.log(estimates["rejected"])).alias("ratio"))


def judge_urls(urls: DataFrame, *, url: str, label: Column, ruled: Column) -> DataFrame:
    """Add ``verdict`` (``allow`` or ``block``) and ``score`` to ``urls``.

    ``ruled`` is the verdict of a site rule, which stands, or null. The models decide on
    the rest: they learn from ``label``, true for accepted and false for rejected URLs,
    else null. ``score`` is the mean log-likelihood difference per character; URLs below
    the cutoff are blocked. The cutoff is at most 0, and low enough to spare all but
    ``FALSE_REJECTION`` of the accepted held-out URLs. A null or empty URL has no score
    and is allowed, as is every URL when training URLs of either kind are missing.
    """
    # Equal URLs are scored once, so that a URL that fills the table stays one row.
    distinct = (
        urls.where(F.length(url) > 0)
        .groupBy(F.col(url).alias("_url"))
        .agg(F.max(label).alias("_label"))
        .withColumn("_folded", _folded(F.col("_url")))
        .withColumn("_held", F.pmod(F.xxhash64("_url"), F.lit(HELD_OUT_PART)) == 0)
    )
    train = ~F.col("_held")
    counts = (
        _runs(distinct, "_label", "_held")
        .groupBy("run")
        .agg(
            F.count_if(train & F.col("_label")).alias("accepted"),
            F.count_if(train & ~F.col("_label")).alias("rejected"),
        )
    )
    ratios = checkpointed(log_ratios(counts))
    scored = checkpointed(
        _runs(distinct, "_url", "_label", "_held")
        .join(broadcast_if_small(ratios), "run")
        .groupBy("_url", "_label", "_held")
        .agg(F.avg("ratio").alias("score"))
    )
    accepted, rejected = F.count_if(F.col("_label")), F.count_if(~F.col("_label"))
    lowest = F.percentile_approx(F.when(F.col("_held") & F.col("_label"), F.col("score")), FALSE_REJECTION, 10_000)
    cutoff = scored.agg(F.when((accepted > 0) & (rejected > 0), F.least(F.lit(0.0), lowest)).alias("_cutoff"))
    below = F.coalesce(F.col("score") < F.col("_cutoff"), F.lit(False))
    return (
        urls.withColumn("_ruled", ruled)
        .drop("verdict", "score")
        .join(scored.select(F.col("_url").alias("_scored"), "score"), F.col(url) == F.col("_scored"), "left")
        .join(F.broadcast(cutoff))
        .withColumn("verdict", F.coalesce("_ruled", F.when(below, "block").otherwise("allow")))
        .drop("_ruled", "_scored", "_cutoff")
    )
