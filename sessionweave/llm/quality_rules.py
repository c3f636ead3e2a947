"""Quality rules whose cutoffs carry a guarantee.

Each rule rejects documents with a metric above a cutoff. Cutoffs are chosen per
stratum from labelled documents, such that good documents are rejected at most at
a stated rate, with a stated confidence:

* A cutoff is accepted when as few rejected good documents as were seen would be
  improbable under a higher rate (exact binomial tail).
* Cutoffs are tried from lenient to strict and the first failure ends the search,
  which needs no correction within a rule.
* The allowed rate is shared among the rules, and the error probability among all
  rules and strata, so that both hold for the rules together.

A stratum with too few labelled documents gets no cutoff and rejects nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.llm.tables import broadcast_if_small

FALSE_REJECTION = 0.01
ERROR = 0.05

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

#: The columns that text_counts adds, in place of any of the same name.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Rules by name: the metric over the counts below, and its cutoffs from lenient to strict.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols_per_word": ("n_symbols / n_words", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02)),
    "repeated_line_share": ("n_dup_lines / n_lines", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05)),
    "repeated_word_share": ("n_repeat_words / n_words", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05)),
    "mean_word_chars": ("word_chars / n_words", (40.0, 25.0, 18.0, 14.0, 12.0, 10.0, 9.0, 8.0)),
}


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (words in five-word windows found twice or more, the first
    included). Words end at ASCII white space. A null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(F.translate(body, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    keep = [F.col(f"`{c}`") for c in docs.columns if c not in COUNTS]
    read = docs.select(
        *keep,
        words.alias("_words"),
        lines.alias("_lines"),
        F.length(F.translate(body, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    word = F.col("_words")
    hashed = F.transform(
        F.slice(word, 1, F.greatest(F.size(word) - (WINDOW_WORDS - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*[F.get(word, i + k) for k in range(WINDOW_WORDS)]),
    )
    windows = read.select("*", hashed.alias("_windows"))
    placed = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    found = windows.select("*", placed.alias("_placed"))
    neighbours = F.col("_placed")
    starts = F.array_sort(
        F.transform(
            F.filter(
                F.transform(
                    neighbours,
                    lambda x, i: F.when(
                        ((i > 0) & (F.get(neighbours, i - 1)["h"] == x["h"])) | (F.get(neighbours, i + 1)["h"] == x["h"]),
                        x["i"],
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
            lambda i: i.cast("long"),
        )
    )
    covered = F.aggregate(
        F.col("_starts"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW_WORDS).cast("long").alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW_WORDS), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )
    return found.select("*", starts.alias("_starts")).select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _log_tail(rejected: Column, good: Column, rate: float) -> Column:
    """Log of the probability of ``rejected`` or fewer among ``good`` documents at ``rate``."""
    odds = math.log(rate / (1 - rate))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log(good - i + 1) - F.log(i) + F.lit(odds)
        low, high = F.least(term, state["total"]), F.greatest(term, state["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    first = good * F.lit(math.log1p(-rate))
    return F.aggregate(
        F.filter(F.sequence(F.lit(0).cast("long"), rejected), lambda i: i > 0),
        F.struct(first.alias("term"), first.alias("total")),
        add,
        lambda state: state["total"],
    )


def _metrics() -> Column:
    """The metrics of a document as an array of (rule, metric); null where it has no words."""
    return F.array(
        *[F.struct(F.lit(name).alias("rule"), F.expr(f"try_divide({metric.replace(' / ', ', ')})").alias("metric")) for name, (metric, _) in RULES.items()]
    )


def fit_cutoffs(
    labelled: DataFrame, *, stratum: str, good: str, false_rejection: float = FALSE_REJECTION, error: float = ERROR
) -> DataFrame:
    """One row per stratum and rule with its strictest safe ``cutoff`` (absent where none is safe).

    ``labelled`` has the columns of :func:`text_counts`, the column ``stratum`` and the
    boolean column ``good``; rows not known to be good are not needed.
    """
    rate = false_rejection / len(RULES)
    grid = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for name, (_, cuts) in RULES.items() for x in (name, cuts)])
    cells = (
        labelled.where(F.col(good))
        .select(F.col(stratum).alias("stratum"), F.explode(_metrics()).alias("m"))
        .select("stratum", "m.rule", F.size(F.filter(grid[F.col("m.rule")], lambda cut: F.col("m.metric") > cut)).alias("exceeded"))
        .groupBy("stratum", "rule", "exceeded")
        .count()
    )
    # Per stratum and rule: how many good documents exceed each cutoff. One that exceeds
    # n cutoffs exceeds the n strictest, which come last.
    tries = (
        cells.groupBy("stratum", "rule")
        .agg(F.sum("count").alias("good"), F.collect_list(F.struct("exceeded", "count")).alias("cells"))
        .select("stratum", "rule", "good", "cells", F.posexplode(grid[F.col("rule")]).alias("at", "cutoff"))
        .withColumn(
            "rejected",
            F.aggregate("cells", F.lit(0).cast("long"), lambda n, c: n + F.when(c["exceeded"] + F.col("at") >= F.size(grid[F.col("rule")]), c["count"]).otherwise(0)),
        )
    )
    # The tail is above one half once the seen rate exceeds the allowed one.
    safe = (F.col("rejected") <= F.col("good") * rate) & (
        F.when(F.col("rejected") <= F.col("good") * rate, _log_tail(F.col("rejected"), F.col("good"), rate))
        <= F.log(F.lit(error / len(RULES)) / F.col("strata"))
    )
    strata = cells.agg(F.greatest(F.count_distinct("stratum"), F.lit(1)).alias("strata"))
    ordered = Window.partitionBy("stratum", "rule").orderBy("at")
    return (
        tries.join(F.broadcast(strata))
        .withColumn("all_safe", F.min(safe).over(ordered))
        .where("all_safe")
        .groupBy("stratum", "rule")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def apply_cutoffs(counted: DataFrame, cutoffs: DataFrame, *, stratum: str) -> DataFrame:
    """Add ``broken_rules``: the names of the rules whose cutoff in its stratum a document exceeds.

    A document without words breaks none, nor does one whose stratum has no cutoffs.
    """
    per_stratum = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cuts"))
    broken = F.filter(_metrics(), lambda m: m["metric"] > F.col("_cuts")[m["rule"]])
    return (
        counted.join(broadcast_if_small(per_stratum), F.col(stratum) == F.col("_stratum"), "left")
        .withColumn("broken_rules", F.coalesce(F.transform(broken, lambda m: m["rule"]), F.array().cast("array<string>")))
        .drop("_stratum", "_cuts")
    )
