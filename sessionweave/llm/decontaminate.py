"""Benchmark decontamination with spaced seeds.

A spaced seed is a mask over neighbouring words: only words at marked places are
hashed, so a copy with a word replaced at an unmarked place still matches. Hashes
of all masks over the benchmark are joined with those over the training texts.
Around each hit the benchmark item is laid over the document, and the overlap
counts as a leak when enough words agree in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marked places of each mask, counted from the first word.
MASKS = ((0, 1, 2, 4, 7, 8), (0, 1, 3, 4, 5, 9))

#: Masks of items with 5 to ``SHORT_ITEM_WORDS`` words. Each of five neighbouring words is unmarked in
#: one of them, and an item with two replaced words has ten or more, so one mask always stays whole.
SHORT_MASKS = ((0, 1, 2, 3), (2, 3, 4), (0, 1, 4))
SHORTEST_ITEM_WORDS = 5
SHORT_ITEM_WORDS = 12

#: A leak needs this share of equal words over ``WINDOW_WORDS`` words, or the whole item if shorter.
WINDOW_WORDS = 20
MIN_AGREEMENT = 0.8

#: Benchmark hashes broadcast at a time; a hash with its item and place takes 24 bytes.
BLOCK_SEEDS = 1_000_000


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits of ``text`` (null: none)."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    return F.array_remove(F.split(spaced, " "), "")


def _seeds(words: str, at: str, masks: Sequence[Sequence[int]]) -> Column:
    """The hash of each mask laid at word ``at``; null where it reaches beyond the text."""
    place, size = F.col(at), F.size(words)
    return F.array(
        *[
            F.when(place + mask[-1] < size, F.xxhash64(F.lit(i), *[F.get(words, place + k) for k in mask]))
            for i, mask in enumerate(masks)
        ]
    )


def _agreement(window_words: int) -> Column:
    """The highest share of equal words in place over any window of the item."""
    item, own, skipped = F.col("item_words"), F.col("own_words"), F.greatest(-F.col("start_word"), F.lit(0))
    equal = F.zip_with(F.slice(item, skipped + 1, F.size(own)), own, lambda a, b: F.when(a == b, 1).otherwise(0))
    window = F.least(F.size(item), F.lit(window_words))
    sums = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("equal") - window + 1, F.lit(1))),
        lambda i: F.aggregate(F.slice("equal", i, window), F.lit(0), lambda n, x: n + x),
    )
    return equal, F.array_max(sums) / window


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    masks: Sequence[Sequence[int]] = MASKS,
    window_words: int = WINDOW_WORDS,
    min_agreement: float = MIN_AGREEMENT,
    block_seeds: int = BLOCK_SEEDS,
) -> DataFrame:
    """One row per document and benchmark item that leaked into it.

    Returns ``doc_id``, ``item_id``, ``start_word`` (where in the document the item's
    first word falls; negative when the item's beginning is missing) and
    ``agreement``. Items of up to 12 words have masks of their own, which find every copy that
    agrees enough; documents are searched with these only if the benchmark has such items. Items
    under five words are too short to tell a leak from ordinary prose and never match; null and empty texts match nothing. Items with
    equal words are reported once, under their lowest id.

    The hashes of the benchmark are broadcast, at most about ``block_seeds`` at a
    time; a larger benchmark takes one pass over the documents per block.
    """
    items = (
        benchmark.select(F.col(item_id).alias("item_id"), normal_words(F.col(item_text)).alias("item_words"))
        .groupBy("item_words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item_key", F.xxhash64("item_words"))
    )
    every_mask = (*masks, *SHORT_MASKS)
    short = F.size("item_words").between(SHORTEST_ITEM_WORDS, SHORT_ITEM_WORDS)
    seeds = _seeds("item_words", "item_at", every_mask)
    own_seeds = F.when(short, F.slice(seeds, len(masks) + 1, len(SHORT_MASKS))).otherwise(F.slice(seeds, 1, len(masks)))
    item_seeds = (
        items.select("item_key", "item_words", F.posexplode("item_words").alias("item_at", "_word"))
        .select("item_key", "item_at", F.size("item_words").alias("item_size"), F.explode(own_seeds).alias("seed"))
        .where(F.col("seed").isNotNull())
    )
    blocks = max(1, -(-item_seeds.count() // block_seeds))
    searched = masks if items.where(short).isEmpty() else every_mask
    # Each word row stays inside one generated loop from here to the join, so the word
    # array that it refers to is never copied; only hits carry a part of it on.
    seeded = (
        docs.select(F.col(doc_id).alias("doc_id"), normal_words(F.col(text)).alias("words"))
        .select("doc_id", "words", F.posexplode("words").alias("at", "_word"))
        .select("doc_id", "words", "at", F.explode(_seeds("words", "at", searched)).alias("seed"))
    )
    start = F.col("at") - F.col("item_at")
    hits = None
    for block in range(blocks):
        part = item_seeds.where(F.pmod("item_key", F.lit(blocks)) == block)
        found = seeded.join(F.broadcast(part), "seed").select(
            "doc_id",
            "item_key",
            start.alias("start_word"),
            F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("item_size") + F.least(start, F.lit(0))).alias("own_words"),
        )
        hits = found if hits is None else hits.unionByName(found)
    equal, agreement = _agreement(window_words)
    return (
        hits.distinct()
        .join(items, "item_key")
        .withColumn("equal", equal)
        .withColumn("agreement", agreement)
        .where(F.col("agreement") >= min_agreement)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("agreement", -F.col("start_word"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start_word"), F.col("best.agreement").alias("agreement"))
    )


def without_leaks(docs: DataFrame, leaks: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item; documents with a null id cannot be named and stay."""
    return docs.join(leaks.select(F.col("doc_id").alias(doc_id)).distinct(), doc_id, "left_anti")
