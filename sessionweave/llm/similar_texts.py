"""Similarity join of texts by the Jaccard similarity of their word shingles.

Candidates come from MinHash bands. Pairs are compared on a few MinHash values at a
time; a pair is dropped as soon as the posterior probability that it reaches the
threshold falls below a tolerance, and what is left is verified on the whole sets of
shingles. The work goes in two steps so that no step lists all pairs of a group:

1. Every text is linked to the smallest one in each of its bands, if the two are at
   least loosely similar. The connected texts form loose groups. Two texts over the
   threshold that share a band resemble its smallest text about equally, so they land
   in one group.
2. Within a group all pairs are compared, in tasks of bounded size, which return a
   row per text: how many links it has, and one of them for the final classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.llm.components import connected_components
from sessionweave.llm.shingles import MinHasher, shingle_hashes
from sessionweave.llm.tables import broadcast_if_small, checkpointed, limit_python_batches

THRESHOLD = 0.8

#: 25 bands of 5 values miss a pair at the threshold once in 20,000 times.
BANDS, BAND_VALUES = 25, 5
#: Similarity that links a text to the smallest in its band.
LOOSE_THRESHOLD = 0.5
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-4

#: Texts of a group, and their characters, in one side of a comparing task.
BLOCK_TEXTS = 1_000
BLOCK_CHARS = 4_000_000

_VALUE = "<u2"


@lru_cache(maxsize=None)
def least_matches(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values among ``compared`` that keep a pair.

    With every similarity equally likely beforehand, the chance that a pair with ``m``
    of ``n`` equal values reaches the threshold is that of at most ``m`` successes in
    ``n + 1`` trials at the threshold's rate.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def plausible(left: np.ndarray, right: np.ndarray, threshold: float, step: int = 25) -> np.ndarray:
    """Row numbers of the pairs (``left[i]``, ``right[i]``) that may reach the threshold."""
    kept = np.arange(len(right))
    equal = np.zeros(len(right), dtype=np.int64)
    for at in range(0, right.shape[1], step):
        rows = left[kept] if len(left) == len(right) else left
        equal = equal + (rows[:, at : at + step] == right[kept, at : at + step]).sum(axis=1)
        enough = equal >= least_matches(min(at + step, right.shape[1]), threshold)
        kept, equal = kept[enough], equal[enough]
    return kept


def _matrix(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), dtype=_VALUE).reshape(len(sketches), -1)


def _sketched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    hasher = MinHasher(BANDS * BAND_VALUES)
    for texts in batches:
        sets = map(shingle_hashes, texts)
        yield pd.Series([(hasher(s) >> np.uint32(16)).astype(_VALUE).tobytes() if len(s) else None for s in sets])


def _loosely_similar(left: pd.Series, right: pd.Series) -> pd.Series:
    similar = np.zeros(len(left), dtype=bool)
    if len(left):
        similar[plausible(_matrix(left), _matrix(right), LOOSE_THRESHOLD)] = True
    return pd.Series(similar)


def _links_within(part: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare the texts of one task: all of a block, or those of two blocks with each other.

    Returns, per text with links, their number (copies counted) and the smallest text
    that its links lead to within the task.
    """
    across = part["low"].iloc[0] != part["high"].iloc[0]
    part = part.drop_duplicates("key").sort_values(["side", "key"], ignore_index=True)
    sets = [shingle_hashes(t) for t in part["text"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(shingles), dtype=np.int32)
    sketches, copies = _matrix(part["sketch"]), part["copies"].to_numpy()
    links, root = np.zeros(len(part), dtype=np.int64), np.arange(len(part))
    # The second block's texts follow those of the first; only pairs across are new there.
    # Either block may be empty.
    second = int((part["side"] == 0).sum())
    for i in range(second if across else len(part) - 1):
        after = second if across else i + 1
        likely = plausible(sketches[i : i + 1], sketches[after:], threshold)
        if not len(likely):
            continue
        own = codes[starts[i] : starts[i + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes[starts[after] :]], starts[after:-1] - starts[after])[likely]
        marked[own] = 0
        others = after + likely
        linked = others[shared >= threshold * (sizes[i] + sizes[others] - shared) - 1e-9]
        if len(linked):
            links[i] += copies[linked].sum()
            links[linked] += copies[i]
            joined = np.unique(np.append(root[linked], root[i]))
            root[np.isin(root, joined)] = joined[0]
    has = np.flatnonzero(links)
    keys = part["key"].to_numpy()
    return pd.DataFrame({"key": keys[has], "linked": keys[root[has]], "links": links[has]})


def similar_texts(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, block_texts: int = BLOCK_TEXTS, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Documents whose shingle sets have a Jaccard similarity of ``threshold`` or more are
    linked; ``n_links`` counts a document's links, equal texts among them. A class holds
    all documents connected by links and is named by its lowest id. A document with a
    null text, or without words, has no links and a class of its own.
    """
    limit_python_batches(docs.sparkSession)
    named = docs.select(F.col(doc_id).alias("doc_id"), F.unhex(F.md5(text)).alias("key"), F.col(text).alias("text"))
    sketched = checkpointed(named.select("doc_id", "key", F.pandas_udf(_sketched, "binary")("text").alias("sketch")))
    texts = checkpointed(
        sketched.where(F.col("sketch").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.min("sketch").alias("sketch"))
    )

    width = BAND_VALUES * np.dtype(_VALUE).itemsize
    bands = texts.select(
        "key",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.substr("sketch", b * width + 1, F.lit(width))))).alias("band"),
    )
    heads = bands.groupBy("band").agg(F.min("key").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = bands.join(heads, "band").where("key <> head").select("key", "head").distinct()
    sketches = texts.select("key", "sketch")
    loose = (
        pairs.join(sketches, "key")
        .join(sketches.select(F.col("key").alias("head"), F.col("sketch").alias("head_sketch")), "head")
        .where(F.pandas_udf(_loosely_similar, "boolean")("sketch", "head_sketch"))
        .select(F.col("key").alias("a"), F.col("head").alias("b"))
    )
    groups = connected_components(loose).withColumnRenamed("node", "key")

    # One text per key, with its group; each group is cut into blocks of bounded size, and
    # a block goes to one task with itself and one with each other block.
    members = (
        named.join(broadcast_if_small(groups), "key")
        .groupBy("key", "component")
        .agg(F.min("text").alias("text"))
        .join(texts, "key")
    )
    members = checkpointed(members)
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / block_texts, F.sum(F.length("text")) / block_chars)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    tasks = (
        members.join(blocks, "component")
        .select("key", "component", "text", "sketch", "copies", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .withColumn("side", F.when(F.col("own") == F.col("low"), 0).otherwise(1))
    )
    compare = lambda part: _links_within(part, threshold)
    links = checkpointed(
        tasks.groupBy("component", "low", "high").applyInPandas(compare, "key binary, linked binary, links long")
    )
    classes = connected_components(links.select(F.col("key").alias("a"), F.col("linked").alias("b")))

    per_text = (
        texts.select("key", "copies", "first_id")
        .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(classes.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    names = per_text.groupBy("component").agg(F.min("first_id").alias("class_id"))
    found = per_text.join(names, "component").select(
        "key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return sketched.join(found, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def first_of_each_class(docs: DataFrame, classes: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents that name their class; one with a null id stays."""
    later = classes.where(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias(doc_id))
    return docs.join(later, doc_id, "left_anti")
