"""Spelling variants: words one letter apart, and the frequent form of each rare one.

Two words that differ by one inserted, deleted or replaced letter agree exactly in the
first or in the second half of either. So each word is looked up twice among all others:
one half is matched exactly, then the match grows across the other half, where one error
is allowed. The lookup runs on an FM-index: all endings of the indexed words in sorted
order, each known by its rank only, with the letter before it. Extending a match by a
letter maps one interval of ranks to another. An index of the words covers matches that
grow towards their beginning, one of the reversed words those that grow towards the end.

Words that agree in a half also share its outermost ``SHARED_LETTERS`` letters. These
letters deal the vocabulary into shards with an index of their own, so nothing has to
hold the whole vocabulary. A shard that many words share is cut into parts, and each part
is searched for the words of every part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.llm.tables import checkpointed

#: Letters that make up words.
LETTERS = r"[A-Za-z\x{C0}-\x{FF}]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Shorter words and those seen less often are left out.
MIN_LETTERS = 7
MIN_COUNT = 2
#: A near word this many times as frequent is the form that a word stands for.
FORM_RATIO = 10

#: Letters at either end of a word that choose its shard; at most ``MIN_LETTERS // 2``.
SHARED_LETTERS = 3
#: Words that one index holds on average, and half of what it holds at most.
SHARD_WORDS = 50_000

_BITS = 16
_PACKED = 3


def count_words(docs: DataFrame, *, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for the words long and frequent enough.

    A word is a longest run of letters from A to Z and from U+00C0 to U+00FF, of which only
    A to Z are lower-cased. Repeated rows count each time; a null text has no words.
    """
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"{LETTERS}{{{min_letters},}}+"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", _UPPER, _LOWER).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


class WordIndex:
    """An FM-index of sorted distinct words, given as letter codes from 1, each word ended by 0.

    A row is an ending of a word; rows are sorted by letters, equal ones by word. ``keys``
    holds every row with the letter before it, sorted by letter, so that one binary search
    finds where a match lands when a letter is put before it. A word's beginning has the
    letter 0 before it and so leads to the word's own number.
    """

    def __init__(self, codes: np.ndarray) -> None:
        ends = np.flatnonzero(codes == 0)
        self.words, self.rows = len(ends), len(codes)
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(self.rows)
        rank, known = self._first_ranks(codes), _PACKED
        while known <= left.max(initial=0):
            beyond = np.zeros(self.rows, dtype=np.int64)
            open_ = np.flatnonzero(left >= known)
            beyond[open_] = rank[open_ + known] + 1
            rank = np.unique(rank * (self.rows + 1) + beyond, return_inverse=True)[1]
            known *= 2
        order = np.argsort(rank, kind="stable")
        self.before = np.concatenate(([0], codes[:-1]))[order]
        self.keys = np.sort(self.before.astype(np.int64) * self.rows + np.arange(self.rows))

    @staticmethod
    def _first_ranks(codes: np.ndarray) -> np.ndarray:
        """Ranks by the first letters of each ending, as many as one number holds."""
        packed, going = np.zeros(len(codes), dtype=np.int64), np.ones(len(codes), dtype=bool)
        for k in range(_PACKED):
            letter = np.zeros(len(codes), dtype=np.int64)
            letter[: len(codes) - k] = codes[k:]
            letter *= going
            going &= letter > 0
            packed = (packed << _BITS) | letter
        return np.unique(packed, return_inverse=True)[1]

    def extended(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of matches with ``letter`` put before them."""
        at = letter * self.rows
        return np.searchsorted(self.keys, at + low), np.searchsorted(self.keys, at + high)

    def extended_by_one(self, letter: int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``extended`` for many matches and a single letter, by counting instead of searching."""
        first = np.searchsorted(self.keys, letter * self.rows)
        seen = np.concatenate(([0], np.cumsum(self.before == letter)))
        return first + seen[low], first + seen[high]


def near_words(index: WordIndex, codes: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and an indexed word one error apart, the error among the first letters.

    ``codes`` holds the queries like the index its words. Query ``i`` may have its error
    within or right after its first ``free[i]`` letters; the letters behind must match.
    """
    ends = np.flatnonzero(codes == 0)
    begins = np.concatenate(([0], ends[:-1] + 1))
    query = np.arange(len(ends))
    at, low, high = ends - begins, np.zeros(len(ends), dtype=np.int64), np.full(len(ends), index.words)
    reached = []
    while len(query):
        within = at <= free[query]
        reached.append([a[within] for a in (query, at, low, high)])
        query, at, low, high = (a[at > 0] for a in (query, at, low, high))
        at = at - 1
        low, high = index.extended(codes[begins[query] + at], low, high)
        query, at, low, high = (a[low < high] for a in (query, at, low, high))
    query, at, low, high = (np.concatenate(a) for a in zip(*reached)) if reached else (query, at, low, high)
    letter = codes[begins[query] + at - 1] * (at > 0)

    found = [_completed(index, codes, begins, *(a[at > 0] for a in (query, at - 1, low, high)))]
    for other in np.unique(index.before[index.before > 0]):
        new_low, new_high = index.extended_by_one(int(other), low, high)
        some = new_low < new_high
        inserted, replaced = some, some & (at > 0) & (letter != other)
        found.append(
            _completed(
                index,
                codes,
                begins,
                np.concatenate((query[inserted], query[replaced])),
                np.concatenate((at[inserted], at[replaced] - 1)),
                np.concatenate((new_low[inserted], new_low[replaced])),
                np.concatenate((new_high[inserted], new_high[replaced])),
            )
        )
    pairs = np.unique(np.concatenate(found))
    return pairs // max(index.words, 1), pairs % max(index.words, 1)


def _completed(index, codes, begins, query, at, low, high) -> np.ndarray:
    """Match the letters still left before ``at`` exactly; each whole word found, with its query in one number."""
    done = []
    while len(query):
        whole = at == 0
        first, last = index.extended(0, low[whole], high[whole])
        done.append((query[whole] * index.words + first)[first < last])
        query, at, low, high = (a[~whole] for a in (query, at, low, high))
        at = at - 1
        low, high = index.extended(codes[begins[query] + at], low, high)
        query, at, low, high = (a[low < high] for a in (query, at, low, high))
    return np.concatenate(done) if done else np.zeros(0, dtype=np.int64)


def _coded(words: list[str], alphabet: np.ndarray) -> np.ndarray:
    """The words' letters as their places in the alphabet, a 0 after each word."""
    points = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), dtype="<u4")
    return np.searchsorted(alphabet, points)


def _search_part(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word asked for in one part of a shard, its near words there: how many, and the most frequent."""
    backwards = not rows["tail"].iloc[0]
    turned = (lambda w: w[::-1]) if backwards else (lambda w: w)
    held = rows[rows["held"]]
    frequency = dict(zip(held["word"], held["n"]))
    words, asked = sorted(map(turned, frequency)), list(map(turned, rows.loc[rows["asked"], "word"]))
    best: dict[str, list] = {}
    if words and asked:
        alphabet = np.unique(np.frombuffer(("\0" + "".join(words) + "".join(asked)).encode("utf-32-le"), dtype="<u4"))
        half = np.array([len(w) // 2 for w in asked])
        free = np.array([len(w) for w in asked]) - half if backwards else half
        for q, w in zip(*near_words(WordIndex(_coded(words, alphabet)), _coded(asked, alphabet), free)):
            word, near = asked[q], words[w]
            # A pair that agrees in the whole first half is found from there.
            if not backwards and near.startswith(word[: len(word) // 2]):
                continue
            near = turned(near)
            now = best.setdefault(turned(word), [0, 0, near])
            now[0] += 1
            now[1:] = min((now[1], now[2]), (-int(frequency[near]), near))
    return pd.DataFrame(
        [(word, near, -n, form) for word, (near, n, form) in best.items()], columns=["word", "n_near", "near_n", "near"]
    )


def near_word_counts(words: DataFrame, *, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Per word with near ones: ``n_near``, and the most frequent of them as ``near`` with ``near_n``.

    ``words`` has distinct ``word`` of at least ``2 * SHARED_LETTERS + 1`` letters, and ``n``.
    Of equally frequent near words the first by code point counts.
    """
    shards = max(1, -(-words.count() // shard_words))
    ends = F.array(
        F.struct(F.lit(False).alias("tail"), F.left("word", F.lit(SHARED_LETTERS)).alias("letters")),
        F.struct(F.lit(True).alias("tail"), F.right("word", F.lit(SHARED_LETTERS)).alias("letters")),
    )
    dealt = words.select("word", "n", F.inline(ends)).withColumn("shard", F.pmod(F.xxhash64("letters"), F.lit(shards)))
    parts = F.ceil(F.count(F.lit(1)) / F.lit(2 * shard_words)).cast("int")
    sizes = dealt.groupBy("tail", "shard").agg(parts.alias("parts"))
    own = F.pmod(F.hash("word"), F.col("parts"))
    # A word is held by its own part and asked for in all; both meet once per pair of parts.
    meetings = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda other: F.when(
                other == F.col("own"), F.array(F.struct(other.alias("index"), other.alias("query"), F.lit(True).alias("held"), F.lit(True).alias("asked")))
            ).otherwise(
                F.array(
                    F.struct(F.col("own").alias("index"), other.alias("query"), F.lit(True).alias("held"), F.lit(False).alias("asked")),
                    F.struct(other.alias("index"), F.col("own").alias("query"), F.lit(False).alias("held"), F.lit(True).alias("asked")),
                )
            ),
        )
    )
    key = ["tail", "shard", "index", "query"]
    searched = (
        # One row per shard, of which there are as many as vocabularies of ``shard_words`` words.
        dealt.join(F.broadcast(sizes), ["tail", "shard"])
        .withColumn("own", own)
        .select("word", "n", "tail", "shard", F.inline(meetings))
        .repartition(4 * shards, *key)
        .groupBy(*key)
        .applyInPandas(_search_part, "word string, n_near long, near_n long, near string")
    )
    top = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return searched.groupBy("word").agg(F.sum("n_near").alias("n_near"), top.alias("_top")).select(
        "word", "n_near", (-F.col("_top.n")).alias("near_n"), F.col("_top.word").alias("near")
    )


def group_variants(words: DataFrame, *, ratio: int = FORM_RATIO, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Every word with the frequent form it stands for and the root of its group.

    ``words`` has distinct ``word`` and ``n``, as :func:`count_words` gives them. Adds
    ``form`` and ``form_n``, the most frequent near word if it occurs at least ``ratio``
    times as often (else null), ``root``, the end of the chain of forms (the word itself if
    it has none), and ``n_near``, how many near words there are. An empty vocabulary gives
    an empty table.
    """
    words = checkpointed(words.select("word", "n"))
    near = near_word_counts(words, shard_words=shard_words)
    stands = F.col("near_n") >= ratio * F.col("n")
    known = checkpointed(
        words.join(near, "word", "left").select(
            "word",
            F.when(stands, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(stands, F.col("near_n")).alias("form_n"),
        )
    )
    links = known.where("form is not null").select("word", F.col("form").alias("root"))
    # Every form is ``ratio`` times as frequent as the last, so chains are short; each step doubles their reach.
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = checkpointed(links.join(onward, "root", "left"))
        if links.where("_next is not null").isEmpty():
            break
        links = links.select("word", F.coalesce("_next", "root").alias("root"))
    return known.join(links.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
