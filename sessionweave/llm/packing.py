"""Packing token sequences by length patterns.

How many pieces there are of each length is all that a good packing depends on, and
that histogram is small however large the collection. Patterns of two or three
lengths that fill a sequence exactly are enumerated; non-negative least squares fits
how often to repeat each so that together they use up the histogram. Rounded repeats
are laid out first, and what is left goes, longest first, where it fits best.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.llm.tables import checkpointed, limit_python_batches, ranked_within

MAX_TOKENS = 2_048
END_OF_TEXT = 0

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Names the special tokens, which the rank file lacks.
TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
#: A run of white space leaves its last character to the word after it. The look-ahead
#: for that is slow, and a text without such runs gives the same ids without it.
RUNS_PATTERN = WORD_PATTERN + r"|\s+(?!\S)|\s+"
PLAIN_PATTERN = WORD_PATTERN + r"|\s+"
_RUN = re.compile(r"\s\s")

FIT_STEPS = 60


@lru_cache(maxsize=4)
def _encoding(path: str, pattern: str) -> tiktoken.Encoding:
    """The byte-level BPE of the rank file at ``path``; kept for all tasks of a Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(os.path.dirname(path), TOKENIZER_FILE), encoding="utf-8") as described:
        special = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, path: str) -> list[int]:
    """The ids of a text; the name of a special token in it gives that token's id."""
    return _encoding(path, RUNS_PATTERN if _RUN.search(text) else PLAIN_PATTERN).encode(text, allowed_special="all")


def cut_lengths(tokens: int, max_tokens: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first."""
    pieces = -(-tokens // max_tokens)
    return [tokens - (pieces - 1) * max_tokens] + [max_tokens] * (pieces - 1)


def tokenized_pieces(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Tokenize whole texts, end each with id 0, and cut those longer than ``max_tokens``.

    Returns per piece ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32`` of its ids as little-endian 32-bit integers. A null text counts as
    empty and gives one piece with the end id alone. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR and must exist on every executor.
    """
    limit_python_batches(docs.sparkSession)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)

    @F.pandas_udf("array<struct<length:long,ids_crc32:long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = []
            for body in texts:
                ids = np.array([*token_ids(body or "", path), END_OF_TEXT], dtype="<u4")
                at, cut = 0, []
                for length in cut_lengths(len(ids), max_tokens):
                    cut.append({"length": length, "ids_crc32": zlib.crc32(ids[at : at + length].tobytes())})
                    at += length
                rows.append(cut)
            yield pd.Series(rows)

    placed = docs.select(F.col(doc_id).alias("doc_id"), pieces(text).alias("_pieces")).select(
        "doc_id", F.element_at("_pieces", 1)["length"].alias("_first"), F.posexplode("_pieces").alias("piece", "_p")
    )
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("_first") + (F.col("piece") - 1) * F.lit(max_tokens))
    return placed.select("doc_id", "piece", start.cast("long").alias("start"), "_p.length", "_p.ids_crc32")


def exact_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All pairs and triples of ``lengths`` that add up to ``size``, as rows; 0 fills pairs up."""
    present = np.zeros(size + 1, dtype=bool)
    present[lengths] = True
    rows = []
    for first in [0, *sorted(n for n in lengths if 3 * n <= size)]:
        second = np.arange(max(first, 1), (size - first) // 2 + 1)
        fits = second[present[second] & present[size - first - second]]
        rows.append(np.column_stack([np.full(len(fits), first), fits, size - first - fits]))
    return np.concatenate(rows) if rows else np.empty((0, 3), dtype=int)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative repeats of each pattern that bring the used lengths closest to ``counts``.

    Multiplicative steps for least squares: repeats start positive and stay so.
    """
    used = patterns > 0
    total = lambda x: np.bincount(patterns.ravel(), (x[:, None] * used).ravel(), len(counts))
    gathered = lambda y: (y[patterns] * used).sum(axis=1)
    target = gathered(counts.astype(float))
    repeats = np.ones(len(patterns))
    for _ in range(steps):
        repeats *= target / np.maximum(gathered(total(repeats)), 1e-12)
    return repeats


class Segment(NamedTuple):
    """Pieces ``rank`` to ``rank + count`` of one length: the first sequence, and the place in each."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def plan_packing(histogram: Mapping[int, int], size: int = MAX_TOKENS) -> list[Segment]:
    """Lay out ``histogram[length]`` pieces of each length in sequences of ``size`` tokens."""
    left = np.zeros(size + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] = count
    layouts: Counter[tuple[int, ...]] = Counter()
    if left[size]:
        layouts[(size,)] = int(left[size])
        left[size] = 0
    patterns = exact_patterns(np.flatnonzero(left), size)
    if len(patterns):
        # Round the running total, so that many small repeats are not all lost.
        rounded = np.diff(np.floor(np.cumsum(fit_repeats(patterns, left))), prepend=0).astype(np.int64)
        for row, repeats in zip(patterns[rounded > 0].tolist(), rounded[rounded > 0].tolist()):
            need = Counter(n for n in row if n)
            times = min(repeats, *(int(left[n]) // k for n, k in need.items()))
            if times > 0:
                layouts[tuple(need.elements())] += times
                for n, k in need.items():
                    left[n] -= times * k
    layouts.update(_best_fit(left, size))
    return _segments(layouts)


def _best_fit(left: np.ndarray, size: int) -> Counter[tuple[int, ...]]:
    """Pack the remaining counts, longest first, each into the fullest sequences with room."""
    rooms: dict[int, Counter[tuple[int, ...]]] = defaultdict(Counter)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            room = min((r for r, held in rooms.items() if r >= length and held), default=None)
            if room is None:
                # Open as many sequences as this length alone would fill; the rest of its pieces join them.
                rooms[size][()] = -(-count // (size // length))
                room = size
            layout, open_ones = next(iter(rooms[room].items()))
            placed = min(count, open_ones)
            rooms[room][layout] -= placed
            if not rooms[room][layout]:
                del rooms[room][layout]
            rooms[room - length][(*layout, length)] += placed
            count -= placed
    return sum(rooms.values(), Counter())


def _segments(layouts: Mapping[tuple[int, ...], int]) -> list[Segment]:
    ranks: Counter[int] = Counter()
    segments, sequence = [], 0
    for layout, times in layouts.items():
        offset = 0
        for length in layout:
            segments.append(Segment(length, ranks[length], times, sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return sorted(segments)


def pack_pieces(pieces: DataFrame, *, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    The driver sees one count per length. Each piece then finds its place from its
    length and its rank among pieces of that length.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(plan_packing(histogram, max_tokens), dtype=np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        segments = shared.value
        key = lambda lengths, ranks: (lengths << 48) + ranks
        at = np.searchsorted(key(segments[:, 0], segments[:, 1]), key(length.to_numpy(), rank.to_numpy()), "right") - 1
        found = segments[at]
        return pd.DataFrame({"sequence_id": found[:, 3] + rank.to_numpy() - found[:, 1], "offset": found[:, 4]})

    ranked = ranked_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_rank")
    return ranked.withColumn("_placed", place("length", "_rank")).select(
        *pieces.columns, "_placed.sequence_id", "_placed.offset"
    )


def pack_documents(docs: DataFrame, *, tokenizer_dir: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Tokenize, cut and pack whole documents; one row per piece with its place."""
    return pack_pieces(checkpointed(tokenized_pieces(docs, tokenizer_dir=tokenizer_dir, max_tokens=max_tokens)), max_tokens=max_tokens)
