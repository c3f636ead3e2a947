"""Words one letter apart, against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from sessionweave.llm import spelling_variants as sv


def _one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _slow_groups(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def _vocabulary(seed: int, size: int) -> dict[str, int]:
    """Made-up words from few letters, many of them one letter apart, some very long."""
    rng = random.Random(seed)
    words = {}
    while len(words) < size:
        word = "".join(rng.choices("abéÿ", k=rng.randint(7, 11)))
        for _ in range(4):
            words[word] = rng.choice((2, 3, 30, 400, 5_000))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(("", "a", "bé")) + word[at + 1 :]
            if len(word) < 7:
                break
    return words | {"a" * 3_000: 2, "a" * 3_001: 50, "a" * 2_999 + "b": 2}


@pytest.mark.parametrize("shard_words", [50_000, 40])
def test_groups_equal_a_comparison_of_all_pairs(spark, shard_words):
    counts = _vocabulary(3, 500)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = [tuple(r) for r in sv.group_variants(words, shard_words=shard_words).collect()]
    assert len(got) == len(counts) and set(got) == _slow_groups(counts)


def test_an_index_counts_the_words_that_end_in_a_pattern():
    words = sorted({"".join(random.Random(i).choices("abc", k=1 + i % 9)) for i in range(300)})
    index = sv.WordIndex(np.concatenate([[*(ord(c) - 96 for c in w), 0] for w in words]))
    for pattern in ("a", "ba", "cab", "abcabc", "aaaa"):
        low, high = np.array([0]), np.array([len(words)])
        for letter in reversed(pattern):
            low, high = index.extended(ord(letter) - 96, low, high)
        assert high[0] - low[0] == sum(w.endswith(pattern) for w in words)


def test_words_are_counted_in_whole_texts(spark, odd_docs, odd_rows, no_docs):
    texts = [text for _, text, *_ in odd_rows] + ["ÀBCDEFGH àbcdefgh Abcdefgh1ABCDEFGH", "x×longword longword÷short"]
    lower = str.maketrans(sv._UPPER, sv._LOWER)
    expected = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["word"]: r["n"] for r in sv.count_words(docs).collect()} == {w: n for w, n in expected.items() if n >= 2}
    assert sv.group_variants(sv.count_words(no_docs)).count() == 0
    assert sv.group_variants(sv.count_words(odd_docs)).count() > 0
