"""Repaired conversations against a search over all edits."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from sessionweave.llm import conversation_repair as cr


def _slow_repair(codes: str) -> tuple[int, str]:
    """The cheapest edits by uniform-cost search over (turn, roles so far)."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(codes) and state in ("", "a"):
            return cost, audit
        # state: "" nothing yet, "s" only a system turn, "u" a pair is open, "a" complete
        following = "a" if state == "u" else "u"
        steps = [(5, "I", i, following)]
        if i < len(codes):
            steps.append((2, "D", i + 1, state))
            if codes[i] != "-":
                late = 5 * codes[i].isupper()
                role = codes[i].lower()
                steps.append((late + 1, "R", i + 1, following))
                if role == following or (role == "s" and state == ""):
                    steps.append((late, "K", i + 1, role))
        for more, edit, k, after in steps:
            heapq.heappush(heap, (cost + more, audit + edit, k, after))
    raise AssertionError


@pytest.mark.parametrize("block", [256, 3])
def test_repairs_equal_a_search_over_all_edits(monkeypatch, block):
    monkeypatch.setattr(cr, "_BLOCK", block)
    cr.cheapest_repair.cache_clear()
    rng = random.Random(2)
    for k in range(3_000):
        codes = "".join(rng.choices("suaoSUAO-", weights=(1, 6, 6, 1, 1, 1, 1, 1, 2), k=rng.randrange(13)))
        if k % 3 == 0:
            codes = "".join(c if rng.random() < 0.8 else rng.choice("sUA-o") for c in "suauauauaua"[k % 2 :])
        assert cr.cheapest_repair(codes) == _slow_repair(codes), codes


def test_long_conversations_are_repaired_in_bounded_time():
    codes = "ua" * 2_000 + "-" + "ua" * 1_000 + "u" + "ua" * 2_000
    cost, audit = cr.cheapest_repair(codes)
    assert cost == 4 and audit.count("K") == 10_000


def test_faults_and_texts(spark):
    """Made-up chat turns."""
    rows = [
        (1, None, "system", "Be kind."), (1, 0, "user", "Hello?"), (1, 3, "assistant", "Hi"), (1, 3, "assistant", "Hi"),
        (2, 5, "user", None), (2, 6, None, "x."),
        (3, 0, "user", "One."), (3, 1, "assistant", "Two! \n"), (3, 2, "user", "One."), (3, 2, "assistant", " "),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    repairs, after = cr.repair_conversations(turns)
    got = {r["conv_id"]: tuple(r)[1:8] for r in repairs.collect()}
    assert got == {1: (2, 0, 1, 1, 1, 6, "RRDD"), 2: (0, 1, 0, 0, 1, 4, "DD"), 3: (0, 1, 1, 0, 1, 4, "KKDD")}
    texts = {}
    for r in sorted(after.collect(), key=lambda r: r["place"]):
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts[3] == ["user:One.", "assistant:Two! \n"] and 2 not in texts
    assert all(re.fullmatch("(s?(ua)+)?", "".join(t[0] for t in turns)) for turns in texts.values())
    none = spark.createDataFrame([], turns.schema)
    assert [df.count() for df in cr.repair_conversations(none)] == [0, 0]
