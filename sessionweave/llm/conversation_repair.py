"""Repair of damaged conversations at the least cost.

A conversation should be nothing, or an optional system turn and then pairs of a user and
an assistant turn. The role initials of such a conversation are one string per length,
``uaua`` or ``suaua``. The turns are aligned with the strings of all feasible lengths by
edits (Wagner and Fischer): keep a turn, change its role, delete it, or insert an empty
one. All these strings end alike, so one table of costs from the end on serves them all,
and a simple repair made up front bounds which cells can matter (Ukkonen). Among the
cheapest edits of all lengths, the audit that reads first in the alphabet wins.

Only one letter per turn goes into the alignment. Texts stay where they are and join the
result turn by turn.
"""

from __future__ import annotations

from functools import lru_cache
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.llm.tables import checkpointed

RELABEL, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5

_NEVER = 2**29
_BLOCK = 256


def _simple_repair_cost(codes: str) -> int:
    """What a repair from left to right costs that looks one turn ahead."""
    usable = [c for c in codes if c in "suao"]
    cost = DELETE * (len(codes) - len(usable))
    led = usable[:1] == ["s"]
    expected, placed = "u", 0
    for at in range(led, len(usable)):
        if usable[at] != expected:
            if usable[at + 1 : at + 2] == [expected]:
                cost += DELETE
                continue
            cost += RELABEL
        expected, placed = "a" if expected == "u" else "u", placed + 1
    cost += INSERT * (placed % 2) + DELETE * (led and not placed)
    return min(cost, DELETE * len(codes))


class _Costs:
    """Least costs of turning the last turns into the last letters of a right conversation.

    Row ``i`` holds the costs of the turns from ``i`` on by the number of letters, from
    ``low[i]`` letters. Of long conversations only some rows stay; the others are computed
    again, block by block, so memory grows with the square root of the length.
    """

    def __init__(self, codes: str) -> None:
        clean = np.array([c in "suao" for c in codes], dtype=bool)
        slack = _simple_repair_cost(codes) - DELETE * int((~clean).sum())
        below, above = slack // DELETE, slack // (KEEP_TRUNCATED - DELETE)
        self.codes = codes
        self.low = np.append(np.cumsum(clean[::-1])[::-1], 0) - below
        self.step = max(isqrt(len(codes)), _BLOCK)
        letters = np.arange(below + above + 2) - below
        last = np.where(letters < 0, _NEVER, INSERT * letters).astype(np.int32)
        self.saved, self.block, self.first = {len(codes): last}, {}, _NEVER
        #: Least costs of the turns from ``i`` on when the next turn kept is the system turn.
        self.led = [_NEVER] * (len(codes) + 1)
        row = last
        for i in range(len(codes) - 1, -1, -1):
            if codes[i] in "sS":
                pairs = row[(self.low[i + 1] % 2) :: 2][self._pairs(i + 1)]
                self.led[i] = int(pairs.min(initial=_NEVER)) + KEEP_TRUNCATED * (codes[i] == "S")
            self.led[i] = min(self.led[i], self.led[i + 1] + DELETE)
            row = self._before(i, row)
            self._keep(i, row)

    def _pairs(self, i: int) -> slice:
        """Of the even numbers of letters in row ``i``, those from 2 on."""
        first = self.low[i] + self.low[i] % 2
        return slice(max(0, (2 - first) // 2), None)

    def _keep(self, i: int, row: np.ndarray) -> None:
        if i % self.step == 0:
            self.saved[i] = row
        if i // self.step != self.first:
            self.first, self.block = i // self.step, {}
        self.block[i] = row

    def _before(self, i: int, row: np.ndarray) -> np.ndarray:
        """Row ``i`` from row ``i + 1``."""
        same, fewer = row, np.concatenate(([_NEVER], row[:-1]))
        if self.low[i] != self.low[i + 1]:
            same, fewer = np.append(row[1:], _NEVER), row
        letters = np.arange(len(row)) + self.low[i]
        best = np.minimum(same + DELETE, fewer + self.placing(i, letters))
        best = np.minimum.accumulate(best - INSERT * letters) + INSERT * letters
        return np.where(letters < 0, _NEVER, np.minimum(best, _NEVER)).astype(np.int32)

    def placing(self, i: int, letters: np.ndarray) -> np.ndarray:
        """The cost of putting turn ``i`` in front of the last ``letters - 1`` letters."""
        code = self.codes[i]
        if code == "-":
            return np.full(len(letters), _NEVER)
        wrong = np.where(letters % 2 == 0, code not in "uU", code not in "aA")
        return RELABEL * wrong + KEEP_TRUNCATED * code.isupper()

    def at(self, i: int, letters: np.ndarray) -> np.ndarray:
        """The costs in row ``i`` for these numbers of letters."""
        row = self.saved.get(i)
        if row is None:
            if i // self.step != self.first:
                end = min((i // self.step + 1) * self.step, len(self.codes))
                row = self.saved[end]
                for k in range(end - 1, i - 1 - i % self.step, -1):
                    row = self._before(k, row)
                    self._keep(k, row)
            row = self.block[i]
        place = letters - self.low[i]
        inside = (place >= 0) & (place < len(row))
        return np.where(inside, row[np.clip(place, 0, len(row) - 1)], _NEVER)


@lru_cache(maxsize=100_000)
def cheapest_repair(codes: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits: (D)elete, (I)nsert, (K)eep, (R)elabel.

    ``codes`` has a letter per turn: ``s``, ``u``, ``a`` or ``o`` (other) for its role, upper
    case if its text is cut off, or ``-`` if it has to go.
    """
    costs = _Costs(codes)
    letters = np.arange(costs.low[0], costs.low[0] + len(costs.saved[0]))
    letters = letters[(letters >= 0) & (letters % 2 == 0)]
    totals = costs.at(0, letters)
    total = left = min(int(totals.min(initial=_NEVER)), costs.led[0])
    # All targets still open after the edits so far: letters to come, or a system turn to come first.
    letters, led = letters[totals == total], costs.led[0] == total
    audit, i = [], 0
    while i < len(codes) or left:
        if i < len(codes):
            deleted, led_on = letters[costs.at(i + 1, letters) + DELETE == left], led and costs.led[i + 1] + DELETE == left
            if len(deleted) or led_on:
                audit.append("D")
                letters, led, left, i = deleted, led_on, left - DELETE, i + 1
                continue
        inserted = letters[(letters > 0) & (costs.at(i, letters - 1) + INSERT == left)]
        if len(inserted):
            audit.append("I")
            letters, led, left = inserted - 1, False, left - INSERT
            continue
        price = costs.placing(i, letters)
        placed = costs.at(i + 1, letters - 1) + price == left
        truncated = KEEP_TRUNCATED * codes[i].isupper()
        kept = letters[placed & (price == truncated)] - 1
        if led and codes[i] in "sS":
            pairs = np.arange(2, costs.low[i + 1] + len(costs.saved[0]), 2)
            kept = np.union1d(kept, pairs[costs.at(i + 1, pairs) + truncated == left])
        if len(kept):
            audit.append("K")
            letters, left = kept, left - truncated
        else:
            audit.append("R")
            letters, left = letters[placed] - 1, left - truncated - RELABEL
        led, i = False, i + 1
    return total, "".join(audit)


def _places(audit: str) -> list[dict]:
    """For every turn of the repaired conversation, the row it comes from and its new role, if any."""
    length, row, places = len(audit) - audit.count("D"), 0, []
    for edit in audit:
        row += edit != "I"
        if edit != "D":
            role = "user" if (length - len(places)) % 2 == 0 else "assistant"
            places.append({"row": None if edit == "I" else row, "role": None if edit == "K" else role})
    return places


def _repairs(codes: pd.Series) -> pd.DataFrame:
    found = [cheapest_repair(c) for c in codes]
    return pd.DataFrame(
        {"cost": [c for c, _ in found], "audit": [a for _, a in found], "places": [_places(a) for _, a in found]}
    )


def examine_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of every conversation and name the first fault of each.

    ``turns`` has ``conv_id, turn, role, text``; other columns are dropped. A null role or
    text counts as one space. Turns are read by ``turn`` (nulls first), then role and text.
    Adds ``row`` from 1, ``initial``, and ``fault``: ``blank`` without a visible character,
    ``duplicate`` if an earlier turn has the same role and text, ``truncated`` without a
    stop at the end, else null. ``new_turn`` and ``misplaced`` compare with the row before.
    """
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    blank = r"\x20\x09-\x0D"
    initial = F.left("role", F.lit(1))
    before = F.concat(F.lag(initial).over(ordered), initial)
    return (
        turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
        .withColumn("_copy", F.row_number().over(alike))
        .select(
            "conv_id",
            "turn",
            "role",
            "text",
            F.row_number().over(ordered).alias("row"),
            initial.alias("initial"),
            F.when(~F.rlike("text", F.lit(f"[^{blank}]")), "blank")
            .when(F.col("_copy") > 1, "duplicate")
            .when(~F.rlike("text", F.lit(rf"[.!?][{blank}]*+\z")), "truncated")
            .alias("fault"),
            (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(ordered))).alias("new_turn"),
            F.coalesce(~before.isin("su", "ua", "au"), F.lit(False)).alias("misplaced"),
        )
    )


def plan_repairs(examined: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    ``examined`` comes from :func:`examine_turns`. ``gaps`` counts turn numbers missing
    between the first and the last. ``places`` lists the repaired turns: the ``row`` each
    comes from (null: inserted) and its new ``role`` (null: as it was).
    """
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    )
    number = lambda condition: F.count(F.when(condition, 1))
    per_conversation = examined.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - number(F.col("new_turn")), F.lit(0)).cast("long").alias("gaps"),
        *[number(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        number(F.col("misplaced")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", code.alias("code")))), lambda t: t["code"]), "").alias("_codes"),
    )
    repaired = F.pandas_udf(_repairs, "cost long, audit string, places array<struct<row: int, role: string>>")
    return per_conversation.withColumn("_repair", repaired("_codes")).select("*", "_repair.*").drop("_codes", "_repair")


def repaired_turns(examined: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``place`` from 0, ``role`` and ``text``."""
    placed = repairs.select("conv_id", F.posexplode("places").alias("place", "_p")).select(
        "conv_id", "place", F.col("_p.row").alias("row"), F.col("_p.role").alias("new_role")
    )
    return placed.join(examined.select("conv_id", "row", "role", "text"), ["conv_id", "row"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repairs of all conversations (see :func:`plan_repairs`) and their turns afterwards.

    Repeated rows are faults like any other. An empty table gives two empty ones.
    """
    examined = checkpointed(examine_turns(turns))
    repairs = checkpointed(plan_repairs(examined))
    return repairs, repaired_turns(examined, repairs)
