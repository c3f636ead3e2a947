"""Personal data in text, found by weak supervision.

Patterns propose spans. Several simple labelers look at each span and vote that it is
personal data, that it is not, or nothing: its format, gazetteers of prefixes and
domain endings, the words before it, and how it stands in its surroundings. Nobody
labels examples by hand: expectation-maximisation estimates from the votes alone how
reliable each labeler is, and the resulting beliefs train a classifier that also sees
the kind and shape of a span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.llm.tables import checkpointed

#: Kinds with a fixed format come first: their matches are always personal data.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that the classifier decides on: national numbers, account numbers, phone numbers without a country.
WEAK_KINDS = ("national_id", "iban", "local_phone")
KINDS = BASE_KINDS + WEAK_KINDS

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WEAK = {
    "national_id": re.compile(r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "iban": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)"),
    "local_phone": re.compile(r"(?<![\w+.(-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![\w-])"),
}

#: Gazetteers: beginnings or endings that real values of a kind have.
KNOWN_PARTS = {
    "email": re.compile(r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|ch|at)$"),
    "ip": re.compile(r"^(?!0\.|127\.|255\.|22[4-9]\.|23\d\.)"),
    "card": re.compile(r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))"),
    "phone": re.compile(r"^\+(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])"),
    "national_id": re.compile(r"^(?!000|666|9)"),
    "iban": re.compile(r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"),
    "local_phone": re.compile(r"^\(?[2-9]"),
}
PERSONAL_WORDS = re.compile(r"\b(?:e-?mail|mail|contact|call|phone|tel|mobile|cell|fax|card|visa|ssn|social|iban|account|ip|address)\b", re.I)
OTHER_WORDS = re.compile(r"\b(?:version|isbn|issn|order|invoice|build|release|part|serial|model|page|figure|section|ref)\b", re.I)
CONTEXT_CHARS = 40

#: Votes: 0 against, 1 none, 2 for. Every labeler gives one.
LABELERS = ("format", "gazetteer", "context", "surroundings")
VOTES = 3

EM_STEPS = 50
CUTOFF = 0.5

SPANS = "array<struct<start:int,rank:int,end:int,code:int>>"


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(found: str) -> str:
    return "".join(c for c in found if c in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` so that long runs of letters cost nothing."""
    done = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < domain.start():
            done = domain.end()
            yield start, done


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of the kinds with a fixed format, leftmost first within a kind."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()


def _votes(text: str, kind: str, start: int, end: int) -> tuple[int, ...]:
    found, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
    digits = _digits(found)
    if kind == "iban":
        letters = found.replace(" ", "")
        number = int("".join(str(int(c, 36)) for c in letters[4:] + letters[:4]))
        right = 2 if number % 97 == 1 else 0
    elif kind == "local_phone":
        right = 2 if len({*digits}) > 3 else 0
    else:
        right = 2
    known = 2 if KNOWN_PARTS[kind].search(found) else 0
    context = 2 if PERSONAL_WORDS.search(before) else 0 if OTHER_WORDS.search(before) else 1
    beside = text[max(0, start - 1) : start] + text[end : end + 1]
    alone = 2 if all(c.isspace() or c in ".,;:()<>\"'" for c in beside) else 0 if any(c.isalnum() for c in beside) else 1
    return right, known, context, alone


def _code(kind: int, votes: Sequence[int]) -> int:
    """One number for a kind and its votes."""
    for vote in votes:
        kind = kind * VOTES + vote
    return kind


def candidate_spans(text: str | None) -> list[dict[str, int]]:
    """All proposed spans of a text, by start and then kind, with a code for kind and votes."""
    if not text or not re.search("[0-9@]", text):
        return []
    spans = [*base_spans(text)]
    taken = [(start, end) for _, start, end in spans]
    for kind, pattern in WEAK.items():
        for m in pattern.finditer(text):
            if not any(m.start() < end and start < m.end() for start, end in taken):
                spans.append((kind, *m.span()))
    ranked = sorted((start, KINDS.index(kind), end, kind) for kind, start, end in spans)
    return [{"start": s, "rank": r, "end": e, "code": _code(r, _votes(text, kind, s, e))} for s, r, e, kind in ranked]


def _candidates(texts: pd.Series) -> pd.Series:
    return pd.Series([candidate_spans(t) for t in texts])


def _decoded(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places = VOTES ** np.arange(len(LABELERS) - 1, -1, -1)
    return codes // VOTES ** len(LABELERS), codes[:, None] // places % VOTES


def estimate_beliefs(votes: np.ndarray, counts: np.ndarray, steps: int = EM_STEPS) -> np.ndarray:
    """The probability that spans with each row of ``votes`` are personal data.

    Two-class expectation-maximisation with one table of vote rates per labeler and
    class, begun from the majority of votes and smoothed by one count per cell.
    """
    belief = 1 / (1 + np.exp(-(votes - 1.0).sum(axis=1)))
    for _ in range(steps):
        log_odds = np.log(((belief * counts).sum() + 1) / (((1 - belief) * counts).sum() + 1))
        total = np.full(len(votes), log_odds)
        for column in votes.T:
            real = np.bincount(column, belief * counts, VOTES) + 1
            other = np.bincount(column, (1 - belief) * counts, VOTES) + 1
            total += np.log(real / real.sum())[column] - np.log(other / other.sum())[column]
        belief = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return belief


def train_classifier(kinds: np.ndarray, votes: np.ndarray, beliefs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression from kind and votes to the estimated beliefs."""
    x = _features(kinds, votes)
    weights = np.zeros(x.shape[1])
    share = counts / max(counts.sum(), 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - beliefs)) + 1e-4 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


def _features(kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """One column per kind, and per labeler and vote."""
    return np.hstack([np.eye(len(KINDS))[kinds], *[np.eye(VOTES)[column] for column in votes.T]])


def span_probabilities(code_counts: Mapping[int, int]) -> list[float]:
    """The classifier's probability for every code, learned from how often each occurs."""
    every = np.arange(len(KINDS) * VOTES ** len(LABELERS))
    kinds, votes = _decoded(every)
    if not code_counts:
        return [0.0] * len(every)
    seen = np.array(sorted(code_counts))
    counts = np.array([code_counts[c] for c in seen], dtype=float)
    weights = train_classifier(kinds[seen], votes[seen], estimate_beliefs(votes[seen], counts), counts)
    return (1 / (1 + np.exp(-np.clip(_features(kinds, votes) @ weights, -30, 30)))).tolist()


def find_personal_data(docs: DataFrame, *, text: str = "text", cutoff: float = CUTOFF) -> DataFrame:
    """Replace ``text`` by ``personal``: spans (start, end, kind, probability) by start, then in the order of kinds.

    Code points, end exclusive. Matches of the fixed formats always stay; the other kinds
    stay from a probability of ``cutoff``. A null text has no spans. The driver sees one
    count per kind and combination of votes, a few hundred numbers at most.
    """
    same = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "personal")]
    proposed = checkpointed(docs.select(*same, F.pandas_udf(_candidates, SPANS)(text).alias("_spans")))
    counts = proposed.select(F.explode("_spans.code").alias("code")).groupBy("code").count().collect()
    chances = F.lit(span_probabilities({r["code"]: r["count"] for r in counts}))
    kinds = F.lit(list(KINDS))

    def named(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.get(kinds, span["rank"]).alias("kind"),
            F.get(chances, span["code"]).alias("probability"),
        )

    keep = lambda span: (span["rank"] < len(BASE_KINDS)) | (F.get(chances, span["code"]) >= cutoff)
    return proposed.select(*same, F.transform(F.filter("_spans", keep), named).alias("personal"))
