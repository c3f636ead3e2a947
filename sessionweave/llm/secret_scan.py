"""Secrets in text: known key formats, and strings too random to be words.

Known formats are matched by pattern. Other candidates are long strings of one
character class (hexadecimal, or letters with digits, in one case or both). A window slides over each
candidate; its Shannon entropy is updated from the counts of the one character
that leaves and the one that enters. A candidate whose highest window entropy
reaches the threshold of its class is reported unless an allow-list pattern fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.llm.tables import let


class KnownFormat(NamedTuple):
    """Matches of ``pattern`` count when group ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int
    min_chars: int


KNOWN_FORMATS = (
    KnownFormat("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    KnownFormat("access", r"AKIA[A-Z0-9]{16,}+", 0, 20),
    KnownFormat("hex", r"[0-9a-f]{24,}+", 0, 24),
)


class RandomClass(NamedTuple):
    """Whole strings of a character class, random when a window reaches ``min_bits`` per character."""

    kind: str
    pattern: str
    min_bits: float


WINDOW = 20

RANDOM_CLASSES = (
    RandomClass("random_hex", r"(?<![A-Za-z0-9+/_=-])[0-9A-F]{20,}(?![A-Za-z0-9+/_=-])", 3.0),
    RandomClass(
        "random_text",
        r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])"
        r"(?!(?:[a-z0-9]++|[A-Z0-9]++)(?![A-Za-z0-9+/_=-]))[A-Za-z0-9+/_=-]{20,}+",
        3.8,
    ),
    # Fewer different characters give random strings less entropy.
    RandomClass("random_lower", r"(?<![A-Za-z0-9+/_=-])(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20,}+(?![A-Z+/_=-])", 3.5),
    RandomClass("random_upper", r"(?<![A-Za-z0-9+/_=-])(?=[A-Z]*[0-9])(?=[A-F0-9]*[G-Z])[A-Z0-9]{20,}+(?![a-z+/_=-])", 3.5),
)

#: Long strings that are harmless: placeholders, alphabets and paths.
ALLOW_LIST = (r"(?i)example|placeholder|changeme|x{6,}", r"(?i)abcdefgh|01234567", r"^/?(?:[A-Za-z_-]+/)+[A-Za-z0-9_-]*$")


def _placed(body: Column, pattern: str) -> Column:
    """All non-overlapping matches with their start; the text between matches gives the places."""
    return F.when(
        body.rlike(pattern),
        F.zip_with(
            F.split(body, pattern, -1),
            F.regexp_extract_all(body, F.lit(pattern), F.lit(0)),
            lambda before, found: F.struct(before.alias("before"), found.alias("found")),
        ),
    )


def _spans(kind: str, rank: int, placed: Column, fits) -> Column:
    """Spans (start, rank, end, kind) of the matches that fit; code points, end exclusive."""
    walked = F.aggregate(
        placed,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,found:string>>").alias("spans")),
        lambda s, m: F.struct(
            (s["at"] + F.length(m["before"]) + F.coalesce(F.length(m["found"]), F.lit(0))).alias("at"),
            F.when(
                m["found"].isNotNull() & fits(m["found"]),
                F.concat(
                    s["spans"],
                    F.array(
                        F.struct(
                            (s["at"] + F.length(m["before"])).alias("start"),
                            F.lit(rank).alias("rank"),
                            (s["at"] + F.length(m["before"]) + F.length(m["found"])).alias("end"),
                            F.lit(kind).alias("kind"),
                            m["found"].alias("found"),
                        )
                    ),
                ),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ),
        lambda s: s["spans"],
    )
    return F.coalesce(walked, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,found:string>>"))


def _weight(count: Column) -> Column:
    """``count * log2(count)``, 0 for none."""
    return F.when(count > 0, count * F.log2(count)).otherwise(0.0)


def highest_window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    With counts c, a window's entropy is ``log2(window) - sum(c log2 c) / window``. The
    sum is built character by character; a step changes only the counts of the
    character that enters and of the one that leaves. Shorter values have entropy 0.
    """
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(float(window) * 64).alias("least"))

    def slide(chars: Column, state: Column, i: Column) -> Column:
        kept = F.slice(chars, F.greatest(i - (window - 1), F.lit(1)), F.least(i - 1, F.lit(window - 1)))
        count = lambda c: F.size(F.filter(kept, lambda other: other == c))
        into, left = count(F.get(chars, i - 1)), count(F.get(chars, i - window - 1))
        entered = _weight(into + 1) - _weight(into)
        gone = F.when(i > window, _weight(left + 1) - _weight(left)).otherwise(0.0)
        total = state["sum"] + entered - gone
        return F.struct(total.alias("sum"), F.when(i >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    # Split once: looking characters up in a string counts from its start each time.
    least = let(
        F.split(value, ""),
        lambda chars: F.aggregate(F.sequence(F.lit(1), F.length(value)), start, lambda state, i: slide(chars, state, i), lambda s: s["least"]),
    )
    return F.when(F.length(value) >= window, F.log2(F.lit(float(window))) - least / window).otherwise(0.0)


def find_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    known: Sequence[KnownFormat] = KNOWN_FORMATS,
    classes: Sequence[RandomClass] = RANDOM_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: spans (start, end, kind, found) by start, then in the order of kinds.

    Matches of a known format are always kept, also where they overlap. A random
    string is added only where it touches none of them. A null text has no secrets.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keep = [F.col(f"`{c}`") for c in docs.columns if c != "secrets"]
    kinds = [*known, *classes]
    read = docs.select(*keep, *[_placed(body, k.pattern).alias(f"_m{i}") for i, k in enumerate(kinds)])

    def fits(k: KnownFormat | RandomClass):
        if isinstance(k, KnownFormat):
            return lambda found: F.length(F.regexp_extract(found, k.pattern, k.group)) >= k.min_chars
        allowed = lambda found: F.greatest(F.lit(False), *[found.rlike(p) for p in allow_list])
        return lambda found: ~allowed(found) & (highest_window_entropy(found) >= k.min_bits)

    spans = read.select(*keep, *[_spans(k.kind, i, F.col(f"_m{i}"), fits(k)).alias(f"_s{i}") for i, k in enumerate(kinds)])
    base = F.concat(*[F.col(f"_s{i}") for i in range(len(known))])
    more = F.concat(*[F.col(f"_s{i}") for i in range(len(known), len(kinds))]) if classes else F.slice(base, 1, 0)
    apart = spans.select(*keep, base.alias("_base"), more.alias("_more"))
    added = F.filter("_more", lambda x: ~F.exists("_base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    ordered = F.array_sort(F.concat("_base", added))
    return apart.select(
        *keep,
        F.transform(ordered, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"), x["found"].alias("found"))).alias("secrets"),
    )


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
