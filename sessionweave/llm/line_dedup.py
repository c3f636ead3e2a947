"""Removal of repeated passages, found as content-defined chunks of short lines.

Copies rarely keep their line breaks, so a line is taken as short as it gets: a word with
the space or break that ends it (or a sentence, in scripts without spaces). Each line gets
a hash, and a hash rolls over ``ROLLED_LINES`` lines at a time. Wherever the rolling hash is
the smallest of ``WINDOW`` in a row, a chunk of ``CHUNK_LINES`` lines begins. That depends on
nearby words only, so a passage copied into other surroundings is cut at the same places,
and no ``WINDOW + CHUNK_LINES - 1`` words in a row are without a chunk.

Only hashes and places of chunks are compared across the collection. Chunks in a row that
follow the same first copy make up a passage. Its text and that of the first copy are then
fetched, compared word by word, and grown to both sides as far as they agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.llm.tables import broadcast_if_small, checkpointed, let, stored

#: Repeated passages with fewer characters are never removed.
MIN_CHARS = 100
#: Lines in a chunk, and lines under one rolling hash.
CHUNK_LINES = 18
ROLLED_LINES = 2
#: Rolling hashes of which the smallest begins a chunk, found as the least of several stretches.
_STRETCH, _STRETCHES = 5, 6
WINDOW = _STRETCH * _STRETCHES

#: First copies broadcast at most.
BROADCAST_COPIES = 250_000

_STOPS = "。！？"
# Marks a space that the text doesn't have; a character that no text should hold.
_NO_SPACE = "\uFFFF"

# Places are mixed by an odd factor, so that of equal hashes in a row not each begins a chunk.
_PLACE_BITS = 28
_MIX = 0x9E3779B
_UNMIX = pow(_MIX, -1, 2**_PLACE_BITS)


def _unspaced(text: Column) -> Column:
    """Whether a text has sentences that end without a space."""
    return F.greatest(*[F.contains(text, F.lit(stop)) for stop in _STOPS])


def _spaced(text: Column, line_end: str, stop_end: str) -> Column:
    """``text`` with a space after every short line, so that a fast split finds them all."""
    spaced = F.replace(text, F.lit("\n"), F.lit(line_end))
    return F.when(_unspaced(text), F.regexp_replace(spaced, f"(?<=[{_STOPS}])", stop_end)).otherwise(spaced)


def split_lines(text: Column) -> Column:
    """The short lines of a text (null: null). A line keeps the break that ends it, but not the space."""
    return F.split(_spaced(text, "\n ", f"{_NO_SPACE} "), " ")


def join_lines(lines: Column) -> Column:
    """The text that ``split_lines`` cut."""
    text = F.replace(F.array_join(lines, " "), F.lit("\n "), F.lit("\n"))
    return F.when(_unspaced(text), F.replace(text, F.lit(f"{_NO_SPACE} "), F.lit(""))).otherwise(text)


def _bare_lines(text: Column) -> Column:
    """The lines of ``split_lines`` without what ends them, so that copies may break elsewhere."""
    return F.split(_spaced(text, " ", " "), " ")


def _low_bits(value: Column) -> Column:
    return value.bitwiseAND(F.lit(2**_PLACE_BITS - 1))


def _rolling_hashes(lines: Column) -> Column:
    """For every line that a chunk can begin at, its rolling hash, with the mixed place in the low bits."""
    place = lambda i: _low_bits(i * F.lit(_MIX).cast("long"))
    rolled = lambda line, i: F.xxhash64(line, F.get(lines, i + 1)).bitwiseAND(F.lit(-(2**_PLACE_BITS)))
    return F.transform(F.slice(lines, F.lit(1), F.size(lines) - CHUNK_LINES + 1), lambda line, i: rolled(line, i).bitwiseOR(place(i)))


def _smallest(values: Column, number: int, apart: int) -> Column:
    """From each value on, the smallest of ``number`` values that many places ``apart``."""
    return F.transform(values, lambda x, i: F.least(x, *[F.get(values, i + apart * k) for k in range(1, number)]))


def _chunks(text: Column) -> Column:
    """The chunks of a text: ``start``, the line each begins at, and ``hash``."""
    place = lambda low: _low_bits(_low_bits(low) * F.lit(_UNMIX)).cast("int")
    whole = lambda low, rolled: F.slice(low, F.lit(1), F.greatest(F.size(rolled) - WINDOW + 1, F.lit(1)))
    starts = lambda lines: let(
        _rolling_hashes(lines),
        lambda rolled: let(
            _smallest(rolled, _STRETCH, 1), lambda low: F.array_distinct(whole(_smallest(low, _STRETCHES, _STRETCH), rolled))
        ),
    )
    chunk = lambda lines, at: F.struct(at.alias("start"), F.xxhash64(F.slice(lines, at + 1, F.lit(CHUNK_LINES))).alias("hash"))
    return let(
        _bare_lines(text),
        lambda lines: F.when(F.size(lines) >= CHUNK_LINES, F.transform(starts(lines), lambda low: chunk(lines, place(low)))),
    )


def _repeated_ranges(chunks: DataFrame) -> DataFrame:
    """Stretches of lines with chunks that follow one first copy: ``start`` to ``end``, there from ``first_start`` on."""
    repeated = checkpointed(chunks.groupBy("hash").count().where("count > 1").select("hash"))
    copies = stored(chunks.join(broadcast_if_small(repeated), "hash", "left_semi"))
    place = F.struct("doc", "start")
    first = checkpointed(copies.groupBy("hash").agg(F.min(place).alias("first")))
    order = Window.partitionBy("doc").orderBy("start")
    source = F.struct("first.doc", (F.col("start") - F.col("first.start")).alias("shift"))
    # Between chunks further apart, the comparison finds what agrees and what doesn't.
    near = F.col("start") <= F.lag("start").over(order) + CHUNK_LINES + 2 * WINDOW
    return (
        copies.join(broadcast_if_small(first, BROADCAST_COPIES), "hash")
        .where(place != F.col("first"))
        .withColumn("_begins", F.when((source == F.lag(source).over(order)) & near, 0).otherwise(1))
        .withColumn("_run", F.sum("_begins").over(order))
        .groupBy("doc", "_run")
        .agg(F.min("start").alias("start"), (F.max("start") + CHUNK_LINES).alias("end"), F.min("first").alias("_first"))
        .select("doc", "start", "end", F.col("_first.doc").alias("first_doc"), F.col("_first.start").alias("first_start"))
    )


def _fetched(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """The bare ``lines`` of each distinct ``range`` (document, first line, line after the last), joined by spaces.

    ``first``, the range to compare it with, stays beside it.
    """
    wanted = ranges.groupBy("range.doc").agg(F.collect_set(F.struct("range", "first")).alias("_ranges"))
    cut = lambda lines: F.transform(
        "_ranges",
        lambda r: F.struct(
            r["range"].alias("range"),
            r["first"].alias("first"),
            F.array_join(F.slice(lines, r["range"]["low"] + 1, r["range"]["high"] - r["range"]["low"]), " ").alias("lines"),
        ),
    )
    return texts.join(broadcast_if_small(wanted), "doc").select(F.inline(let(_bare_lines(F.col("text")), cut)))


def _passages(texts: DataFrame, ranges: DataFrame, min_chars: int) -> DataFrame:
    """Compare ranges and what surrounds them with their first copies: lines ``low`` to ``high`` of ``doc`` that agree."""
    reach = WINDOW + ROLLED_LINES
    before = F.least(F.lit(reach), "start", "first_start")
    around = lambda doc, start: F.struct(
        F.col(doc).alias("doc"), (F.col(start) - before).alias("low"), (F.col(start) + F.col("end") - F.col("start") + reach).alias("high")
    )
    ranges = ranges.select(around("doc", "start").alias("range"), around("first_doc", "first_start").alias("first"))
    asked = F.explode(F.array(F.struct("range", "first"), F.struct(F.col("first").alias("range"), F.lit(None).alias("first"))))
    lines = stored(_fetched(texts, ranges.select(asked.alias("_r")).select("_r.*")))
    firsts = lines.where("first is null").select(F.col("range").alias("first"), F.col("lines").alias("first_lines"))
    compared = lines.join(firsts, "first").select("range", *[F.split(c, " ").alias(c) for c in ("lines", "first_lines")])
    equal = F.zip_with("lines", "first_lines", lambda a, b: F.coalesce(a == b, F.lit(False)))
    differing = let(
        equal, lambda e: F.filter(F.transform(F.concat(e, F.array(F.lit(False))), lambda same, i: F.when(same, -1).otherwise(i)), lambda i: i >= 0)
    )
    # Lines that agree lie between two that differ.
    agreeing = let(
        F.concat(F.array(F.lit(-1)), differing),
        lambda d: F.filter(
            F.transform(d, lambda at, i: F.struct((at + 1).alias("low"), F.get(d, i + 1).alias("high"))),
            lambda r: (r["high"] - r["low"] >= CHUNK_LINES)
            & (F.length(F.array_join(F.slice("lines", r["low"] + 1, r["high"] - r["low"]), " ")) >= min_chars),
        ),
    )
    return compared.select("range", F.inline(agreeing)).select(
        "range.doc", (F.col("range.low") + F.col("low")).alias("low"), (F.col("range.low") + F.col("high")).alias("high")
    )


def _without_overlaps(passages: DataFrame) -> DataFrame:
    """Per document, its passages in order as disjoint ``ranges``."""
    order = Window.partitionBy("doc").orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        passages.withColumn("_apart", F.when(F.col("low") <= reached, 0).otherwise(1))
        .withColumn("_part", F.sum("_apart").over(order))
        .groupBy("doc", "_part")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list(F.struct("low", "high"))).alias("ranges"))
    )


def remove_repeated_chunks(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove every repeated passage but its first copy, by document id and place.

    Returns ``docs`` with ``text`` shortened, and adds ``removed_lines`` and
    ``removed_chars``. Passages of ``WINDOW + CHUNK_LINES`` words or more are always found,
    some shorter ones too. A text may end up empty. A null text stays null. Rows alike in id
    and text count as one document: each keeps the first copies. Copies inside one document
    are removed like any other. White space between words makes no difference unless there
    is more of it. ``removed_lines`` counts the line and sentence ends removed.

    A passage is removed as far as it agrees with the earliest document that has its chunk;
    a later one may have more of it, and then up to ``WINDOW`` words stay at its ends.

    Every removed word has an equal one in an earlier document, or earlier in its own, so
    the first copy of each passage always stays.
    """
    body = F.col(f"`{text}`")
    doc = F.struct(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(body).alias("text"))
    texts = docs.select(doc.alias("doc"), body.alias("text"))
    chunks = stored(texts.select("doc", F.inline(_chunks(F.col("text")))))
    # Stored, since sizing the join with the texts would otherwise find all ranges a second time.
    passages = _passages(texts, stored(_repeated_ranges(chunks)), min_chars)
    removed = checkpointed(_without_overlaps(passages).select(F.col("doc").alias("_doc"), F.col("ranges").alias("_ranges")))

    own = [c for c in docs.columns if c not in ("removed_lines", "removed_chars")]
    marked = docs.select(*[F.col(f"`{c}`") for c in own], doc.alias("_doc")).join(broadcast_if_small(removed), "_doc", "left")
    lows, highs = F.transform("_ranges", lambda r: r["low"]), F.transform("_ranges", lambda r: r["high"])
    between = lambda lines, starts, ends: F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a)))
    ended = lambda line: F.right(line, F.lit(1)).isin("\n", ".", "!", "?", _NO_SPACE, *_STOPS)
    last = lambda lines: F.when((F.element_at(highs, -1) == F.size(lines)) & ~ended(F.element_at(lines, -1)), 1).otherwise(0)
    shorter = lambda lines: F.struct(
        join_lines(between(lines, F.concat(F.array(F.lit(0)), highs), F.concat(lows, F.array(F.size(lines))))).alias("text"),
        (F.size(F.filter(between(lines, lows, highs), ended)) + last(lines)).alias("lines"),
    )
    cut = marked.select("*", F.when(F.col("_ranges").isNotNull(), let(split_lines(body), shorter)).alias("_s")).select(
        "*", F.col("_s.text").alias("_shorter"), F.col("_s.lines").alias("_lines")
    )
    return cut.select(
        *[F.coalesce("_shorter", body).alias(c) if c == text else F.col(f"`{c}`") for c in own],
        F.coalesce("_lines", F.lit(0)).cast("long").alias("removed_lines"),
        F.coalesce(F.length(body) - F.length("_shorter"), F.lit(0)).cast("long").alias("removed_chars"),
    )
