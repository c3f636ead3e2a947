"""The session rule.

Rows of one key ``(device_id, product)`` are read in the order
``timestamp, tie, session_id, event`` where ``tie`` is 0 for a stored ``n/a``
row, 1 for another stored row, 2 for a new user event and 3 for a new service
event. Each key keeps a state: an open session ``(id, last)`` or none.

* A stored row with an id sets ``(id, its timestamp)``; a stored ``n/a`` sets none.
* A new user event continues the open session when
  ``timestamp - last <= gap``, else opens ``device_id#product#timestamp``;
  either way ``last`` becomes its timestamp.
* A new service event takes the open id within the gap without moving
  ``last``; otherwise it gets ``n/a`` and the state closes.

Only stored rows and new user events ("anchors") move the state, so the rule
is two "last non-null value" scans: the previous anchor decides whether a row
is live, and the last session seed (a stored id, or an id minted by a user
event that is not live) names its session. Both scans are associative, which
makes the rule splittable: hot keys are cut into time slices
(:mod:`sessionweave.operators.skew`), every slice is scanned on its own with
window functions, and a small per-slice summary, itself scanned per key, hands
each slice the state its predecessors leave open. Everything stays inside the
JVM; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.functions.columns import is_user_event, session_id_for
from sessionweave.operators.skew import DEFAULT_MIN_SLICE_ROWS, SLICE, SPLIT, split_hot_groups
from sessionweave.schema import DEFAULT_GAP_MINUTES, MS_PER_HOUR, MS_PER_MINUTE, NA, USER_EVENTS

EVENT_COLUMNS = ("device_id", "timestamp", "event", "product")
SESSION_COLUMNS = EVENT_COLUMNS + ("session_id",)
# Places of new rows, 8 bytes each, that are sent to every task rather than shuffling the history.
MOST_BROADCAST_PLACES = 2_000_000

def _gap(gap_ms: int | Column) -> Column:
    return F.lit(int(gap_ms)).cast("long") if isinstance(gap_ms, int) else gap_ms


def _tie(user_events: Iterable[str]) -> Column:
    sid = F.col("session_id")
    return (
        F.when(sid.isNull(), F.when(is_user_event("event", user_events), 2).otherwise(3))
        .when(sid == NA, 0)
        .otherwise(1)
    )


def _within(prev: Column, ts: Column, gap: Column) -> Column:
    """The anchor ``prev`` (struct t, o) leaves a session open at ``ts``."""
    return F.coalesce(prev.getField("o") & (ts - prev.getField("t") <= gap), F.lit(False))


def _slice_scan(df: DataFrame, slice_keys: list[str], gaps: list[Column]) -> DataFrame:
    """Scan each slice on its own: previous anchor, first anchor, and per gap the local seeds."""
    w = Window.partitionBy(*slice_keys).orderBy("timestamp", "_tie", "session_id", "event")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ts = F.col("timestamp")
    anchor = F.col("_tie") < 3
    prev_anchor = F.struct(ts.alias("t"), (F.col("_tie") > 0).alias("o"))
    first_anchor = F.struct(ts.alias("t"), F.col("_tie").alias("k"))
    scanned = df.select(
        "*",
        F.last(F.when(anchor, prev_anchor), ignorenulls=True).over(before).alias("_pa"),
        F.first(F.when(anchor, first_anchor), ignorenulls=True).over(upto).alias("_fa"),
    )
    # Seeds whose value is known inside the slice: stored ids, and user events that
    # follow another anchor of the slice without being live. Only these depend on the gap.
    for i, gap in enumerate(gaps):
        seed = F.when(F.col("_tie") == 1, F.col("session_id")).when(
            (F.col("_tie") == 2) & F.col("_pa").isNotNull() & ~_within(F.col("_pa"), ts, gap),
            session_id_for(),
        )
        scanned = scanned.withColumn(f"_ds{i}", seed).withColumn(
            f"_lc{i}", F.last(f"_ds{i}", ignorenulls=True).over(upto)
        )
    return scanned


def _slice_summaries(scanned: DataFrame, group: list[str], slice_keys: list[str], gaps: list[Column]) -> DataFrame:
    """Per slice of a split key, the anchor and (per gap) the session earlier slices leave open."""
    order = F.struct("timestamp", "_tie", "session_id", "event")
    anchor = F.col("_tie") < 3
    ts = F.col("timestamp")
    summary = scanned.groupBy(*slice_keys).agg(
        F.max_by(F.struct(ts.alias("t"), (F.col("_tie") > 0).alias("o")), F.when(anchor, order)).alias("_la"),
        F.min_by(F.struct(ts.alias("t"), F.col("_tie").alias("k")), F.when(anchor, order)).alias("_fa0"),
        *[
            F.max_by(F.col(f"_ds{i}"), F.when(F.col(f"_ds{i}").isNotNull(), order)).alias(f"_lds{i}")
            for i in range(len(gaps))
        ],
    )
    earlier = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_ci", F.last("_la", ignorenulls=True).over(earlier))
    for i, gap in enumerate(gaps):
        first_live = _within(F.col("_ci"), F.col("_fa0.t"), gap)
        opened = F.when(
            (F.col("_fa0.k") == 2) & ~first_live, session_id_for("device_id", "product", F.col("_fa0.t"))
        )
        summary = summary.withColumn(f"_os{i}", F.coalesce(F.col(f"_lds{i}"), opened))
        summary = summary.withColumn(f"_cs{i}", F.last(f"_os{i}", ignorenulls=True).over(earlier))
    return summary.select(*slice_keys, "_ci", *[f"_cs{i}" for i in range(len(gaps))])


def label_sessions_by_gap(
    rows: DataFrame,
    gaps: Mapping[str, int | Column],
    *,
    user_events: Iterable[str] = USER_EVENTS,
    by: Sequence[str] = (),
    min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS,
) -> DataFrame:
    """Label the new rows (null ``session_id``) of ``rows`` once per gap, in a single pass.

    ``gaps`` maps an output column to a gap in milliseconds. The previous-anchor
    scan does not depend on the gap, so every gap shares one shuffle and one
    sort; only the seeds and the carried ids are computed per gap.
    ``rows`` needs ``device_id, timestamp, event, product, session_id``; other
    columns pass through, and ``by`` names extra key columns. Returns the new
    rows only, one per input row; stored rows are not returned.
    """
    user_events = tuple(user_events)
    names = list(gaps)
    gap_cols = [_gap(gaps[n]) for n in names]
    group = [*by, "device_id", "product"]
    slice_keys = [*group, SLICE]
    extra = [c for c in rows.columns if c not in SESSION_COLUMNS and c not in names]

    tagged = rows.withColumn("_tie", _tie(user_events))
    sliced, any_split = split_hot_groups(tagged, group, "timestamp", min_slice_rows=min_slice_rows)

    labelled = _slice_scan(sliced, slice_keys, gap_cols).where(F.col("session_id").isNull())
    if any_split:
        # The hand-over summaries need only the rows of split keys; scanning them
        # separately keeps the main scan to a single pass over all rows.
        summaries = _slice_summaries(
            _slice_scan(sliced.where(F.col(SPLIT)), slice_keys, gap_cols), group, slice_keys, gap_cols
        )
        labelled = labelled.join(F.broadcast(summaries), on=slice_keys, how="left")
    else:
        labelled = labelled.withColumn("_ci", F.lit(None).cast("struct<t:bigint,o:boolean>"))
        for i in range(len(names)):
            labelled = labelled.withColumn(f"_cs{i}", F.lit(None).cast("string"))
    ts = F.col("timestamp")
    tie = F.col("_tie")
    prev = F.coalesce(F.col("_pa"), F.col("_ci"))
    labels = []
    for i, (name, gap) in enumerate(zip(names, gap_cols)):
        live = _within(prev, ts, gap)
        first_opened = F.when(
            (F.col("_fa.k") == 2) & ~_within(F.col("_ci"), F.col("_fa.t"), gap),
            session_id_for("device_id", "product", F.col("_fa.t")),
        )
        carried = F.coalesce(F.col(f"_lc{i}"), first_opened, F.col(f"_cs{i}"))
        labels.append(F.when((tie == 2) | ((tie == 3) & live), carried).otherwise(F.lit(NA)).alias(name))
    return labelled.select(*EVENT_COLUMNS, *labels, *extra)


def label_sessions(
    rows: DataFrame,
    gap_ms: int | Column,
    *,
    user_events: Iterable[str] = USER_EVENTS,
    by: Sequence[str] = (),
    min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS,
) -> DataFrame:
    """Label the new rows (null ``session_id``) of ``rows`` against its stored rows.

    ``rows`` needs ``device_id, timestamp, event, product, session_id``; other
    columns pass through. ``by`` names extra key columns. Returns the new rows
    only, one per input row, with ``session_id`` filled and never null; stored
    rows are not returned.
    """
    return label_sessions_by_gap(
        rows, {"session_id": gap_ms}, user_events=user_events, by=by, min_slice_rows=min_slice_rows
    )


def previous_user_event(events: DataFrame, *, user_events: Iterable[str] = USER_EVENTS) -> DataFrame:
    """Add ``is_user`` and ``previous_ts``, the time of the key's last user event before the row.

    With no stored sessions this pause is all that the session rule looks at, whatever the
    gap. User events come before service events of the same time. Null where there is none.
    """
    group = ["device_id", "product"]
    tagged = events.withColumn("is_user", is_user_event("event", tuple(user_events)))
    sliced, any_split = split_hot_groups(tagged, group)
    user_ts = F.when(F.col("is_user"), F.col("timestamp"))
    order = Window.partitionBy(*group, SLICE).orderBy("timestamp", F.desc("is_user"))
    before = F.max(user_ts).over(order.rowsBetween(Window.unboundedPreceding, -1))
    local = sliced.withColumn("previous_ts", before)
    if any_split:
        earlier = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
        carried = (
            sliced.where(F.col(SPLIT))
            .groupBy(*group, SLICE)
            .agg(F.max(user_ts).alias("_last"))
            .select(*group, SLICE, F.max("_last").over(earlier).alias("_carry"))
        )
        local = local.join(F.broadcast(carried), [*group, SLICE], "left").withColumn(
            "previous_ts", F.coalesce("previous_ts", "_carry")
        )
    return local.select(*events.columns, "is_user", "previous_ts")


def sessions_by_gap(
    events: DataFrame, gaps: Sequence[int], *, user_events: Iterable[str] = USER_EVENTS
) -> DataFrame:
    """Per gap in minutes: sessions of a labelling from scratch, rows left ``n/a``, and all rows.

    A session is counted at the event that opens it. Keys holding a ``#`` may share
    session ids with other keys; their openings are grouped by id first.
    """
    paused = previous_user_event(events, user_events=user_events)
    shared = F.concat("device_id", "product").contains("#")
    openings, outside = {}, {}
    for gap in gaps:
        apart = F.coalesce(F.col("timestamp") - F.col("previous_ts") > gap * MS_PER_MINUTE, F.lit(True))
        openings[gap] = F.count(F.when(F.col("is_user") & apart, 1)).alias(f"_s{gap}")
        outside[gap] = F.count(F.when(~F.col("is_user") & apart, 1)).alias(f"_n{gap}")
    per_id = paused.groupBy(F.when(shared, session_id_for()).alias("_id")).agg(
        *openings.values(), *outside.values(), F.count(F.lit(1)).alias("_rows")
    )
    once = lambda n: F.when(F.col("_id").isNull(), F.col(n)).otherwise(F.least(F.col(n), F.lit(1)))
    totals = per_id.agg(
        F.array(
            *[
                F.struct(
                    F.lit(int(gap)).alias("gap_minutes"),
                    F.coalesce(F.sum(once(f"_s{gap}")), F.lit(0)).alias("sessions"),
                    F.coalesce(F.sum(f"_n{gap}"), F.lit(0)).alias("na_rows"),
                    F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
                )
                for gap in gaps
            ]
        ).alias("_gaps")
    )
    return totals.select(F.inline("_gaps"))


def rows_to_label(
    new_events: DataFrame, history: DataFrame, *, prune_history: bool = False, reach_ms: int | None = None
) -> DataFrame:
    """New events and stored rows as one table for :func:`label_sessions`; new ones have no ``session_id``.

    With ``prune_history`` only stored rows that can change a label stay: those of keys with
    new rows and, given the session gap as ``reach_ms``, of the hours in which a new row of
    the key lies or begins to look back. An older row has closed its session by then.
    """
    new_rows = new_events.select(*EVENT_COLUMNS).withColumn("session_id", F.lit(None).cast("string"))
    stored = history.select(*EVENT_COLUMNS, F.col("session_id").cast("string"))
    if not prune_history:
        return new_rows.unionByName(stored)
    key = ["device_id", "product"]
    unlabelled = stored.where(F.col("session_id").isNull())
    wanted = new_rows.unionByName(unlabelled)
    if reach_ms is None:
        return new_rows.unionByName(stored.join(wanted.select(*key).distinct(), key, "left_semi"))
    # Spans at least as long as the gap, so a row looks back into its own and one more at most.
    span = lambda ts: F.floor(ts / F.lit(max(reach_ms, MS_PER_HOUR)))
    ts = F.col("timestamp")
    # One number stands for key and span; if two share it, a row more is kept, which changes no label.
    place = lambda at: F.xxhash64(*key, at)
    spans = F.array_distinct(F.array(span(ts), span(ts - reach_ms)))
    near = wanted.select(*key, F.explode(spans).alias("_span")).select(place(F.col("_span")).alias("_near")).distinct().checkpoint()
    near = F.broadcast(near) if near.count() <= MOST_BROADCAST_PLACES else near.hint("shuffle_hash")
    kept = stored.withColumn("_near", place(span(ts))).join(near, "_near", "left_semi").drop("_near")
    return new_rows.unionByName(kept)


def enrich_sessions(
    new_events: DataFrame,
    history: DataFrame,
    *,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    user_events: Iterable[str] = USER_EVENTS,
    min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS,
    prune_history: bool = False,
    gaps: DataFrame | None = None,
) -> DataFrame:
    """Label new events, continuing the sessions that stored rows began.

    ``new_events`` has typed ``device_id, timestamp, event, product``;
    ``history`` has stored session rows (extra columns are ignored). Stored rows
    with a null ``session_id`` were never labelled and count as new, so they are
    returned too. History itself is never rewritten: stored ids are inherited
    verbatim and a stored ``n/a`` closes the session.

    With ``prune_history``, stored rows that can never change a label are dropped by a
    semi-join before they are sorted (see :func:`rows_to_label`). It pays when few of the
    stored rows lie near new ones, as in a daily run.

    ``gaps`` (``product, gap_ms``, one row per product) sets gaps of their own for products;
    those without one keep ``gap_minutes``.
    """
    reach = None if gaps is not None else gap_minutes * MS_PER_MINUTE
    rows = rows_to_label(new_events, history, prune_history=prune_history, reach_ms=reach)
    if gaps is not None:
        own = rows.join(gaps.select("product", F.col("gap_ms").alias("_gap")), "product", "left")
        # The gap follows from the product, so as part of the key it splits no key.
        return label_sessions(
            own.fillna(gap_minutes * MS_PER_MINUTE, ["_gap"]),
            F.col("_gap"),
            user_events=user_events,
            by=["_gap"],
            min_slice_rows=min_slice_rows,
        ).drop("_gap")
    return label_sessions(
        rows,
        gap_minutes * MS_PER_MINUTE,
        user_events=user_events,
        min_slice_rows=min_slice_rows,
    )


def sessionize(
    events: DataFrame,
    *,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    user_events: Iterable[str] = USER_EVENTS,
    min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS,
) -> DataFrame:
    """Label events from scratch, with no stored sessions; extra columns pass through."""
    return label_sessions(
        events.withColumn("session_id", F.lit(None).cast("string")),
        gap_minutes * MS_PER_MINUTE,
        user_events=user_events,
        min_slice_rows=min_slice_rows,
    )
