"""Analytics over the stored sessions table.

A stored session is a distinct ``(session_id, device_id, product)`` whose id is
neither null nor ``n/a``; its rows are all rows carrying those values. Most
reports reduce rows to one summary row per session with partial aggregation,
which is insensitive to a session holding a large share of all rows. Reports
that depend on the order of a session's rows cut hot sessions into time slices
(:mod:`sessionweave.operators.skew`) and stitch the slice boundaries from a
small per-slice summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.functions.columns import event_date, folder_date, is_user_event
from sessionweave.operators.skew import DEFAULT_MIN_SLICE_ROWS, SLICE, SPLIT, split_hot_groups
from sessionweave.schema import MS_PER_HOUR, NA
from sessionweave.sources.tables import stored_sessions

SESSION_KEY = ["session_id", "device_id", "product"]


def _nulls_or(col: str, value: str) -> tuple[Column, Column]:
    return F.col(col).isNull(), F.col(col) == F.lit(value)


def session_summary(history: DataFrame) -> DataFrame:
    """One row per stored session: first and last timestamp, duration and event counts."""
    user = is_user_event()
    return (
        stored_sessions(history)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(user, 1)).alias("user_events"),
        )
        .select(
            *SESSION_KEY,
            "first_ts",
            "last_ts",
            (F.col("last_ts") - F.col("first_ts")).alias("duration_ms"),
            "events",
            "user_events",
            (F.col("events") - F.col("user_events")).alias("service_events"),
        )
    )


def session_duration_by_day(history: DataFrame) -> DataFrame:
    """Per UTC start date: sessions, mean and longest duration, one-row sessions."""
    summary = session_summary(history)
    return summary.groupBy(event_date("first_ts").alias("start_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.count(F.when(F.col("events") == 1, 1)).alias("single_row_sessions"),
    )


def sessions_per_device(history: DataFrame) -> DataFrame:
    """Per device: stored sessions, products, rows, ``n/a`` rows and never-labelled rows."""
    is_null, is_na = _nulls_or("session_id", NA)
    in_session = ~is_null & ~is_na
    return history.groupBy("device_id").agg(
        F.countDistinct(F.when(in_session, F.struct("session_id", "product"))).alias("sessions"),
        F.countDistinct("product").alias("products"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_na, 1)).alias("na_rows"),
        F.count(F.when(is_null, 1)).alias("null_rows"),
    )


def top_products_by_sessions(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most stored sessions; ties to the smaller product."""
    per_product = session_summary(history).groupBy("product").agg(F.count(F.lit(1)).alias("sessions"))
    top = per_product.orderBy(F.desc("sessions"), "product").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("sessions"), "product"))
    return top.select(rank.cast("int").alias("rank"), "product", "sessions")


def events_per_session_histogram(history: DataFrame) -> DataFrame:
    """How many stored sessions hold each row count."""
    return (
        session_summary(history)
        .groupBy("events")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def na_share_by_product(history: DataFrame) -> DataFrame:
    """Per product: rows, ``n/a`` rows, never-labelled rows and the ``n/a`` share."""
    is_null, is_na = _nulls_or("session_id", NA)
    counts = history.groupBy("product").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_na, 1)).alias("na_rows"),
        F.count(F.when(is_null, 1)).alias("null_rows"),
    )
    return counts.withColumn("na_share", F.col("na_rows") / F.col("rows"))


def service_attachment_rate(history: DataFrame) -> DataFrame:
    """Per exact event code: rows, rows inside a session, that share, and whether it is a user event."""
    is_null, is_na = _nulls_or("session_id", NA)
    counts = history.groupBy("event").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~is_null & ~is_na, 1)).alias("in_session")
    )
    return counts.select(
        "event", "rows", "in_session", (F.col("in_session") / F.col("rows")).alias("share"),
        is_user_event().alias("is_user"),
    )


def cross_midnight_sessions(history: DataFrame) -> DataFrame:
    """Stored sessions whose first and last rows fall on different UTC dates."""
    summary = session_summary(history).select(
        *SESSION_KEY, event_date("first_ts").alias("first_date"), event_date("last_ts").alias("last_date")
    )
    return summary.where(F.col("first_date") != F.col("last_date")).withColumn(
        "days_spanned", F.datediff("last_date", "first_date")
    )


def partition_row_counts(history: DataFrame) -> DataFrame:
    """Per stored day folder: rows, distinct session ids, first and last timestamp."""
    is_null, is_na = _nulls_or("session_id", NA)
    return history.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.when(~is_null & ~is_na, F.col("session_id"))).alias("sessions"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )


def history_null_ids(history: DataFrame) -> DataFrame:
    """Per folder date: rows, rows never labelled, rows labelled ``n/a``."""
    is_null, is_na = _nulls_or("session_id", NA)
    return history.groupBy(folder_date().alias("folder_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_null, 1)).alias("null_rows"),
        F.count(F.when(is_na, 1)).alias("na_rows"),
    )


def history_partition_mismatch(history: DataFrame) -> DataFrame:
    """Stored rows filed under a day folder other than their UTC event date."""
    return history.select(
        "device_id", "timestamp", "event", "product", "session_id",
        folder_date().alias("folder_date"), event_date().alias("utc_date"),
    ).where(F.col("folder_date") != F.col("utc_date"))


def key_open_state(history: DataFrame) -> DataFrame:
    """Per key, the session the stored rows leave open: the id and time of the deciding row.

    The deciding row is the last labelled row in the order timestamp, ``n/a``
    first, then id; ``max_by`` finds it with partial aggregation.
    """
    labelled = history.where(F.col("session_id").isNotNull())
    order = F.struct("timestamp", (F.col("session_id") != F.lit(NA)).alias("_not_na"), "session_id")
    last = labelled.groupBy("device_id", "product").agg(
        F.max_by(F.struct("session_id", "timestamp"), order).alias("_last")
    )
    is_open = F.col("_last.session_id") != F.lit(NA)
    return last.select(
        "device_id",
        "product",
        F.when(is_open, F.col("_last.session_id")).alias("session_id"),
        F.when(is_open, F.col("_last.timestamp")).alias("last_ts"),
    )


def approx_session_duration_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: stored sessions and approximate 50th, 90th and 99th percentile durations."""
    summary = session_summary(history)
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return summary.groupBy("product").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "product",
        "sessions",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p90_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def sample_sessions(history: DataFrame, fraction: float, seed: int) -> DataFrame:
    """All rows of a seeded random sample of stored sessions.

    Each session is kept when a hash of its key and the seed falls below
    ``fraction``, so every row decides on its own: no shuffle, no join, and the
    same seed always yields the same sessions.
    """
    u = (F.xxhash64(*SESSION_KEY, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return stored_sessions(history).where(u < F.lit(fraction)).select(
        "session_id", "device_id", "product", "timestamp", "event"
    )


def _sliced_sessions(history: DataFrame, min_slice_rows: int) -> tuple[DataFrame, bool]:
    rows = stored_sessions(history).select(*SESSION_KEY, "timestamp", "event")
    return split_hot_groups(rows, SESSION_KEY, "timestamp", min_slice_rows=min_slice_rows)


def session_event_sequences(history: DataFrame, *, min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS) -> DataFrame:
    """Per stored session, its event codes in (timestamp, code) order.

    Each slice sorts its own rows in parallel; a session then only concatenates
    its slices' arrays in slice order.
    """
    sliced, _ = _sliced_sessions(history, min_slice_rows)
    parts = sliced.groupBy(*SESSION_KEY, SLICE).agg(
        F.array_sort(F.collect_list(F.struct("timestamp", "event"))).alias("_rows")
    )
    whole = parts.groupBy(*SESSION_KEY).agg(
        F.array_sort(F.collect_list(F.struct(SLICE, "_rows"))).alias("_parts")
    )
    events = F.transform(F.flatten(F.transform("_parts", lambda p: p["_rows"])), lambda r: r["event"])
    return whole.select(*SESSION_KEY, events.alias("events")).withColumn(
        "length", F.size("events").cast("bigint")
    )


def _with_next_two(history: DataFrame, min_slice_rows: int) -> DataFrame:
    """Each stored-session row with the codes of the next two rows of its session."""
    sliced, any_split = _sliced_sessions(history, min_slice_rows)
    slice_keys = [*SESSION_KEY, SLICE]
    w = Window.partitionBy(*slice_keys).orderBy("timestamp", "event")
    local = sliced.withColumn("_n1", F.lead("event", 1).over(w)).withColumn("_n2", F.lead("event", 2).over(w))
    if not any_split:
        return local.select(*SESSION_KEY, "timestamp", "event", F.col("_n1").alias("next1"), F.col("_n2").alias("next2"))
    # Heads: the first two codes of every slice of a split session.
    heads = (
        sliced.where(F.col(SPLIT))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= 2)
        .groupBy(*slice_keys)
        .agg(F.array_sort(F.collect_list(F.struct("_rn", "event"))).alias("_head"))
        .withColumn("_head", F.transform("_head", lambda h: h["event"]))
    )
    following = Window.partitionBy(*SESSION_KEY).orderBy(SLICE).rowsBetween(1, 2)
    after = heads.withColumn(
        "_after", F.slice(F.flatten(F.collect_list("_head").over(following)), 1, 2)
    ).select(*slice_keys, "_after")
    joined = local.join(F.broadcast(after), on=slice_keys, how="left")
    after_col = F.coalesce(F.col("_after"), F.array().cast("array<string>"))
    n1 = F.coalesce(F.col("_n1"), F.get(after_col, 0))
    n2 = F.coalesce(
        F.col("_n2"), F.when(F.col("_n1").isNotNull(), F.get(after_col, 0)).otherwise(F.get(after_col, 1))
    )
    return joined.select(*SESSION_KEY, "timestamp", "event", n1.alias("next1"), n2.alias("next2"))


def common_event_trigrams(history: DataFrame, k: int = 20, *, min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS) -> DataFrame:
    """The ``k`` most frequent runs of three consecutive codes within stored sessions."""
    rows = _with_next_two(history, min_slice_rows)
    trigram = F.concat_ws(">", "event", "next1", "next2")
    counts = (
        rows.where(F.col("next2").isNotNull())
        .groupBy(trigram.alias("trigram"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    top = counts.orderBy(F.desc("occurrences"), "trigram").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), "trigram"))
    return top.select(rank.cast("int").alias("rank"), "trigram", "occurrences")


def session_funnel_abc(history: DataFrame, *, min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS) -> DataFrame:
    """Per product: sessions, those with an ``a``, an ``a`` then ``b``, and ``a`` then ``b`` then ``c``.

    Rows are read in (timestamp, code) order. Each slice of a session says how far it
    gets from every step that earlier slices may have reached; chaining the slices
    gives the session's last step, so a huge session is spread over tasks.
    """
    sliced, any_split = _sliced_sessions(history, min_slice_rows)
    slice_keys = [*SESSION_KEY, SLICE]
    earlier = (
        Window.partitionBy(*slice_keys).orderBy("timestamp", "event").rowsBetween(Window.unboundedPreceding, -1)
    )
    pos = F.struct("timestamp", "event")
    a, b, c = (F.col("event") == code for code in "abc")
    # From the start, only a b that follows an a counts; from step 1 on, every b does.
    marked = sliced.withColumn("_after_a", F.coalesce(F.max(a).over(earlier), F.lit(False)))
    seen = marked.groupBy(*slice_keys).agg(
        F.coalesce(F.max(a), F.lit(False)).alias("_a"),
        F.min(F.when(b & F.col("_after_a"), pos)).alias("_ab"),
        F.min(F.when(b, pos)).alias("_b"),
        F.max(F.when(c, pos)).alias("_c"),
    )
    no = F.lit(False)
    from_0 = (
        F.when(F.coalesce(F.col("_c") > F.col("_ab"), no), 3).when(F.col("_ab").isNotNull(), 2).when(F.col("_a"), 1)
    ).otherwise(0)
    from_1 = F.when(F.coalesce(F.col("_c") > F.col("_b"), no), 3).when(F.col("_b").isNotNull(), 2).otherwise(1)
    from_2 = F.when(F.col("_c").isNotNull(), 3).otherwise(2)
    if any_split:
        reached = F.array(from_0, from_1, from_2, F.lit(3))
        slices = seen.groupBy(*SESSION_KEY).agg(
            F.array_sort(F.collect_list(F.struct(SLICE, reached.alias("reached")))).alias("_slices")
        )
        last_step = F.aggregate("_slices", F.lit(0), lambda step, part: F.get(part["reached"], step))
        steps = slices.select("product", last_step.alias("_step"))
    else:
        steps = seen.select("product", from_0.alias("_step"))
    return steps.groupBy("product").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[
            F.count(F.when(F.col("_step") >= step, 1)).alias(name)
            for step, name in enumerate(("with_a", "a_then_b", "a_then_b_then_c"), 1)
        ],
    )


def overlapping_product_sessions(history: DataFrame, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Pairs of one device's stored sessions on different products whose spans overlap.

    A range join: each session is listed under every time bucket its span
    touches, and meets the sessions that *start* in those buckets. Every
    overlapping pair is found exactly once, from the session that starts later
    (ties broken by product and id). Sessions of one key are separated by the
    inactivity gap, so a bucket holds few starts per key and the equi-join on
    ``(device_id, bucket)`` stays close to the true result size.
    """
    spans = session_summary(history).select(*SESSION_KEY, "first_ts", "last_ts")
    b0 = F.floor(F.col("first_ts") / bucket_ms)
    b1 = F.floor(F.col("last_ts") / bucket_ms)
    covers = spans.select(
        "device_id",
        F.explode(F.sequence(b0, b1)).alias("bucket"),
        F.col("session_id").alias("a_id"),
        F.col("product").alias("a_product"),
        F.col("first_ts").alias("a_first"),
        F.col("last_ts").alias("a_last"),
    )
    starts = spans.select(
        "device_id",
        b0.alias("bucket"),
        F.col("session_id").alias("b_id"),
        F.col("product").alias("b_product"),
        F.col("first_ts").alias("b_first"),
        F.col("last_ts").alias("b_last"),
    )
    earlier = (F.col("a_first") < F.col("b_first")) | (
        (F.col("a_first") == F.col("b_first"))
        & (F.struct("a_product", "a_id") < F.struct("b_product", "b_id"))
    )
    pairs = covers.join(starts, ["device_id", "bucket"]).where(
        (F.col("a_product") != F.col("b_product"))
        & (F.col("a_id") != F.col("b_id"))
        & (F.col("b_first") <= F.col("a_last"))
        & earlier
    )
    return pairs.select(
        "device_id",
        F.least("a_id", "b_id").alias("session_a"),
        F.greatest("a_id", "b_id").alias("session_b"),
        (F.least("a_last", "b_last") - F.col("b_first")).alias("overlap_ms"),
    )
