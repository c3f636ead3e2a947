"""Column expressions shared by every job.

All calendar fields are derived arithmetically from epoch milliseconds, so they
are UTC whatever ``spark.sql.session.timeZone`` says, and every parse uses
``try_cast`` so that ANSI mode never fails a job on a dirty value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionweave.schema import MS_PER_DAY, MS_PER_HOUR, USER_EVENTS

# A delivered timestamp is valid when, trimmed of spaces, it is 1 to 18 ASCII digits.
_TIMESTAMP_TEXT = r"^[0-9]{1,18}\z"

# A file the daily run reads: directly inside a day folder, name ending in ".csv".
_DIRECT_CSV = r"^year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/[^/]*\.csv\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonempty(c: str | Column) -> Column:
    """True when the value is neither null nor the empty string (never null itself).

    Written as ``IS NOT NULL AND <> ''`` so that a filter on it reaches the
    Parquet reader as pushed filters.
    """
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def timestamp_text_ok(c: str | Column) -> Column:
    """True when the text, trimmed of spaces, is 1 to 18 ASCII digits (never null itself)."""
    c = _col(c)
    return c.isNotNull() & F.coalesce(F.trim(c).rlike(_TIMESTAMP_TEXT), F.lit(False))


def parse_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds from delivered text; null when the text is not valid."""
    c = _col(c)
    return F.when(timestamp_text_ok(c), F.trim(c).try_cast("bigint"))


def is_valid_raw(
    device_id: str | Column = "device_id",
    timestamp: str | Column = "timestamp",
    event: str | Column = "event",
    product: str | Column = "product",
) -> Column:
    """A delivered row the session rule can use: all fields present, timestamp digits."""
    return (
        nonempty(device_id)
        & timestamp_text_ok(timestamp)
        & nonempty(event)
        & nonempty(product)
    )


def invalid_reason(
    device_id: str | Column = "device_id",
    timestamp: str | Column = "timestamp",
    event: str | Column = "event",
    product: str | Column = "product",
) -> Column:
    """Name of the first failing check, in column order; null for a valid row."""
    return (
        F.when(~nonempty(device_id), F.lit("device_id"))
        .when(~timestamp_text_ok(timestamp), F.lit("timestamp"))
        .when(~nonempty(event), F.lit("event"))
        .when(~nonempty(product), F.lit("product"))
    )


def is_user_event(event: str | Column = "event", user_events: Iterable[str] = USER_EVENTS) -> Column:
    """Exact, case-sensitive membership in the user-event set."""
    return F.coalesce(_col(event).isin(list(user_events)), F.lit(False))


def session_id_for(
    device_id: str | Column = "device_id",
    product: str | Column = "product",
    timestamp: str | Column = "timestamp",
) -> Column:
    """``device_id#product#start_ms``. ``concat`` (not ``concat_ws``) keeps nulls null."""
    return F.concat(
        _col(device_id), F.lit("#"), _col(product), F.lit("#"), _col(timestamp).cast("string")
    )


def event_date(ts_ms: str | Column = "timestamp") -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    days = F.floor(_col(ts_ms) / F.lit(MS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999, the calendar Spark timestamps cover.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def instant(ts_ms: str | Column = "timestamp") -> Column:
    """Epoch milliseconds as a timestamp; null outside years 1 to 9999 instead of an overflow."""
    ms = _col(ts_ms)
    return F.when(ms.between(F.lit(_MIN_MS), F.lit(_MAX_MS)), F.timestamp_millis(ms))


def utc_hour(ts_ms: str | Column = "timestamp") -> Column:
    """Start of the UTC hour holding the instant, as a timestamp."""
    ms = _col(ts_ms)
    return instant(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def folder_date(year: str | Column = "year", month: str | Column = "month", day: str | Column = "day") -> Column:
    """The date a ``year=/month=/day=`` folder stands for."""
    return F.make_date(_col(year), _col(month), _col(day))


def is_direct_csv(path: str | Column = "file_path") -> Column:
    """True for ``year=YYYY/month=MM/day=DD/NAME.csv`` with no further folder (case matters)."""
    return F.coalesce(_col(path).rlike(_DIRECT_CSV), F.lit(False))
