"""Column expressions: validity checks, parsing, UTC calendar fields and ids."""

from sessionweave.functions.columns import (
    event_date,
    folder_date,
    instant,
    invalid_reason,
    is_direct_csv,
    is_user_event,
    is_valid_raw,
    nonempty,
    parse_timestamp,
    session_id_for,
    timestamp_text_ok,
    utc_hour,
)

__all__ = [
    "event_date",
    "folder_date",
    "instant",
    "invalid_reason",
    "is_direct_csv",
    "is_user_event",
    "is_valid_raw",
    "nonempty",
    "parse_timestamp",
    "session_id_for",
    "timestamp_text_ok",
    "utc_hour",
]
