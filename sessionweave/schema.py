"""Table schemas and the defaults of the session rule."""

from __future__ import annotations

from pyspark.sql import types as T

# Label written for a processed event that belongs to no session.
NA = "n/a"

# Event codes that open and extend sessions; every other code is a service event.
USER_EVENTS = ("a", "b", "c")

# Every event code the producers are known to send: user events a-c, service events d-k.
KNOWN_EVENTS = ("a", "b", "c", "d", "e", "f", "g", "h", "i", "j", "k")

DEFAULT_GAP_MINUTES = 5
DEFAULT_LOOKBACK_DAYS = 6

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Columns of a delivered CSV file, as text, in the order we emit them.
RAW_FIELDS = ("device_id", "timestamp", "event", "product")

# A typed event, ready for the session rule.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("event", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
    ]
)

# A stored session row (without its partition columns).
SESSION_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField("session_id", T.StringType(), True)]
)

PARTITION_COLUMNS = ("year", "month", "day")

# A stored session row as read back from the date-partitioned table.
STORED_SESSION_SCHEMA = T.StructType(
    SESSION_SCHEMA.fields
    + [T.StructField(name, T.IntegerType(), True) for name in PARTITION_COLUMNS]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("arrival_date", T.DateType(), False),
        T.StructField("recorded_at", T.TimestampType(), False),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("arrival_date", T.DateType(), True),
        T.StructField("device_id", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("event", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("reason", T.StringType(), False),
    ]
)
