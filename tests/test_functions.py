"""Column expressions on awkward values: validity, timestamp parsing, reasons, UTC calendar."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionweave.functions import (
    event_date,
    invalid_reason,
    is_direct_csv,
    parse_timestamp,
    session_id_for,
    timestamp_text_ok,
)

# Made-up timestamp texts, valid and deliberately malformed.
TIMESTAMPS = [
    ("1772582400000", True),
    ("  1772582400000  ", True),
    ("1", True),
    ("123456789012345678", True),
    ("1234567890123456789", False),
    ("", False),
    ("   ", False),
    ("+1772582400000", False),
    ("-1", False),
    ("1.772582E+12", False),
    ("1772582400000\n", False),
    ("\t1772582400000", False),
    ("١٧٧٢", False),
    (None, False),
]


@pytest.mark.parametrize("text,ok", TIMESTAMPS)
def test_timestamp_text(spark, text, ok):
    row = spark.createDataFrame([(text,)], "t string").select(
        timestamp_text_ok("t").alias("ok"), parse_timestamp("t").alias("ts")
    ).first()
    assert row["ok"] is ok
    assert row["ts"] == (int(text.strip(" ")) if ok else None)


def test_invalid_reason_names_the_first_failing_column(spark):
    rows = [
        (None, "x", None, None),
        ("d", "x", None, None),
        ("d", "1", "", None),
        ("d", "1", "a", ""),
        ("d", "1", "a", "p"),
    ]
    df = spark.createDataFrame(rows, "device_id string, timestamp string, event string, product string")
    reasons = [r[0] for r in df.select(invalid_reason()).collect()]
    assert reasons == ["device_id", "timestamp", "event", "product", None]


def test_event_date_is_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        days = [r[0] for r in spark.createDataFrame([(1772582399999,), (1772582400000,)], "t long")
                .select(event_date("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == [dt.date(2026, 3, 3), dt.date(2026, 3, 4)]


def test_direct_csv_paths(spark):
    paths = [
        ("year=2026/month=03/day=04/a.csv", True),
        ("year=2026/month=03/day=04/retry/a.csv", False),
        ("year=2026/month=03/day=04/a.CSV", False),
        ("year=2026/month=03/day=04/a.csv.gz", False),
        ("year=2026/month=03/day=04/a.csv.processed", False),
        ("./year=2026/month=03/day=04/a.csv", False),
        ("year=2026/month=03/day=04/a.csv ", False),
    ]
    df = spark.createDataFrame(paths, "p string, expected boolean")
    assert all(r[0] == r[1] for r in df.select(is_direct_csv("p"), "expected").collect())


def test_session_id_keeps_nulls_null(spark):
    row = spark.createDataFrame([("d#1", "p", 5), (None, "p", 5)], "d string, p string, t long").select(
        session_id_for("d", "p", "t").alias("id")
    ).collect()
    assert [r["id"] for r in row] == ["d#1#p#5", None]
