"""Every table job equals its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from sessionweave.plans import reference_sql, reports

TABLES = ("raw_events", "landed_files", "ingest_ledger", "session_history")
SCALES = tuple(os.environ.get("REFERENCE_SCALES", "sf0.001,odd").split(","))


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck():
    cache = {}

    def connect(folder):
        if folder not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cache[folder] = con
        return cache[folder]

    return connect


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_matches_reference_sql(spark, data_dir, duck, scale, name):
    folder = os.path.join(data_dir, scale)
    job = getattr(reports, f"{name}_job")
    got = job(spark, folder)
    con = duck(folder)
    rel = con.sql(reference_sql.BY_QUERY[name])
    expected = rel.fetchall()
    assert [c.lower() for c in got.columns] == [c.lower() for c in rel.columns]
    assert _rows(got.collect()) == _rows(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_and_full_labels_compare_by_value(spark, data_dir, duck, scale):
    """The diff and continuation jobs, rebuilt from the reference labelling of both kinds."""
    folder = os.path.join(data_dir, scale)
    con = duck(folder)
    key = ["device_id", "timestamp", "event", "product"]
    inc = con.sql(reference_sql.ENRICH_SESSIONS).df()
    full = con.sql(reference_sql.FULL_RESESSIONIZE).df()
    raw = con.sql(
        f"WITH {reference_sql._EVENTS} SELECT device_id, ts AS timestamp, event, product FROM events"
    ).df()
    inc_ids = inc.drop_duplicates(key).set_index(key)["session_id"].to_dict()
    full_ids = full[full.source == "raw"].drop_duplicates(key).set_index(key)["session_id"].to_dict()
    expected = Counter()
    for r in raw.itertuples(index=False):
        k = (r.device_id, int(r.timestamp), r.event, r.product)
        if inc_ids[k] != full_ids[k]:
            expected[k + (inc_ids[k], full_ids[k])] += 1
    got = Counter(tuple(x) for x in reports.incremental_vs_full_diff_job(spark, folder).collect())
    assert got == expected

    stored = con.sql(
        "SELECT session_id, count(*) AS n FROM session_history "
        "WHERE session_id IS NOT NULL AND session_id <> 'n/a' GROUP BY 1"
    ).df().set_index("session_id")["n"].to_dict()
    new = Counter(inc.session_id)
    continued = Counter({(s, new[s], stored[s]): 1 for s in new if s in stored})
    got = Counter(tuple(x) for x in reports.sessions_continued_from_history_job(spark, folder).collect())
    assert got == continued
