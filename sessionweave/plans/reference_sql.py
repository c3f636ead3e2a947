"""Reference SQL (DuckDB dialect) stating what the table jobs return.

Each constant is a self-contained query over views named after the tables
(``raw_events``, ``landed_files``, ``ingest_ledger``, ``session_history``).
They are written the plain way, without slicing or other scale measures, and
serve as an independent statement of each job's result in the tests.
"""

from __future__ import annotations

# A delivered row the session rule can use, and its typed form.
_VALID = """
    device_id IS NOT NULL AND device_id <> ''
    AND event IS NOT NULL AND event <> ''
    AND product IS NOT NULL AND product <> ''
    AND coalesce(regexp_full_match(trim("timestamp"), '[0-9]{1,18}'), false)
"""
_EVENTS = f"""
events AS (
    SELECT file_path, arrival_date, device_id, CAST(trim("timestamp") AS BIGINT) AS ts, event, product
    FROM raw_events WHERE {_VALID}
)"""
_DAY = "(DATE '1970-01-01' + CAST(floor({0} / 86400000) AS INTEGER))"
_STORED = "session_id IS NOT NULL AND session_id <> 'n/a'"


def _label(rows: str, gap_ms: str = "300000", by: str = "") -> str:
    """The session rule over ``rows`` (device_id, ts, event, product, sid, ...), as CTEs ending in ``labelled``."""
    part = f"{by}, device_id, product" if by else "device_id, product"
    return f"""
tagged AS (
    SELECT *, CASE WHEN sid IS NULL THEN CASE WHEN event IN ('a', 'b', 'c') THEN 2 ELSE 3 END
                   WHEN sid = 'n/a' THEN 0 ELSE 1 END AS tie,
           row_number() OVER () AS rid
    FROM {rows}
),
prev AS (
    SELECT *, last_value(CASE WHEN tie < 3 THEN {{'t': ts, 'o': tie > 0}} END IGNORE NULLS) OVER (
        PARTITION BY {part} ORDER BY ts, tie, sid NULLS FIRST, event, rid
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pa
    FROM tagged
),
live AS (
    SELECT *, coalesce(pa.o AND ts - pa.t <= {gap_ms}, false) AS is_live FROM prev
),
seeded AS (
    SELECT *, CASE WHEN tie = 1 THEN sid
                   WHEN tie = 2 AND NOT is_live THEN device_id || '#' || product || '#' || CAST(ts AS VARCHAR) END AS seed
    FROM live
),
carried AS (
    SELECT *, last_value(seed IGNORE NULLS) OVER (
        PARTITION BY {part} ORDER BY ts, tie, sid NULLS FIRST, event, rid
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carry
    FROM seeded
),
labelled AS (
    SELECT *, CASE WHEN tie = 2 OR (tie = 3 AND is_live) THEN carry ELSE 'n/a' END AS label
    FROM carried WHERE tie >= 2
)"""


ENRICH_SESSIONS = f"""
WITH {_EVENTS},
rows AS (
    SELECT device_id, ts, event, product, CAST(NULL AS VARCHAR) AS sid FROM events
    UNION ALL
    SELECT device_id, "timestamp", event, product, session_id FROM session_history
),
{_label("rows")}
SELECT device_id, ts AS "timestamp", event, product, label AS session_id FROM labelled
"""

SESSIONIZE_COLD = f"""
WITH {_EVENTS},
rows AS (SELECT device_id, ts, event, product, CAST(NULL AS VARCHAR) AS sid FROM events),
{_label("rows")}
SELECT device_id, ts AS "timestamp", event, product, label AS session_id FROM labelled
"""

FULL_RESESSIONIZE = f"""
WITH {_EVENTS},
rows AS (
    SELECT device_id, ts, event, product, CAST(NULL AS VARCHAR) AS sid, 'raw' AS source FROM events
    UNION ALL
    SELECT device_id, "timestamp", event, product, CAST(NULL AS VARCHAR), 'stored' FROM session_history
),
{_label("rows")}
SELECT device_id, ts AS "timestamp", event, product, label AS session_id, source FROM labelled
"""

GAP_SENSITIVITY_SWEEP = f"""
WITH {_EVENTS},
rows AS (
    SELECT g.gap_minutes, device_id, ts, event, product, CAST(NULL AS VARCHAR) AS sid
    FROM events, (VALUES (1), (2), (5), (10), (30), (60), (720)) AS g(gap_minutes)
),
{_label("rows", "gap_minutes * 60000", "gap_minutes")}
SELECT CAST(gap_minutes AS INTEGER) AS gap_minutes,
       count(DISTINCT CASE WHEN label <> 'n/a' THEN label END) AS sessions,
       count(*) FILTER (WHERE label = 'n/a') AS na_rows,
       count(*) AS "rows"
FROM labelled GROUP BY gap_minutes
"""

DAILY_ACTIVITY_COUNTS = f"""
WITH {_EVENTS}
SELECT {_DAY.format("ts")} AS event_date, count(*) AS events, count(DISTINCT device_id) AS devices,
       count(DISTINCT (device_id, product)) AS keys,
       count(*) FILTER (WHERE event IN ('a', 'b', 'c')) AS user_events
FROM events GROUP BY 1
"""

TOP_KEYS_BY_EVENTS = f"""
WITH {_EVENTS},
c AS (SELECT device_id, product, count(*) AS events FROM events GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY events DESC, device_id, product) AS INTEGER) AS rank,
       device_id, product, events, events / (SELECT sum(events) FROM c) AS share
FROM c ORDER BY rank LIMIT 20
"""

INTER_EVENT_GAP_HISTOGRAM = f"""
WITH {_EVENTS},
u AS (
    SELECT ts - lag(ts) OVER (PARTITION BY device_id, product ORDER BY ts) AS gap
    FROM events WHERE event IN ('a', 'b', 'c')
)
SELECT CAST(least(floor(gap / 60000), 60) AS INTEGER) AS gap_minutes, count(*) AS pairs
FROM u WHERE gap IS NOT NULL GROUP BY 1
"""

KEY_FIRST_LAST_EVENT = f"""
WITH {_EVENTS}
SELECT device_id, product, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       min({{'t': ts, 'e': event}}).e AS first_event
FROM events GROUP BY ALL
"""

HOURLY_EVENT_COUNTS = f"""
WITH {_EVENTS}
SELECT make_timestamp((ts - ts % 3600000) * 1000) AS hour, event, count(*) AS events
FROM events GROUP BY ALL
"""

SLIDING_ACTIVE_DEVICES = f"""
WITH {_EVENTS},
w AS (
    SELECT device_id, (ts // 900000 - k) * 900000 AS s
    FROM events, (VALUES (0), (1), (2), (3)) AS o(k)
)
SELECT make_timestamp(s * 1000) AS window_start, count(DISTINCT device_id) AS devices, count(*) AS events
FROM w GROUP BY s
"""

NEXT_DAY_RETURN = f"""
WITH {_EVENTS},
a AS (SELECT DISTINCT device_id, {_DAY.format("ts")} AS d FROM events)
SELECT a.d AS event_date, count(*) AS devices, count(b.device_id) AS returned
FROM a LEFT JOIN a AS b ON b.device_id = a.device_id AND b.d = a.d + 1
GROUP BY a.d
"""

PRODUCT_SWITCHES = f"""
WITH {_EVENTS},
p AS (
    SELECT device_id, product, lag(product) OVER (PARTITION BY device_id ORDER BY ts, product, event) AS prev
    FROM events
)
SELECT device_id, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> product) AS switches,
       count(DISTINCT product) AS products
FROM p GROUP BY device_id
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> product) > 0
"""

LATE_ARRIVAL_PROFILE = f"""
WITH {_EVENTS}
SELECT arrival_date, CAST(arrival_date - {_DAY.format("ts")} AS INTEGER) AS lateness_days, count(*) AS events
FROM events GROUP BY ALL
"""

EVENTS_BEYOND_LOOKBACK = f"""
WITH {_EVENTS}
SELECT file_path, arrival_date, device_id, ts AS "timestamp", event, product,
       CAST(arrival_date - {_DAY.format("ts")} AS INTEGER) AS lateness_days
FROM events
WHERE regexp_full_match(file_path, 'year=[0-9]{{4}}/month=[0-9]{{2}}/day=[0-9]{{2}}/[^/]*\\.csv')
  AND {_DAY.format("ts")} < arrival_date - 6
"""

VALIDATE_RAW_ROWS = """
WITH f AS (
    SELECT file_path,
           device_id IS NULL OR device_id = '' AS bd,
           NOT coalesce(regexp_full_match(trim("timestamp"), '[0-9]{1,18}'), false) AS bt,
           event IS NULL OR event = '' AS be,
           product IS NULL OR product = '' AS bp
    FROM raw_events
)
SELECT file_path, count(*) AS "rows", count(*) FILTER (WHERE NOT (bd OR bt OR be OR bp)) AS valid_rows,
       count(*) FILTER (WHERE bd) AS bad_device, count(*) FILTER (WHERE bt) AS bad_timestamp,
       count(*) FILTER (WHERE be) AS bad_event, count(*) FILTER (WHERE bp) AS bad_product
FROM f GROUP BY file_path
"""

QUARANTINE_INVALID_ROWS = """
SELECT file_path, arrival_date, device_id, "timestamp", event, product,
       CASE WHEN device_id IS NULL OR device_id = '' THEN 'device_id'
            WHEN NOT coalesce(regexp_full_match(trim("timestamp"), '[0-9]{1,18}'), false) THEN 'timestamp'
            WHEN event IS NULL OR event = '' THEN 'event'
            ELSE 'product' END AS reason
FROM raw_events
WHERE device_id IS NULL OR device_id = '' OR event IS NULL OR event = '' OR product IS NULL OR product = ''
   OR NOT coalesce(regexp_full_match(trim("timestamp"), '[0-9]{1,18}'), false)
"""

EXACT_DUPLICATE_EVENTS = f"""
WITH {_EVENTS}
SELECT device_id, ts AS "timestamp", event, product, count(*) AS copies,
       count(DISTINCT file_path) AS files, min(arrival_date) AS first_arrival
FROM events GROUP BY device_id, ts, event, product HAVING count(*) > 1
"""

DEDUPE_RAW_EVENTS = f"""
WITH {_EVENTS}
SELECT device_id, ts AS "timestamp", event, product,
       min({{'a': arrival_date, 'f': file_path}}).a AS arrival_date,
       min({{'a': arrival_date, 'f': file_path}}).f AS file_path
FROM events GROUP BY device_id, ts, event, product
"""

_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"

EVENT_CODE_VARIANTS = f"""
WITH c AS (
    SELECT event, lower(regexp_replace(event, '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS normalized, count(*) AS "rows"
    FROM raw_events
    WHERE event IS NOT NULL AND event NOT IN ('a', 'b', 'c', 'd', 'e', 'f', 'g', 'h', 'i', 'j', 'k')
    GROUP BY event
)
SELECT event, normalized, "rows", normalized IN ('a', 'b', 'c') AS user_if_cleaned FROM c
"""

DEVICE_ID_VARIANTS = f"""
WITH r AS (SELECT device_id, count(*) AS n FROM raw_events WHERE device_id IS NOT NULL GROUP BY 1),
h AS (SELECT device_id, count(*) AS n FROM session_history WHERE device_id IS NOT NULL GROUP BY 1),
s AS (
    SELECT coalesce(r.device_id, h.device_id) AS device_id, coalesce(r.n, 0) AS raw_rows, coalesce(h.n, 0) AS stored_rows
    FROM r FULL OUTER JOIN h ON r.device_id = h.device_id
),
n AS (SELECT *, lower(regexp_replace(device_id, '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS normalized FROM s)
SELECT normalized, list(device_id ORDER BY device_id) AS spellings,
       CAST(sum(raw_rows) AS BIGINT) AS raw_rows, CAST(sum(stored_rows) AS BIGINT) AS stored_rows
FROM n WHERE normalized <> '' GROUP BY normalized HAVING count(*) >= 2
"""

SESSION_SUMMARY = f"""
SELECT session_id, device_id, product, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       max("timestamp") - min("timestamp") AS duration_ms, count(*) AS events,
       count(*) FILTER (WHERE event IN ('a', 'b', 'c')) AS user_events,
       count(*) FILTER (WHERE event NOT IN ('a', 'b', 'c')) AS service_events
FROM session_history WHERE {_STORED} GROUP BY ALL
"""

SESSION_DURATION_BY_DAY = f"""
WITH s AS (
    SELECT min("timestamp") AS f, max("timestamp") AS l, count(*) AS n
    FROM session_history WHERE {_STORED} GROUP BY session_id, device_id, product
)
SELECT {_DAY.format("f")} AS start_date, count(*) AS sessions, avg(l - f) AS avg_duration_ms,
       max(l - f) AS max_duration_ms, count(*) FILTER (WHERE n = 1) AS single_row_sessions
FROM s GROUP BY 1
"""

SESSIONS_PER_DEVICE = f"""
SELECT device_id,
       count(DISTINCT CASE WHEN {_STORED} THEN (session_id, product) END) AS sessions,
       count(DISTINCT product) AS products, count(*) AS "rows",
       count(*) FILTER (WHERE session_id = 'n/a') AS na_rows,
       count(*) FILTER (WHERE session_id IS NULL) AS null_rows
FROM session_history GROUP BY device_id
"""

TOP_PRODUCTS_BY_SESSIONS = f"""
WITH s AS (SELECT DISTINCT session_id, device_id, product FROM session_history WHERE {_STORED}),
c AS (SELECT product, count(*) AS sessions FROM s GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, product) AS INTEGER) AS rank, product, sessions
FROM c ORDER BY rank LIMIT 10
"""

EVENTS_PER_SESSION_HISTOGRAM = f"""
WITH s AS (SELECT count(*) AS n FROM session_history WHERE {_STORED} GROUP BY session_id, device_id, product)
SELECT n AS events, count(*) AS sessions FROM s GROUP BY n
"""

NA_SHARE_BY_PRODUCT = """
SELECT product, count(*) AS "rows", count(*) FILTER (WHERE session_id = 'n/a') AS na_rows,
       count(*) FILTER (WHERE session_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE session_id = 'n/a') / count(*) AS na_share
FROM session_history GROUP BY product
"""

SERVICE_ATTACHMENT_RATE = f"""
SELECT event, count(*) AS "rows", count(*) FILTER (WHERE {_STORED}) AS in_session,
       count(*) FILTER (WHERE {_STORED}) / count(*) AS share, event IN ('a', 'b', 'c') AS is_user
FROM session_history GROUP BY event
"""

CROSS_MIDNIGHT_SESSIONS = f"""
WITH s AS (
    SELECT session_id, device_id, product, {_DAY.format('min("timestamp")')} AS first_date,
           {_DAY.format('max("timestamp")')} AS last_date
    FROM session_history WHERE {_STORED} GROUP BY ALL
)
SELECT *, CAST(last_date - first_date AS INTEGER) AS days_spanned FROM s WHERE first_date <> last_date
"""

PARTITION_ROW_COUNTS = f"""
SELECT year, month, day, count(*) AS "rows", count(DISTINCT CASE WHEN {_STORED} THEN session_id END) AS sessions,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM session_history GROUP BY ALL
"""

HISTORY_NULL_IDS = """
SELECT make_date(year, month, day) AS folder_date, count(*) AS "rows",
       count(*) FILTER (WHERE session_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE session_id = 'n/a') AS na_rows
FROM session_history GROUP BY 1
"""

HISTORY_PARTITION_MISMATCH = f"""
SELECT device_id, "timestamp", event, product, session_id, make_date(year, month, day) AS folder_date,
       {_DAY.format('"timestamp"')} AS utc_date
FROM session_history WHERE make_date(year, month, day) <> {_DAY.format('"timestamp"')}
"""

KEY_OPEN_STATE = """
WITH r AS (
    SELECT device_id, product, session_id, "timestamp",
           row_number() OVER (PARTITION BY device_id, product
                              ORDER BY "timestamp" DESC, (session_id <> 'n/a') DESC, session_id DESC) AS rn
    FROM session_history WHERE session_id IS NOT NULL
)
SELECT device_id, product, CASE WHEN session_id <> 'n/a' THEN session_id END AS session_id,
       CASE WHEN session_id <> 'n/a' THEN "timestamp" END AS last_ts
FROM r WHERE rn = 1
"""

SESSION_EVENT_SEQUENCES = f"""
SELECT session_id, device_id, product, list(event ORDER BY "timestamp", event) AS events, count(*) AS length
FROM session_history WHERE {_STORED} GROUP BY ALL
"""

COMMON_EVENT_TRIGRAMS = f"""
WITH o AS (
    SELECT event,
           lead(event, 1) OVER (PARTITION BY session_id, device_id, product ORDER BY "timestamp", event) AS n1,
           lead(event, 2) OVER (PARTITION BY session_id, device_id, product ORDER BY "timestamp", event) AS n2
    FROM session_history WHERE {_STORED}
),
c AS (SELECT event || '>' || n1 || '>' || n2 AS trigram, count(*) AS occurrences FROM o WHERE n2 IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, trigram) AS INTEGER) AS rank, trigram, occurrences
FROM c ORDER BY rank LIMIT 20
"""

SESSION_FUNNEL_ABC = f"""
WITH o AS (
    SELECT session_id, device_id, product, event,
           row_number() OVER (PARTITION BY session_id, device_id, product ORDER BY "timestamp", event) AS pos
    FROM session_history WHERE {_STORED}
),
s AS (
    SELECT session_id, device_id, product,
           min(pos) FILTER (WHERE event = 'a') AS a,
           max(pos) FILTER (WHERE event = 'c') AS c
    FROM o GROUP BY ALL
),
b AS (
    SELECT s.session_id, s.device_id, s.product, min(o.pos) AS b
    FROM s JOIN o USING (session_id, device_id, product)
    WHERE o.event = 'b' AND o.pos > s.a GROUP BY ALL
)
SELECT product, count(*) AS sessions, count(a) AS with_a, count(b.b) AS a_then_b,
       count(*) FILTER (WHERE b.b IS NOT NULL AND c > b.b) AS a_then_b_then_c
FROM s LEFT JOIN b USING (session_id, device_id, product) GROUP BY product
"""

OVERLAPPING_PRODUCT_SESSIONS = f"""
WITH s AS (
    SELECT session_id, device_id, product, min("timestamp") AS f, max("timestamp") AS l
    FROM session_history WHERE {_STORED} GROUP BY ALL
)
SELECT x.device_id, x.session_id AS session_a, y.session_id AS session_b,
       least(x.l, y.l) - greatest(x.f, y.f) AS overlap_ms
FROM s x JOIN s y ON x.device_id = y.device_id AND x.product <> y.product AND x.session_id < y.session_id
WHERE x.f <= y.l AND y.f <= x.l
"""

SELECT_UNPROCESSED_FILES = """
SELECT file_path, size_bytes FROM landed_files
WHERE arrival_date = DATE '2026-03-04'
  AND regexp_full_match(file_path, 'year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/[^/]*\\.csv')
  AND file_path NOT IN (SELECT file_path FROM ingest_ledger)
"""

STALE_PENDING_FILES = """
SELECT file_path, arrival_date, CAST(DATE '2026-04-10' - arrival_date AS INTEGER) AS days_waiting, size_bytes
FROM landed_files
WHERE regexp_full_match(file_path, 'year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/[^/]*\\.csv')
  AND file_path NOT IN (SELECT file_path FROM ingest_ledger)
  AND DATE '2026-04-10' - arrival_date > 2
"""

IGNORED_LANDING_FILES = """
WITH l AS (
    SELECT file_path, arrival_date,
           CASE WHEN len(string_split(file_path, '/')) > 4 THEN 'nested'
                WHEN NOT ends_with(file_path, '.csv') THEN 'not_csv' END AS reason
    FROM landed_files
)
SELECT l.file_path, l.arrival_date, l.reason, count(r.file_path) AS "rows"
FROM l LEFT JOIN raw_events r USING (file_path)
WHERE l.reason IS NOT NULL GROUP BY ALL
"""

LEDGER_AUDIT = """
SELECT file_path, count(*) AS recordings, timezone('UTC', min(recorded_at)) AS first_recorded,
       file_path IN (SELECT file_path FROM landed_files) AS listed,
       file_path = trim(file_path, E' \\t\\n\\r') AND NOT starts_with(file_path, './') AS clean
FROM ingest_ledger GROUP BY file_path
"""

LEGACY_MARKER_FILES = """
SELECT file_path AS marker_path, left(file_path, length(file_path) - 10) AS data_path,
       left(file_path, length(file_path) - 10) IN (SELECT file_path FROM landed_files) AS data_listed,
       left(file_path, length(file_path) - 10) IN (SELECT file_path FROM ingest_ledger) AS in_ledger
FROM landed_files WHERE ends_with(file_path, '.csv.processed')
"""

SCAN_ARRIVAL_PARTITION = """
SELECT r.file_path, r.device_id, r."timestamp", r.event, r.product
FROM raw_events r
WHERE r.arrival_date = DATE '2026-03-04'
  AND r.file_path IN (
      SELECT file_path FROM landed_files
      WHERE arrival_date = DATE '2026-03-04'
        AND regexp_full_match(file_path, 'year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/[^/]*\\.csv'))
"""

SCAN_HISTORY_LOOKBACK = """
SELECT * FROM session_history
WHERE make_date(year, month, day) BETWEEN DATE '2026-02-26' AND DATE '2026-03-03'
"""

PENDING_WORK_BY_DATE = f"""
WITH p AS (
    SELECT file_path, arrival_date, size_bytes FROM landed_files
    WHERE regexp_full_match(file_path, 'year=[0-9]{{4}}/month=[0-9]{{2}}/day=[0-9]{{2}}/[^/]*\\.csv')
      AND file_path NOT IN (SELECT file_path FROM ingest_ledger)
),
d AS (SELECT arrival_date, count(*) AS pending_files, sum(size_bytes) AS pending_bytes FROM p GROUP BY 1),
r AS (
    SELECT p.arrival_date, {_VALID} AS ok,
           CASE WHEN {_VALID} THEN {_DAY.format('CAST(trim("timestamp") AS BIGINT)')} END AS day
    FROM raw_events JOIN p USING (file_path)
),
c AS (
    SELECT arrival_date, count(*) AS n, count(*) FILTER (WHERE ok) AS v, min(day) AS oldest,
           count(*) FILTER (WHERE ok AND day < arrival_date - 6) AS beyond
    FROM r GROUP BY 1
)
SELECT d.arrival_date, pending_files, pending_bytes, coalesce(n, 0) AS "rows", coalesce(v, 0) AS valid_rows,
       oldest AS oldest_event_date, coalesce(beyond, 0) AS beyond_lookback_rows
FROM d LEFT JOIN c USING (arrival_date)
"""

DEVICES_WITHOUT_USER_EVENTS = f"""
WITH {_EVENTS}
SELECT device_id, count(*) AS "rows", count(DISTINCT product) AS products, count(DISTINCT event) AS event_codes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM events GROUP BY device_id
HAVING count(*) FILTER (WHERE event IN ('a', 'b', 'c')) = 0
"""

# Query name -> reference SQL, for the jobs whose result SQL states exactly.
BY_QUERY = {
    "enrich_sessions": ENRICH_SESSIONS,
    "sessionize_cold": SESSIONIZE_COLD,
    "full_resessionize": FULL_RESESSIONIZE,
    "gap_sensitivity_sweep": GAP_SENSITIVITY_SWEEP,
    "daily_activity_counts": DAILY_ACTIVITY_COUNTS,
    "top_keys_by_events": TOP_KEYS_BY_EVENTS,
    "inter_event_gap_histogram": INTER_EVENT_GAP_HISTOGRAM,
    "key_first_last_event": KEY_FIRST_LAST_EVENT,
    "hourly_event_counts": HOURLY_EVENT_COUNTS,
    "sliding_active_devices": SLIDING_ACTIVE_DEVICES,
    "next_day_return": NEXT_DAY_RETURN,
    "product_switches": PRODUCT_SWITCHES,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "events_beyond_lookback": EVENTS_BEYOND_LOOKBACK,
    "validate_raw_rows": VALIDATE_RAW_ROWS,
    "quarantine_invalid_rows": QUARANTINE_INVALID_ROWS,
    "exact_duplicate_events": EXACT_DUPLICATE_EVENTS,
    "dedupe_raw_events": DEDUPE_RAW_EVENTS,
    "event_code_variants": EVENT_CODE_VARIANTS,
    "device_id_variants": DEVICE_ID_VARIANTS,
    "session_summary": SESSION_SUMMARY,
    "session_duration_by_day": SESSION_DURATION_BY_DAY,
    "sessions_per_device": SESSIONS_PER_DEVICE,
    "top_products_by_sessions": TOP_PRODUCTS_BY_SESSIONS,
    "events_per_session_histogram": EVENTS_PER_SESSION_HISTOGRAM,
    "na_share_by_product": NA_SHARE_BY_PRODUCT,
    "service_attachment_rate": SERVICE_ATTACHMENT_RATE,
    "cross_midnight_sessions": CROSS_MIDNIGHT_SESSIONS,
    "partition_row_counts": PARTITION_ROW_COUNTS,
    "history_null_ids": HISTORY_NULL_IDS,
    "history_partition_mismatch": HISTORY_PARTITION_MISMATCH,
    "key_open_state": KEY_OPEN_STATE,
    "session_event_sequences": SESSION_EVENT_SEQUENCES,
    "common_event_trigrams": COMMON_EVENT_TRIGRAMS,
    "session_funnel_abc": SESSION_FUNNEL_ABC,
    "overlapping_product_sessions": OVERLAPPING_PRODUCT_SESSIONS,
    "select_unprocessed_files": SELECT_UNPROCESSED_FILES,
    "stale_pending_files": STALE_PENDING_FILES,
    "pending_work_by_date": PENDING_WORK_BY_DATE,
    "devices_without_user_events": DEVICES_WITHOUT_USER_EVENTS,
    "ignored_landing_files": IGNORED_LANDING_FILES,
    "ledger_audit": LEDGER_AUDIT,
    "legacy_marker_files": LEGACY_MARKER_FILES,
    "scan_arrival_partition": SCAN_ARRIVAL_PARTITION,
    "scan_history_lookback": SCAN_HISTORY_LOOKBACK,
}
