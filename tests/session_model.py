"""A plain sequential model of the session rule, used as the tests' yardstick."""

from __future__ import annotations

from collections import defaultdict

NA = "n/a"


def tie_of(row, user_events):
    sid = row["session_id"]
    if sid is None:
        return 2 if row["event"] in user_events else 3
    return 0 if sid == NA else 1


def label(rows, gap_ms, user_events=("a", "b", "c")):
    """Return (device_id, timestamp, event, product, session_id) for every new row."""
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r["device_id"], r["product"])].append(r)
    out = []
    for (device, product), group in by_key.items():
        group.sort(
            key=lambda r: (
                r["timestamp"],
                tie_of(r, user_events),
                "" if r["session_id"] is None else "\x01" + r["session_id"],
                r["event"],
            )
        )
        sid, last = None, None
        for r in group:
            ts, stored = r["timestamp"], r["session_id"]
            if stored is not None:
                sid, last = (None, None) if stored == NA else (stored, ts)
                continue
            live = last is not None and ts - last <= gap_ms
            if r["event"] in user_events:
                if not live:
                    sid = f"{device}#{product}#{ts}"
                last = ts
                label_ = sid
            elif live:
                label_ = sid
            else:
                sid, last = None, None
                label_ = NA
            out.append((device, ts, r["event"], product, label_))
    return out
