"""Plain-Python models of sequential change application, used as brute-force checks."""

from __future__ import annotations

import datetime
from collections import defaultdict

OPEN_END = datetime.datetime(9999, 12, 31, 23, 59, 59)


def replay_customer_changes(current_rows, changes, key, payload, vf="c_valid_from", vto="c_valid_to"):
    """Apply I/U/D changes one by one per key; returns (stored rows with origin, rejected ids)."""
    state = {}
    hist_end = {}
    for r in current_rows:
        state[r[key]] = dict(r)
    history = []
    rejected = {}
    by_key = defaultdict(list)
    for c in changes:
        by_key[c[key]].append(c)
    for k, rows in by_key.items():
        rows.sort(key=lambda c: (c["change_ts"], c["seq"], c["change_id"]))
        for c in rows:
            op = (c["op"] or "").strip().upper() if c["op"] is not None else None
            t = c["change_ts"]
            cur = state.get(k)
            if op not in ("I", "U", "D"):
                rejected[c["change_id"]] = "invalid"
                continue
            if op in ("U", "D"):
                if cur is None:
                    rejected[c["change_id"]] = "no current row"
                    continue
                if t < cur[vf]:
                    rejected[c["change_id"]] = "before start"
                    continue
                old = dict(cur)
                old[vto] = t
                history.append(old)
                hist_end[k] = max(hist_end.get(k, t), t)
                if op == "U":
                    new = {key: k, **{p: c[p] for p in payload}, vf: t, vto: OPEN_END}
                    state[k] = new
                else:
                    del state[k]
            else:
                if cur is not None:
                    rejected[c["change_id"]] = "exists"
                    continue
                if k in hist_end and t < hist_end[k]:
                    rejected[c["change_id"]] = "before history end"
                    continue
                state[k] = {key: k, **{p: c[p] for p in payload}, vf: t, vto: OPEN_END}
    out = [("current", r) for r in state.values()] + [("history", r) for r in history]
    return out, rejected


def replay_customer_stream(current_rows, changes, key, payload, vf="c_valid_from", vto="c_valid_to"):
    """Arrival-order replay with the late rule; returns (stored rows with origin, rejected ids)."""
    state = {r[key]: dict(r) for r in current_rows}
    hist_end, last_ts, history, rejected = {}, {}, [], {}
    seen = set()
    for c in sorted(changes, key=lambda c: (c["ingested_at"], c["change_id"])):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        k, t = c[key], c["change_ts"]
        op = c["op"].strip().upper() if c["op"] is not None else None
        cur = state.get(k)
        if op not in ("I", "U", "D"):
            rejected[c["change_id"]] = "invalid"
        elif k in last_ts and t < last_ts[k]:
            rejected[c["change_id"]] = "late"
        elif op in ("U", "D") and (cur is None or t < cur[vf]):
            rejected[c["change_id"]] = "no row or before start"
        elif op == "I" and (cur is not None or (k in hist_end and t < hist_end[k])):
            rejected[c["change_id"]] = "insert refused"
        else:
            if op in ("U", "D"):
                old = dict(cur)
                old[vto] = t
                history.append(old)
                hist_end[k] = max(hist_end.get(k, t), t)
            if op == "D":
                del state[k]
            else:
                state[k] = {key: k, **{p: c[p] for p in payload}, vf: t, vto: OPEN_END}
            last_ts[k] = t
    out = [("current", r) for r in state.values()] + [("history", r) for r in history]
    return out, rejected


def counter(b):
    return int.from_bytes(bytes(b), "big") if b is not None else None


def replay_production_stream(line_rows, changes):
    """Arrival-order replay of status updates; returns (versions, rejects {change_id: reason})."""
    items = {}
    for r in line_rows:
        items[r["production_id"]] = {
            "version_no": 0, "production_date": r["production_date"], "station": r["production_station_id"],
            "employee": r["production_employee_id"], "status": counter(r["production_status_id"]),
            "valid_from": r["valid_from"], "load_from": r["valid_from"], "last_ts": None,
        }
    history, rejects, seen = [], {}, set()
    for c in sorted(changes, key=lambda c: (c["ingested_at"], c["change_id"])):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        it = items.get(c["production_id"])
        t = c["change_ts"]
        if it is None:
            rejects[c["change_id"]] = "unknown item"
            continue
        if t < it["load_from"]:
            rejects[c["change_id"]] = "before load"
            continue
        if it["last_ts"] is not None and t < it["last_ts"]:
            rejects[c["change_id"]] = "late"
            continue
        history.append((c["production_id"], it["version_no"], "history", it["production_date"], it["station"],
                        it["employee"], it["status"], it["valid_from"], t))
        it["version_no"] += 1
        if c["production_station_id"] is not None:
            it["station"] = c["production_station_id"]
        it["status"] = counter(c["production_status_id"])
        it["valid_from"] = t
        it["last_ts"] = t
    current = [(k, it["version_no"], "current", it["production_date"], it["station"], it["employee"],
                it["status"], it["valid_from"], OPEN_END) for k, it in items.items()]
    return current + history, rejects
