"""Per-key replay of customer changes in arrival order, run on executors.

This module imports nothing from the library, and it is registered for pickling by
value, so executors run it without the library installed.
"""

from __future__ import annotations

import itertools
import sys

import pyarrow as pa
from pyspark import cloudpickle

STATE, HISTORY, REJECT = "state", "history", "reject"


def key_replayer(change_columns, payload, out_schema: pa.Schema, key_column: str = "c_custkey"):
    """A function ``(group, changes, state) -> rows`` for ``cogroup(..).applyInArrow``.

    The group holds the changes and stored states of many keys (a hash bucket of the
    key, so that Python is called once per bucket rather than once per key).  Each key's
    changes, sorted by arrival, are applied to its stored state; the result rows are state
    snapshots, closed versions and rejects.
    """
    change_columns = list(change_columns)
    payload = tuple(payload)

    def replay(group, changes: pa.Table, state: pa.Table) -> pa.Table:
        states = {r[key_column]: r for r in state.to_pylist()}
        rows = sorted(
            changes.to_pylist(), key=lambda r: (r[key_column], r["ingested_at"], r["change_id"])
        )
        out = []
        for k, key_rows in itertools.groupby(rows, key=lambda r: r[key_column]):
            out.extend(replay_key(k, list(key_rows), states.get(k)))
        return pa.Table.from_pylist(out, schema=out_schema)

    def replay_key(k, rows, cur):
        out = []
        alive = bool(cur and cur["alive"])
        image = {c: cur[c] for c in payload} if alive else None
        start = cur["c_valid_from"] if alive else None
        last_ts = cur["last_ts"] if cur else None
        hist_end = cur["hist_end"] if cur else None
        touched = False
        for ch in rows:
            op = ch["op"].strip(" ").upper() if ch["op"] is not None else None
            t = ch["change_ts"]
            reason = None
            if op not in ("I", "U", "D"):
                reason = "invalid change kind"
            elif last_ts is not None and t < last_ts:
                reason = "late: before the latest accepted change of the key"
            elif op in ("U", "D") and not alive:
                reason = "no current row"
            elif op in ("U", "D") and t < start:
                reason = "stamped before the current row's start"
            elif op == "I" and alive:
                reason = "insert of an existing key"
            elif op == "I" and hist_end is not None and t < hist_end:
                reason = "insert stamped before the key's latest history end"
            if reason is not None:
                out.append({**{c: ch[c] for c in change_columns}, "kind": REJECT, "reason": reason})
                continue
            touched = True
            if op in ("U", "D"):
                out.append({"kind": HISTORY, "c_custkey": k, **image, "c_valid_from": start, "c_valid_to": t})
                hist_end = t if hist_end is None or t > hist_end else hist_end
            if op == "D":
                alive, image, start = False, None, None
            else:
                alive, image, start = True, {c: ch[c] for c in payload}, t
            last_ts = t
        if touched:
            snap = {"kind": STATE, "c_custkey": k, "alive": alive, "last_ts": last_ts, "hist_end": hist_end}
            if alive:
                snap.update(image)
                snap["c_valid_from"] = start
            out.append(snap)
        return out

    return replay


cloudpickle.register_pickle_by_value(sys.modules[__name__])
