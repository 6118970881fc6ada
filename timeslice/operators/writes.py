"""Versioned writes: each returns a new ``VersionedTable``.

Rules (system versioning, transaction time ``at``):

* insert at ``at`` adds a current row starting at ``at`` and no history;
* update at ``at`` moves the old image to history ending at ``at`` and stores the new
  image from ``at`` to the open end, even when no value changes;
* delete at ``at`` moves the row to history ending at ``at``; no marker row is written;
* a NULL condition does not match;
* two changes of one row at the same ``at`` leave a zero-length history row ``[at, at)``.

Plain Parquet tables cannot be updated in place, so every write is a projection: the
current side is split by the condition (no shuffle), matched rows are re-emitted as
history, new images are added.  Only key checks (insert, key change, update from a
source) need a join on the key.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeslice.spec import ntz, open_end
from timeslice.table import Instant, VersionedTable, VersioningError

_HIT = "__write_hit"


@dataclass(frozen=True)
class Audit:
    """Stamp ``column`` with ``user`` on every updated row.

    ``mode="inline"`` writes values and stamp in one update (one history row per
    change, as an instead-of trigger does).  ``mode="after"`` runs a second update at
    the same time on the changed rows (two history rows per change, the first of zero
    length, as an after-update trigger does).
    """

    column: str
    user: str
    mode: str = "inline"


def _matches(where: Column | None) -> Column:
    return F.lit(True) if where is None else F.coalesce(where, F.lit(False))


def _require_on(vt: VersionedTable, what: str) -> None:
    if not vt.versioning:
        raise VersioningError(f"{what} needs versioning on; use the plain-table edits instead")


def _check_period(vt: VersionedTable, assignments: dict[str, Column]) -> None:
    bad = set(assignments) & set(vt.spec.period)
    if bad:
        raise VersioningError(f"period columns cannot be assigned: {sorted(bad)}")


def _typed(df: DataFrame, assignments: dict[str, Column]) -> dict[str, Column]:
    """Assigned values cast to the stored type of their column (a column never changes type)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return {c: (e.cast(types[c]) if c in types else e) for c, e in assignments.items()}


def _close(rows: DataFrame, vt: VersionedTable, at: Instant) -> DataFrame:
    return rows.withColumn(vt.spec.valid_to, ntz(at))


def check_not_before_start(vt: VersionedTable, where: Column | None, at: Instant) -> None:
    """Refuse a write stamped before the start of a row it touches (a later writer won)."""
    late = vt.current.where(_matches(where) & (F.col(vt.spec.valid_from) > ntz(at)))
    if not late.isEmpty():
        raise VersioningError("write time is before the start of a matched row")


def update(
    vt: VersionedTable,
    assignments: dict[str, Column],
    where: Column | None,
    at: Instant,
    audit: Audit | None = None,
    check_time: bool = False,
) -> VersionedTable:
    """``UPDATE .. SET .. WHERE`` at ``at``; every right-hand side sees the old row."""
    _require_on(vt, "update")
    _check_period(vt, assignments)
    if check_time:
        check_not_before_start(vt, where, at)
    if audit is not None and audit.mode == "inline":
        assignments = {**assignments, audit.column: F.lit(audit.user)}
    assignments = _typed(vt.history, assignments)
    # The stored columns; the current side may carry helper columns during a write.
    cols = vt.history.columns
    cur = vt.current.withColumn(_HIT, _matches(where))
    # One projection of the current side, so that a chain of updates reads it once.
    changed = {**assignments, vt.spec.valid_from: ntz(at), vt.spec.valid_to: open_end()}
    old = {c: F.col(c) if c in cur.columns else F.lit(None) for c in changed}
    current = cur.withColumns({c: F.when(F.col(_HIT), e).otherwise(old[c]) for c, e in changed.items()})
    history = vt.history.unionByName(_close(cur.where(F.col(_HIT)).select(*cols), vt, at))
    result = vt.with_(current=current, history=history)
    if audit is not None and audit.mode == "after":
        stamp = {audit.column: F.lit(audit.user)}
        result = update(result, stamp, F.col(_HIT), at)
    return result.with_(current=result.current.select(*cols))


def delete(vt: VersionedTable, where: Column | None, at: Instant, check_time: bool = False) -> VersionedTable:
    """``DELETE .. WHERE`` at ``at``: matched rows close into history."""
    _require_on(vt, "delete")
    if check_time:
        check_not_before_start(vt, where, at)
    hit = _matches(where)
    return vt.with_(
        current=vt.current.where(~hit),
        history=vt.history.unionByName(_close(vt.current.where(hit), vt, at)),
    )


def width_violations(df: DataFrame, widths: dict[str, int]) -> list[tuple[str, Column]]:
    """(reason, condition) pairs for strings longer than their declared width in characters."""
    return [
        (f"{c} longer than {w}", F.char_length(F.col(c)) > w)
        for c, w in widths.items()
        if c in df.columns
    ]


def reason_column(checks: list[tuple[str, Column]]) -> Column:
    """All failed checks of a row joined by '; ', NULL when the row passes."""
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for reason, cond in checks]
    joined = F.concat_ws("; ", *parts)
    return F.when(joined != "", joined)


def split_inserts(
    vt: VersionedTable,
    rows: DataFrame,
    required: tuple[str, ...] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split candidate rows into (accepted, rejected with ``reason``).

    A row is rejected when its key is a current key, when several candidates share its
    key (all of them), when a required column is NULL, or when a string exceeds its
    declared width.  Key checks are one aggregation and one join on the key.
    """
    keys = list(vt.spec.key)
    payload = [c for c in vt.columns if c not in vt.spec.period]
    req = required if required is not None else tuple(
        c for c in vt.spec.required if c not in vt.spec.period
    )
    cand = rows.select(*payload)
    per_key = cand.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    existing = vt.current.select(*keys).distinct().withColumn("__exists", F.lit(True))
    flags = per_key.join(existing, keys, "left")
    cand = cand.join(flags, keys, "left")
    checks = [
        ("key is NULL", F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()),
        ("key already current", F.col("__exists")),
        ("key repeated among inserted rows", F.col("__n") > 1),
    ]
    checks += [(f"{c} is NULL", F.col(c).isNull()) for c in req if c not in keys]
    checks += width_violations(cand, vt.spec.widths)
    judged = cand.withColumn("reason", reason_column(checks)).drop("__n", "__exists")
    return judged.where(F.col("reason").isNull()).drop("reason"), judged.where(F.col("reason").isNotNull())


def insert(vt: VersionedTable, rows: DataFrame, at: Instant, validate: bool = True) -> VersionedTable:
    """``INSERT`` at ``at``: new current rows from ``at`` to the open end, no history.

    With ``validate`` the rows failing :func:`split_inserts` are left out; use that
    function directly to see them.
    """
    _require_on(vt, "insert")
    if validate:
        rows, _ = split_inserts(vt, rows)
    new = rows.withColumns({vt.spec.valid_from: ntz(at), vt.spec.valid_to: open_end()})
    return vt.with_(current=vt.current.unionByName(new.select(*vt.columns)))


def update_from(
    vt: VersionedTable,
    source: DataFrame,
    on: list[str],
    assignments: dict[str, Column],
    at: Instant,
) -> VersionedTable:
    """``UPDATE .. FROM`` a source joined on ``on``; keys with several source rows are skipped.

    ``assignments`` may refer to source columns, which are joined in under their own
    names (they must not clash with table columns).  :func:`update_from_conflicts` lists
    the skipped keys.
    """
    _check_period(vt, assignments)
    single = _single_source(source, on)
    src_cols = [c for c in single.columns if c not in on]
    clash = set(src_cols) & set(vt.columns)
    if clash:
        raise ValueError(f"source columns clash with table columns: {sorted(clash)}")
    cols = vt.columns
    marked = vt.current.join(single.withColumn("__src", F.lit(True)), on, "left")
    staged = vt.with_(current=marked)
    updated = update(staged, assignments, F.col("__src"), at)
    return updated.with_(current=updated.current.select(*cols))


def _single_source(source: DataFrame, on: list[str]) -> DataFrame:
    distinct = source.distinct()
    counts = distinct.groupBy(*on).agg(F.count(F.lit(1)).alias("__n"))
    return distinct.join(counts.where("__n = 1"), on, "left_semi")


def update_from_conflicts(source: DataFrame, on: list[str]) -> DataFrame:
    """Keys of ``on`` held by more than one distinct source row, with their row count."""
    return (
        source.distinct()
        .groupBy(*on)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .where("source_rows > 1")
    )


def update_key(
    vt: VersionedTable,
    new_key: Column,
    where: Column | None,
    at: Instant,
) -> VersionedTable:
    """Change key values: the old key's timeline closes, the new key's one starts.

    History stays under the old key.  The write is refused when a new key equals the
    key of a current row that is not changing.
    """
    (key,) = vt.spec.key
    hit = _matches(where)
    new_keys = vt.current.where(hit).select(new_key.alias(key))
    unchanged = vt.current.where(~hit).select(key)
    if not new_keys.join(unchanged, key, "left_semi").isEmpty():
        raise VersioningError("new key values collide with existing current keys")
    return update(vt, {key: new_key}, where, at)


def backfill(vt: VersionedTable, assignments: dict[str, Column], where: Column | None) -> VersionedTable:
    """Change current rows with versioning off: no history, periods unchanged."""
    if vt.versioning:
        raise VersioningError("backfill needs versioning off; call disable() first")
    _check_period(vt, assignments)
    assignments = _typed(vt.current, assignments)
    hit = _matches(where)
    return vt.with_(
        current=vt.current.withColumns(
            {c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()}
        )
    )


def update_history(vt: VersionedTable, assignments: dict[str, Column], where: Column | None) -> VersionedTable:
    """Edit history rows; refused while versioning is on."""
    if vt.versioning:
        raise VersioningError("history cannot be changed while versioning is on")
    assignments = _typed(vt.history, assignments)
    hit = _matches(where)
    return vt.with_(
        history=vt.history.withColumns(
            {c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()}
        )
    )


def delete_history(vt: VersionedTable, where: Column | None) -> VersionedTable:
    """Delete history rows; refused while versioning is on."""
    if vt.versioning:
        raise VersioningError("history cannot be changed while versioning is on")
    return vt.with_(history=vt.history.where(~_matches(where)))


def transaction(vt: VersionedTable, at: Instant, steps: list[Callable]) -> VersionedTable:
    """Apply ``steps`` (each ``f(table, at) -> table``) with one shared time ``at``."""
    for step in steps:
        vt = step(vt, at)
    return vt


def split_stale(
    vt: VersionedTable,
    changes: DataFrame,
    change_key: str,
    change_ts: str,
) -> DataFrame:
    """Tag each change with its key's latest boundary and whether it is stale.

    boundary = latest start among the key's current rows, or, for a key with no
    current row, the latest end among its history rows.  A change stamped before the
    boundary is stale (it would rewrite history).  Two aggregations and two joins on
    the key; each aggregate is combined map-side.
    """
    (key,) = vt.spec.key
    vf, vto = vt.spec.period
    cur = vt.current.groupBy(key).agg(F.max(vf).alias("__cur_start"))
    his = vt.history.groupBy(key).agg(F.max(vto).alias("__his_end"))
    b = changes.join(cur.withColumnRenamed(key, change_key), change_key, "left").join(
        his.withColumnRenamed(key, change_key), change_key, "left"
    )
    boundary = F.coalesce(F.col("__cur_start"), F.col("__his_end"))
    return b.withColumn("boundary", boundary).withColumn(
        "stale", F.coalesce(F.col(change_ts) < F.col("boundary"), F.lit(False))
    ).drop("__cur_start", "__his_end")
