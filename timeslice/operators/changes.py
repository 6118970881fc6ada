"""Change logs: building and advancing versioned tables from ordered changes.

``from_changes`` turns an upsert/delete log into a versioned table: each upsert opens a
version that ends at the key's next change.

``apply_changes`` replays a log of inserts (I), updates (U) and deletes (D) against an
existing table with the result of running the changes one by one in order, including
the rejections a sequential run makes:

* U or D with no current row, I when a current row exists;
* any change stamped before the current row's start;
* an I stamped before the key's latest history end.

No loop is needed.  Along a key's ordered changes the existence state is changed only
by accepted inserts (to "exists") and deletes (to "gone"), and a rejected change leaves
the state as it was, which is exactly what the change would have set.  So the state
before a change is the kind of the last I or D before it (or of the key's initial row),
one ordered scan.  Changes stamped before the initial row's start are all rejected and
do not take part.  A second scan over the accepted changes gives each version its end:
the time of the key's next accepted change.

Both scans use :func:`timeslice.operators.scan.keyed_scan`, so a key with a very long
change history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeslice.operators.scan import Next, Position, Prev, drop_copies, keyed_scan, with_buckets
from timeslice.sources.tables import materialize
from timeslice.spec import VersionSpec, ntz, open_end
from timeslice.table import VersionedTable

INSERT, UPDATE, DELETE = "I", "U", "D"


def _materialize(df: DataFrame, enabled: bool) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the stored table."""
    return materialize(df, "scan") if enabled else df


def from_changes(
    log: DataFrame,
    spec: VersionSpec,
    ts: str,
    order: list[str],
    is_delete: Column,
    payload: dict[str, Column],
    bucketing: str | int | None = "adaptive",
) -> VersionedTable:
    """Versions from an upsert/delete log.

    Per key, changes are ordered by ``[ts] + order``; each non-delete change opens a
    version from ``ts`` holding ``payload``; it ends at the key's next change of any
    kind, or stays current.  Deletes open nothing.  Equal times give zero-length rows.
    """
    (key,) = spec.key
    vf, vto = spec.period
    rows = log.select(
        F.col(key),
        F.col(ts).alias("__t"),
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
        F.coalesce(is_delete, F.lit(False)).alias("__del"),
        *[e.alias(n) for n, e in payload.items()],
    )
    order_cols = ["__t"] + [f"__o{i}" for i in range(len(order))]
    rows, bucket = with_buckets(rows, [key], "__t", bucketing)
    scanned = keyed_scan(rows, [key], order_cols, [Next("__next", F.col("__t"))], bucket)
    versions = scanned.where(~F.col("__del")).select(
        F.col(key),
        *payload.keys(),
        F.col("__t").alias(vf),
        F.coalesce(F.col("__next"), open_end()).alias(vto),
        F.col("__next").isNull().alias("__current"),
    )
    current = versions.where(F.col("__current")).drop("__current")
    history = versions.where(~F.col("__current")).drop("__current")
    return VersionedTable(current, history, spec)


def apply_changes(
    vt: VersionedTable,
    changes: DataFrame,
    op: Column,
    ts: str,
    order: list[str],
    bucketing: str | int | None = "adaptive",
    materialize: bool = True,
    copies: bool = False,
) -> tuple[VersionedTable, DataFrame]:
    """Apply a log of I/U/D changes as if run one by one; return (table, rejects).

    ``changes`` holds the key, ``ts``, the ``order`` tie-breakers and a full new image
    for every non-period column of the table.  ``op`` must evaluate to 'I', 'U' or 'D';
    anything else is rejected as an invalid kind.  Rejects keep the change columns and
    add ``reason``.  Current rows are assumed unique per key.  With ``copies``, changes that
    are equal in key, ``ts`` and ``order`` were delivered again and count once.

    With ``materialize`` the output of each scan is stored once in the shared folder:
    the rejects, the current side and the history side all read it instead of
    recomputing the scans, and the lineage is cut.
    """
    (key,) = vt.spec.key
    vf, vto = vt.spec.period
    cols = vt.history.columns
    payload = [c for c in cols if c not in (key, vf, vto)]
    change_cols = changes.columns

    # Initial state per key: start of its current row and end of its stored history.
    starts = vt.current.select(F.col(key), F.col(vf).alias("__start"))
    hist_end = vt.history.groupBy(key).agg(F.max(vto).alias("__hist_end"))
    ch = changes.withColumn("__op", op).join(starts, key, "left").join(hist_end, key, "left")
    valid_op = F.coalesce(F.col("__op").isin(INSERT, UPDATE, DELETE), F.lit(False))
    before_start = F.coalesce(F.col(ts) < F.col("__start"), F.lit(False))
    insert_before_history = (F.col("__op") == INSERT) & F.coalesce(F.col(ts) < F.col("__hist_end"), F.lit(False))
    # Changes refused before the replay: they take part in no state.  Every change stamped
    # before the initial row's start would be refused by a sequential run as well.
    pre_reason = (
        F.when(~valid_op, F.lit("invalid change kind"))
        .when(before_start & (F.col("__op") == INSERT), F.lit("insert of an existing key"))
        .when(before_start, F.lit("stamped before the current row's start"))
        .when(insert_before_history, F.lit("insert stamped before the key's latest history end"))
    )

    # One row per event: the key's initial current row (kind 0), then every change.
    order_cols = ["__t", "__kind"] + [f"__o{i}" for i in range(len(order))]
    extra = [c for c in change_cols if c != key and c not in payload]
    change_type = changes.select(F.struct(*extra).alias("s")).schema["s"].dataType
    init = vt.current.select(
        F.col(key),
        F.col(vf).alias("__t"),
        F.lit(0).alias("__kind"),
        *[F.lit(None).cast(changes.schema[c].dataType).alias(f"__o{i}") for i, c in enumerate(order)],
        F.lit("S").alias("__op"),
        F.lit(None).cast("string").alias("__pre"),
        F.lit(None).cast(change_type).alias("__change"),
        *[F.col(c) for c in payload],
    )
    events = ch.select(
        F.col(key),
        F.col(ts).alias("__t"),
        F.lit(1).alias("__kind"),
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
        F.col("__op"),
        pre_reason.alias("__pre"),
        F.struct(*extra).alias("__change"),
        *[F.col(c) for c in payload],
    )
    raw_times = vt.current.select(F.col(key), F.col(vf).alias("__t")).unionByName(
        changes.select(F.col(key), F.col(ts).alias("__t"))
    )
    events, bucket = with_buckets(init.unionByName(events), [key], "__t", bucketing, stats=raw_times)
    setter = F.when(F.col("__pre").isNotNull(), F.lit(None)).when(
        F.col("__op").isin("S", INSERT), F.lit("E")
    ).when(F.col("__op") == DELETE, F.lit("N"))
    if copies:
        events = drop_copies(events, [key], order_cols, bucket)
    events = keyed_scan(events, [key], order_cols, [Prev("__state", setter)], bucket, dealt=copies)
    exists = F.coalesce(F.col("__state"), F.lit("N")) == "E"
    reason = F.when(F.col("__op") == "S", F.lit(None)).when(F.col("__pre").isNotNull(), F.col("__pre")).when(
        (F.col("__op") == INSERT) & exists, F.lit("insert of an existing key")
    ).when((F.col("__op") != INSERT) & ~exists, F.lit("no current row"))
    events = _materialize(events.withColumn("__reason", reason).drop("__state", "__pre"), materialize)
    rejects = events.where(F.col("__reason").isNotNull()).select(
        *[F.col(f"__change.{c}" if c in extra else c).alias(c) for c in change_cols], F.col("__reason").alias("reason")
    )

    kept = events.where(F.col("__reason").isNull())
    kept = keyed_scan(kept, [key], order_cols, [Next("__next", F.col("__t"))], bucket)
    versions = kept.where(F.col("__op") != DELETE).select(
        F.col(key),
        *payload,
        F.col("__t").alias(vf),
        F.coalesce(F.col("__next"), open_end()).alias(vto),
        F.col("__next").isNull().alias("__current"),
    )
    versions = _materialize(versions, materialize)
    current = versions.where(F.col("__current")).select(*cols)
    closed = versions.where(~F.col("__current")).select(*cols)
    result = vt.with_(current=current, history=vt.history.unionByName(closed))
    return result, rejects


def apply_updates(
    vt: VersionedTable,
    changes: DataFrame,
    ts: str,
    order: list[str],
    values: dict[str, tuple[Column, bool]],
    version_col: str = "version_no",
    bucketing: str | int | None = "adaptive",
    materialize: bool = True,
    copies: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Apply update-only changes to a keyed table, numbering the versions.

    ``values`` maps a column to ``(new value, keep_previous_if_null)``.  A change is
    accepted when its key has a current row and its time is not before that row's
    start; accepted changes of a key apply in ``[ts] + order`` order.  Each one closes
    the version before it at ``ts`` and opens a new one; equal times leave zero-length
    versions.  Columns not in ``values`` keep the loaded row's value.  With ``copies``,
    changes that are equal in key, ``ts`` and ``order`` were delivered again and count once.

    Loaded rows and changes are shuffled once.  One ordered scan per key (see
    :mod:`timeslice.operators.scan`) finds the changes that come after the loaded row, and a
    second over the same partitions yields their number, the carried values and each version's end.  Returns (versions with
    ``origin``, ``version_col`` and every table column; rejected changes with ``reason``).
    """
    (key,) = vt.spec.key
    vf, vto = vt.spec.period
    cols = vt.current.columns
    starts = vt.current.select(F.col(key), F.col(vf).alias("__start"))
    known = changes.join(starts, key, "left")
    rejected = known.where(F.col("__start").isNull() | (F.col(ts) < F.col("__start"))).select(
        *changes.columns,
        F.when(F.col("__start").isNull(), F.lit("unknown item")).otherwise(F.lit("before load")).alias("reason"),
    )
    if copies:
        rejected = rejected.dropDuplicates([key, ts, *order])

    carried = [c for c in cols if c not in (key, vf, vto)]
    order_cols = ["__t", "__kind"] + [f"__o{i}" for i in range(len(order))]
    init = vt.current.select(
        F.col(key),
        F.col(vf).alias("__t"),
        F.lit(0).alias("__kind"),
        *[F.lit(None).cast(changes.schema[c].dataType).alias(f"__o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(f"__v_{c}") for c in carried],
    )
    upd = changes.select(
        F.col(key),
        F.col(ts).alias("__t"),
        F.lit(1).alias("__kind"),
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
        *[
            (values[c][0] if c in values else F.lit(None)).cast(init.schema[f"__v_{c}"].dataType).alias(f"__v_{c}")
            for c in carried
        ],
    )
    events = init.unionByName(upd)
    scans = [Position("__pos"), Next("__next", F.col("__t"))]
    for c in carried:
        if c not in values or values[c][1]:
            scans.append(Prev(f"__c_{c}", F.col(f"__v_{c}"), inclusive=True))
    raw_times = vt.current.select(F.col(key), F.col(vf).alias("__t")).unionByName(
        changes.select(F.col(key), F.col(ts).alias("__t"))
    )
    events, bucket = with_buckets(events, [key], "__t", bucketing, stats=raw_times)
    if copies:
        events = drop_copies(events, [key], order_cols, bucket)
    loaded = Prev("__loaded", F.when(F.col("__kind") == 0, F.lit(True)), inclusive=True)
    events = keyed_scan(events, [key], order_cols, [loaded], bucket, dealt=copies).where("__loaded")
    out = keyed_scan(events, [key], order_cols, scans, bucket, dealt=True)
    picked = {c: (F.col(f"__c_{c}") if c not in values or values[c][1] else F.col(f"__v_{c}")) for c in carried}
    versions = out.select(
        F.when(F.col("__next").isNull(), F.lit("current")).otherwise(F.lit("history")).alias("origin"),
        (F.col("__pos") - 1).cast("long").alias(version_col),
        F.col(key),
        *[picked[c].alias(c) for c in carried],
        F.col("__t").alias(vf),
        F.coalesce(F.col("__next"), open_end()).alias(vto),
    )
    return _materialize(versions.select("origin", version_col, *cols), materialize), rejected


def snapshot_from_changes(
    log: DataFrame,
    key: str,
    ts: str,
    order: list[str],
    is_delete: Column,
    payload: dict[str, Column],
    t,
) -> DataFrame:
    """Rows of an upsert/delete log's table as of ``t``, without building every version.

    The version valid at ``t`` is the one opened by the key's latest change at or before
    ``t`` (in ``[ts] + order`` order), unless that change is a delete.  That is one
    aggregation per key, combined map-side, with the time filter pushed into the scan;
    it equals ``from_changes(..).as_of(t)``.
    """
    tt = ntz(t)
    ordering = F.struct(F.col(ts), *[F.col(c) for c in order])
    image = F.struct(F.coalesce(is_delete, F.lit(False)).alias("__del"), *[e.alias(n) for n, e in payload.items()])
    latest = log.where(F.col(ts) <= tt).groupBy(key).agg(F.max_by(image, ordering).alias("__s"))
    return latest.where(~F.col("__s.__del")).select(key, *[F.col(f"__s.{n}").alias(n) for n in payload])


def snapshot_updates_at(
    vt: VersionedTable,
    changes: DataFrame,
    ts: str,
    order: list[str],
    values: dict[str, tuple[Column, bool]],
    t,
) -> DataFrame:
    """The keyed table at ``t`` after update-only changes, without building every version.

    Same acceptance as :func:`apply_updates` (key exists, not before the row's start).
    Per key: the latest accepted change at or before ``t`` gives each value; a value that
    keeps its previous one when NULL takes the latest non-NULL one instead.  Keys whose
    row starts after ``t`` have no state.  One aggregation and one join on the key.
    """
    (key,) = vt.spec.key
    vf, vto = vt.spec.period
    tt = ntz(t)
    starts = vt.current.select(F.col(key), F.col(vf).alias("__start"))
    accepted = (
        changes.where(F.col(ts) <= tt)
        .join(starts, key, "inner")
        .where(F.col(ts) >= F.col("__start"))
    )
    ordering = F.struct(F.col(ts), *[F.col(c) for c in order])
    aggs = [F.max(F.col(ts)).alias("__last_ts")]
    for c, (expr, keep) in values.items():
        when = F.when(expr.isNotNull(), ordering) if keep else ordering
        aggs.append(F.max_by(expr, when).alias(f"__new_{c}"))
    latest = accepted.groupBy(key).agg(*aggs)
    base = vt.current.where((F.col(vf) <= tt) & (F.col(vto) > tt))
    out = base.join(latest, key, "left")
    return out.select(
        *[
            F.when(F.col("__last_ts").isNull() | (F.lit(values[c][1]) & F.col(f"__new_{c}").isNull()), F.col(c)).otherwise(F.col(f"__new_{c}")).alias(c) if c in values else F.col(c)
            for c in vt.current.columns
            if c != vf and c != vto
        ],
        F.coalesce(F.col("__last_ts"), F.col(vf)).alias(vf),
    )
