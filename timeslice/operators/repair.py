"""Validating and repairing history that was imported from elsewhere.

Attaching a history table is allowed only when, per key, its periods are well formed
(end not before start), do not overlap, do not end in the future and do not end after
the current row starts.  Gaps and zero-length rows are legal.

The per-key ordered work (overlap test, next start) runs through
:func:`timeslice.operators.scan.keyed_scan`, which spreads a key with a very long
history over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.operators.scan import BUCKET_COLUMN, Next, RunningMax, keyed_scan, with_buckets
from timeslice.sources.tables import materialize
from timeslice.spec import VersionSpec, ntz
from timeslice.table import Instant, VersionedTable

BUCKETING = "adaptive"


def _order(history: DataFrame, spec: VersionSpec) -> list[str]:
    """(from, to, every other column in table order): a total order up to exact copies."""
    vf, vto = spec.period
    return [vf, vto] + [c for c in history.columns if c not in (vf, vto) and c not in spec.key]


def validate_history(
    current: DataFrame,
    history: DataFrame,
    spec: VersionSpec,
    now: Instant,
    bucketing: str | int | None = BUCKETING,
) -> DataFrame:
    """One row per history row and violation: key, period and ``violation``.

    * ``end_before_start``: the period ends before it starts;
    * ``future_end``: it ends after ``now``;
    * ``after_current_start``: it ends after the earliest start of the key's current rows;
    * ``overlap``: a non-empty period starting before the largest end of the key's
      earlier non-empty periods, in (from, to) order.  A running maximum catches periods
      nested inside an earlier one, which comparing with the previous row alone misses.
    """
    (key,) = spec.key
    vf, vto = spec.period
    first_start = current.groupBy(key).agg(F.min(vf).alias("__cur_start"))
    h = history.join(first_start, key, "left")
    live = F.col(vf) < F.col(vto)
    live_rows, bucket = with_buckets(h.where(live), [key], vf, bucketing)
    scanned = keyed_scan(live_rows, [key], _order(history, spec), [RunningMax("__prev_end", F.col(vto))], bucket)
    if bucket.bucket is not None:
        scanned = scanned.drop(BUCKET_COLUMN)
    rest = h.where(~live).withColumn("__prev_end", F.lit(None).cast(h.schema[vto].dataType))
    rows = scanned.unionByName(rest)
    checks = [
        ("end_before_start", F.col(vto) < F.col(vf)),
        ("future_end", F.col(vto) > ntz(now)),
        ("after_current_start", F.col(vto) > F.col("__cur_start")),
        ("overlap", live & (F.col(vf) < F.col("__prev_end"))),
    ]
    found = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]),
        lambda x: x.isNotNull(),
    )
    return rows.select(key, vf, vto, F.explode(found).alias("violation"))


def drop_invalid(history: DataFrame, spec: VersionSpec) -> DataFrame:
    """History rows whose period ends after it starts."""
    return history.where(F.col(spec.valid_to) > F.col(spec.valid_from))


def next_start(
    history: DataFrame,
    spec: VersionSpec,
    name: str = "next_start",
    bucketing: str | int | None = BUCKETING,
) -> DataFrame:
    """Add the start of the key's next row, or the row's own end on its last row."""
    (key,) = spec.key
    rows, bucket = with_buckets(history, [key], spec.valid_from, bucketing)
    scanned = keyed_scan(rows, [key], _order(history, spec), [Next("__next", F.col(spec.valid_from))], bucket)
    if bucket.bucket is not None:
        scanned = scanned.drop(BUCKET_COLUMN)
    return scanned.withColumn(name, F.coalesce(F.col("__next"), F.col(spec.valid_to))).drop("__next")


def stitch(history: DataFrame, spec: VersionSpec, bucketing: str | int | None = BUCKETING) -> DataFrame:
    """Each row ends where the key's next row starts; the last keeps its end.

    Removes overlaps and also fills gaps (erasing real deletions); exact copies stay
    separate, so the first copy becomes zero-length.
    """
    vto = spec.valid_to
    return next_start(history, spec, "__stitched", bucketing).withColumn(vto, F.col("__stitched")).drop("__stitched").select(*history.columns)


def trim_overlaps(current: DataFrame, history: DataFrame, spec: VersionSpec, bucketing: str | int | None = BUCKETING) -> DataFrame:
    """Each row ends no later than the key's next row starts; the last one no later than its
    current row.  No period grows, so gaps, which stand for real deletions, stay."""
    (key,) = spec.key
    vf, vto = spec.period
    rows, bucket = with_buckets(history, [key], vf, bucketing)
    scanned = keyed_scan(rows, [key], _order(history, spec), [Next("__next", F.col(vf))], bucket)
    starts = current.groupBy(key).agg(F.min(vf).alias("__current_start"))
    limit = F.coalesce("__next", "__current_start")
    return scanned.join(starts, key, "left").withColumn(vto, F.least(vto, limit)).select(*history.columns)


def last_history_end(history: DataFrame, spec: VersionSpec, name: str = "last_end") -> DataFrame:
    """Latest history end per key, whatever the row's validity."""
    (key,) = spec.key
    return history.groupBy(key).agg(F.max(spec.valid_to).alias(name))


def version_counts(history: DataFrame, spec: VersionSpec, more_than: int = 1) -> DataFrame:
    """History rows per key, for keys with more than ``more_than`` rows."""
    (key,) = spec.key
    return history.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > more_than)


def align_current(current: DataFrame, history: DataFrame, spec: VersionSpec) -> DataFrame:
    """Start each current row where its key's history ends; keys without history unchanged."""
    (key,) = spec.key
    vf = spec.valid_from
    ends = last_history_end(history, spec, "__last_end")
    return (
        current.join(ends, key, "left")
        .withColumn(vf, F.coalesce(F.col("__last_end"), F.col(vf)))
        .select(*current.columns)
    )


def adopt(
    spark: SparkSession,
    current: DataFrame,
    history: DataFrame,
    spec: VersionSpec,
    now: Instant,
    bucketing: str | int | None = BUCKETING,
    fill_gaps: bool = True,
) -> tuple[VersionedTable, DataFrame]:
    """Repair imported history and pair it with the current table.

    Exact copies count once on each side.  Steps: drop invalid periods, stitch, align the
    current starts.  With ``fill_gaps=False`` overlaps are cut instead and nothing else
    changes.  Keys that still break the rules (several different current rows, a history
    end after ``now``, a current start after ``now`` or before a history start) are
    quarantined with all their rows.  Returns (repaired pair, quarantined rows with ``origin`` and ``reason``).
    """
    (key,) = spec.key
    vf, vto = spec.period
    cur = current.dropDuplicates()
    his = drop_invalid(history.dropDuplicates(), spec)
    his = stitch(his, spec, bucketing) if fill_gaps else trim_overlaps(cur, his, spec, bucketing)
    # The repaired history feeds the alignment, the checks and the output: store it once.
    his = materialize(his, "stitched_history")
    if fill_gaps:
        cur = align_current(cur, his, spec)
    t = ntz(now)
    cur_bad = cur.groupBy(key).agg(
        (F.count(F.lit(1)) > 1).alias("__dup"), F.max(F.col(vf) > t).alias("__cur_future"), F.min(vf).alias("__cur_start")
    )
    his_bad = his.groupBy(key).agg(F.max(F.col(vto) > t).alias("__his_future"), F.max(vf).alias("__his_start"))
    bad = (
        cur_bad.join(his_bad, key, "full")
        .select(
            key,
            F.concat_ws(
                "; ",
                F.when(F.col("__dup"), F.lit("several current rows")),
                F.when(F.col("__his_future"), F.lit("history ends in the future")),
                F.when(F.col("__cur_future"), F.lit("current row starts in the future")),
                F.when(F.col("__his_start") > F.col("__cur_start"), F.lit("history starts after the current row")),
            ).alias("reason"),
        )
        .where(F.col("reason") != "")
    )
    rows = cur.select(F.lit("current").alias("origin"), *cur.columns).unionByName(
        his.select(F.lit("history").alias("origin"), *his.columns)
    )
    quarantine = rows.join(bad, key, "inner")
    kept = rows.join(bad, key, "left_anti")
    pair = VersionedTable(
        kept.where(F.col("origin") == "current").drop("origin"),
        kept.where(F.col("origin") == "history").drop("origin"),
        spec,
    )
    return pair, quarantine


def chain_walk(
    history: DataFrame,
    spec: VersionSpec,
    checkpoint_every: int = 8,
) -> DataFrame:
    """Follow each key's periods from its earliest start along exact end-to-start links.

    Periods are the distinct non-empty (key, from, to).  Seeds are the key's periods with
    the smallest start; a period links to every period starting where it ends.  The walk
    is a breadth-first search run as repeated joins of the newly reached periods with
    all periods on (key, start), with no depth limit: it stops when a round reaches
    nothing new, so the number of rounds is the longest chain.  The periods and each
    round's frontier are stored as tables, and the reached set is compacted into one
    table every few rounds, so every round's plan stays short.

    Returns one row per key: reached periods, the largest end among them and whether
    every period of the key was reached.
    """
    (key,) = spec.key
    vf, vto = spec.period
    periods = history.where(F.col(vf) < F.col(vto)).select(key, vf, vto).distinct()
    periods = materialize(periods, "chain_periods")
    first = periods.groupBy(key).agg(F.min(vf).alias(vf))
    reached = materialize(periods.join(first, [key, vf], "left_semi"), "chain_reached")
    frontier = reached
    rounds = 0
    while True:
        rounds += 1
        ends = frontier.select(key, F.col(vto).alias(vf)).distinct()
        new = materialize(
            periods.join(ends, [key, vf], "left_semi").join(reached, [key, vf, vto], "left_anti"),
            "chain_frontier",
        )
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        if rounds % checkpoint_every == 0:
            reached = materialize(reached, "chain_reached")
        frontier = new
    totals = periods.groupBy(key).agg(F.count(F.lit(1)).alias("__total"))
    return (
        reached.groupBy(key)
        .agg(F.count(F.lit(1)).alias("reached"), F.max(vto).alias("chain_end"))
        .join(totals, key)
        .select(key, "reached", "chain_end", (F.col("reached") == F.col("__total")).alias("complete"))
    )
