"""Joining two versioned tables over time, and checking references between them.

Every version is compared with the other table's versions of its key that share time with
it.  A key with many versions is cut into blocks of time that hold about equal numbers of
them; a version that spans several blocks is listed in each, and a pair is found in the
block in which its shared time begins.  Where many versions begin at the same instant, so
that time can't part them, the left ones are also dealt over slices, and the right ones are
repeated in each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeslice.operators.joins import sized_broadcast
from timeslice.operators.scan import RunningMax, heavy_keys, instant_micros, keyed_scan, time_cuts, with_buckets
from timeslice.spec import ntz, open_end

BEGINNING = "0001-01-01 00:00:00"
# Versions of one key that a task compares with each other.
ROWS_PER_BLOCK = 50_000


def _shared(left: tuple[str, str], right: tuple[str, str]) -> tuple[Column, Column]:
    return F.greatest(left[0], right[0]), F.least(left[1], right[1])


def overlap_join(
    left: DataFrame, right: DataFrame, on: tuple[str, str], left_period: tuple[str, str], right_period: tuple[str, str], rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """One row per version of ``left`` and version of ``right`` that share a key and some time.

    All columns of both sides, whose names must differ, and ``overlap_from`` and
    ``overlap_to``, the bounds of the shared time.  Periods are half-open: those that only
    touch, and those without length, share nothing.  A NULL key matches nothing.
    """
    begins, ends = _shared(left_period, right_period)
    times = [side.select(F.col(key).alias("key"), F.col(period[0]).alias("at")).where("key is not null") for side, key, period in ((left, on[0], left_period), (right, on[1], right_period))]
    both = times[0].unionByName(times[1])
    heavy = heavy_keys(both, ["key"], rows_per_block)
    if heavy.isEmpty():
        joined = left.join(right, (left[on[0]] == right[on[1]]) & (begins < ends))
        return joined.withColumns({"overlap_from": begins, "overlap_to": ends})

    cuts = time_cuts(both, ["key"], "at", heavy, rows_per_block).join(heavy, "__bucket_key")
    slices = F.ceil(F.col("__n") / rows_per_block / (F.size("__cuts") + 1))
    cuts = sized_broadcast(cuts.select(F.col("__bucket_key.key").alias("__key"), "__cuts", slices.alias("__slices")))

    def placed(side: DataFrame, key: str, period: tuple[str, str], name: str) -> DataFrame:
        cut = side.where(F.col(key).isNotNull()).withColumn("__key", F.col(key)).join(cuts, "__key", "left")
        count = lambda holds: F.coalesce(F.size(F.filter("__cuts", holds)), F.lit(0))
        start, end = instant_micros(F.col(period[0])), instant_micros(F.col(period[1]))
        first, last = count(lambda c: c <= start), count(lambda c: c < end)
        spread = cut.where(F.col(period[0]) < F.col(period[1])).withColumns({name: F.when(F.col("__cuts").isNull(), 0).otherwise(first), "__last": F.when(F.col("__cuts").isNull(), 0).otherwise(last)})
        return spread.withColumn("__block", F.explode(F.sequence(name, "__last"))).drop("__cuts", "__last")

    slices = F.coalesce("__slices", F.lit(1))
    one = placed(left, on[0], left_period, "__left").withColumn("__slice", F.pmod(F.xxhash64(*left.columns), slices)).drop("__slices")
    two = placed(right, on[1], right_period, "__right").withColumn("__slice", F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1))).drop("__slices")
    joined = one.join(two, ["__key", "__block", "__slice"]).where((F.col("__block") == F.greatest("__left", "__right")) & (begins < ends))
    return joined.select(*left.columns, *right.columns, begins.alias("overlap_from"), ends.alias("overlap_to"))


def uncovered(versions: DataFrame, key: str, period: tuple[str, str], bucketing: str | int | None = "adaptive") -> DataFrame:
    """``key``, ``gap_from``, ``gap_to``: each stretch of time in which no version of a key is valid.

    Stretches are as long as possible, and reach from the beginning of time to its end.
    """
    rows = versions.where((F.col(period[0]) < F.col(period[1])) & F.col(key).isNotNull()).select(key, *period)
    last = rows.groupBy(key).agg(F.max(period[1]).alias("gap_from")).select(key, "gap_from", open_end().alias("gap_to"))
    rows, bucket = with_buckets(rows, [key], period[0], bucketing)
    rows = keyed_scan(rows, [key], [period[0], period[1]], [RunningMax("__covered", F.col(period[1]))], bucket)
    before = rows.select(key, F.coalesce("__covered", ntz(BEGINNING)).alias("gap_from"), F.col(period[0]).alias("gap_to"))
    return before.unionByName(last).where("gap_from < gap_to")


def reference_gaps(
    items: DataFrame, item_columns: list[str], reference: str, item_period: tuple[str, str], targets: DataFrame, target_key: str, target_period: tuple[str, str], rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Stretches of an item's time in which its ``reference`` names a key without a valid version.

    An item is told by ``item_columns``, which include ``reference``; it exists from its first
    version's start to its last one's end.  Returns these columns and ``missing_from`` and
    ``missing_to``.  A NULL reference names nobody and gives no row.
    """
    lives = items.where(F.col(reference).isNotNull()).groupBy(*item_columns).agg(F.min(item_period[0]).alias("__from"), F.max(item_period[1]).alias("__to"))
    gaps = uncovered(targets, target_key, target_period).withColumnRenamed(target_key, "__target")
    partly = overlap_join(lives, gaps, (reference, "__target"), ("__from", "__to"), ("gap_from", "gap_to"), rows_per_block)
    known = targets.where(F.col(target_period[0]) < F.col(target_period[1])).select(F.col(target_key).alias("__target")).distinct()
    never = lives.join(known, F.col(reference) == F.col("__target"), "left_anti").where("__from < __to")
    columns = lambda rows, start, end: rows.select(*item_columns, F.col(start).alias("missing_from"), F.col(end).alias("missing_to"))
    return columns(partly, "overlap_from", "overlap_to").unionByName(columns(never, "__from", "__to"))
