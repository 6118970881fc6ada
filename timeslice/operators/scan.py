"""Ordered scans within a key that stay parallel when one key holds much of the data.

Versioned tables need per-key sequential facts: the next version's start, the last
value seen so far, a running maximum, a version number.  A plain window partitioned by
the key sends every row of a key to one task, so a key that holds a third of the rows
serialises a third of the job.

:func:`keyed_scan` computes the same facts in two levels:

1. Rows get a *bucket* that never decreases along the order (a time bucket of the first
   order column).  A partial aggregation summarises each (key, bucket): first row,
   last non-NULL value, maximum and count.  Map-side combining keeps this small, and only
   keys that are cut into several buckets take part.
2. A window over the summaries of each key (one row per bucket) carries those facts
   across bucket boundaries.
3. The rows, joined to their bucket's carried facts, run the window locally within
   (key, bucket).  The heavy shuffle is therefore on (key, bucket), which splits a hot
   key into as many tasks as it has buckets.

With ``bucket=None`` the scan is a plain window over the key, which is cheaper when keys
are known to be small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeslice.operators.joins import sized_broadcast
from timeslice.sources.tables import materialize


@dataclass(frozen=True)
class Next:
    """Value of ``value`` on the next row of the key, NULL on the key's last row.

    With ``skip_nulls`` it is the first non-NULL ``value`` on any later row (for example
    the time of the next accepted change, when rejected rows carry NULL).
    """

    name: str
    value: Column
    skip_nulls: bool = False


@dataclass(frozen=True)
class Prev:
    """Last non-NULL ``value`` on earlier rows (and this row when ``inclusive``)."""

    name: str
    value: Column
    inclusive: bool = False


@dataclass(frozen=True)
class RunningMax:
    """Largest ``value`` on earlier rows (and this row when ``inclusive``)."""

    name: str
    value: Column
    inclusive: bool = False


@dataclass(frozen=True)
class Position:
    """Number of rows up to and including this one for which ``where`` is true."""

    name: str
    where: Column | None = None


def time_bucket(col: str | Column, minutes: int) -> Column:
    """Whole ``minutes``-long buckets of a zone-less timestamp, counted from 1970.

    Computed from calendar fields so the result does not depend on the session zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    minute_no = (
        F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long") * 1440
        + F.hour(c) * 60
        + F.minute(c)
    )
    return F.floor(minute_no / F.lit(minutes)).cast("long")


def _frame(w, inclusive: bool):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)


@dataclass(frozen=True)
class Parts:
    """How the rows of a scan are dealt out to tasks.

    ``bucket`` is the column that cuts heavy keys, if any is cut.  ``count`` is the number of
    partitions; it grows with the rows, so that a task of a larger table holds no more of
    them.  Without it Spark chooses the number.
    """

    bucket: Column | str | None = None
    count: int | None = None

    def columns(self, keys: list[str]) -> list[str]:
        """The columns whose values each partition holds whole; ``bucket`` must be a name."""
        return keys if self.bucket is None else [*keys, self.bucket]

    def deal(self, df: DataFrame, keys: list[str]) -> DataFrame:
        columns = self.columns(keys)
        return df.repartition(*columns) if self.count is None else df.repartition(self.count, *columns)


# Rows without a time sort first, so they form a bucket before all others.
FIRST_BUCKET = -(2**62)
# The bucket of all rows of a key that is not cut.
WHOLE_KEY = FIRST_BUCKET - 1


def keyed_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    scans: list,
    bucket: Parts | Column | str | None = None,
    dealt: bool = False,
) -> DataFrame:
    """Add one column per scan, computed along ``order`` within each key.

    ``order`` must be a total order within a key for the result to be deterministic.
    ``bucket`` must not decrease along ``order`` within a key (see :func:`time_bucket`).
    What :func:`with_buckets` returns may stand for it.  ``dealt`` says that the rows come from
    :meth:`Parts.deal`, :func:`drop_copies` or an earlier scan with the same keys and bucket;
    they are not shuffled again.
    """
    parts = bucket if isinstance(bucket, Parts) else Parts(bucket)
    bucket = parts.bucket
    values = {i: f"__scan_v{i}" for i in range(len(scans))}

    def valued(rows: DataFrame) -> DataFrame:
        for i, s in enumerate(scans):
            if isinstance(s, Position):
                expr = F.lit(True) if s.where is None else F.coalesce(s.where, F.lit(False))
            else:
                expr = s.value
            rows = rows.withColumn(values[i], expr)
        return rows

    if bucket is None:
        rows = df if dealt or parts.count is None else parts.deal(df, keys)
        return _local(valued(rows), keys, order, scans, values, carries=None).drop(*values.values())

    # The rows are shuffled once, on (key, bucket).  The summary reads only rows of keys that
    # are cut.  Its key is wrapped in a struct so that NULL keys group and join like others.
    k, sb = "__scan_key", "__scan_summary_bucket"
    b = bucket if isinstance(bucket, str) else "__scan_bucket"
    if not isinstance(bucket, str):
        df = df.withColumn(b, F.coalesce(bucket, F.lit(FIRST_BUCKET)))
    key = F.struct(*[F.col(c) for c in keys])
    order_cols = [F.col(c) for c in order]

    aggs = []
    for i, s in enumerate(scans):
        v = F.col(values[i])
        if isinstance(s, Next):
            first = F.struct(*order_cols, v.alias("v"))
            if s.skip_nulls:
                first = F.when(v.isNotNull(), first)
            aggs.append(F.min(first).alias(f"__scan_s{i}"))
        elif isinstance(s, Prev):
            aggs.append(
                F.max(F.when(v.isNotNull(), F.struct(*order_cols, v.alias("v")))).alias(
                    f"__scan_s{i}"
                )
            )
        elif isinstance(s, RunningMax):
            aggs.append(F.max(v).alias(f"__scan_s{i}"))
        elif isinstance(s, Position):
            aggs.append(F.sum(F.when(v, 1).otherwise(0)).cast("long").alias(f"__scan_s{i}"))
    summary = valued(df.where(F.col(b) != WHOLE_KEY)).groupBy(key.alias(k), F.col(b).alias(sb)).agg(*aggs)

    # Every frame below grows or shifts by one row, so each is evaluated in one pass over
    # a key's buckets; "the next ones" are read as "the previous ones" in reverse order.
    wk = Window.partitionBy(k).orderBy(sb)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    after_reversed = Window.partitionBy(k).orderBy(F.desc(sb)).rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for i, s in enumerate(scans):
        src = F.col(f"__scan_s{i}")
        if isinstance(s, Next) and s.skip_nulls:
            c = F.last(src, ignorenulls=True).over(after_reversed).getField("v")
        elif isinstance(s, Next):
            c = F.lead(src, 1).over(wk).getField("v")
        elif isinstance(s, Prev):
            c = F.last(src, ignorenulls=True).over(before).getField("v")
        elif isinstance(s, RunningMax):
            c = F.max(src).over(before)
        else:
            c = F.sum(src).over(before)
        carried.append(c.alias(f"__scan_c{i}"))
    summary = summary.select(k, sb, *carried)
    if isinstance(bucket, str):  # a few rows for each heavy key
        summary = F.broadcast(summary)

    # The scanned values are added after the shuffle, which then moves each of them once.
    joined = valued(df if dealt else Parts(b, parts.count).deal(df, keys)).join(summary, (key == F.col(k)) & (F.col(b) == F.col(sb)), "left")
    carries = {i: f"__scan_c{i}" for i in range(len(scans))}
    out = _local(joined, [*keys, b], order, scans, values, carries)
    return out.drop(k, sb, "__scan_bucket", *values.values(), *carries.values())


def drop_copies(df: DataFrame, keys: list[str], order: list[str], bucket: Parts | Column | str | None) -> DataFrame:
    """One row of those that are equal in ``keys`` and ``order``, dealt out for :func:`keyed_scan`.

    ``df`` and ``bucket`` come from :func:`with_buckets`.  Copies share a bucket and are
    neighbours in the order of the scan, so leaving them out takes no shuffle or sort of its own.
    """
    count = bucket.count if isinstance(bucket, Parts) else None
    cut = bucket.bucket if isinstance(bucket, Parts) else bucket
    parts = Parts(None if cut is None else BUCKET_COLUMN, count)
    copy = F.row_number().over(Window.partitionBy(*parts.columns(keys), *order).orderBy(order[-1]))
    return parts.deal(df, keys).withColumn("__copy", copy).where("__copy = 1").drop("__copy")


def _local(d, part_keys, order, scans, values, carries):
    w = Window.partitionBy(*part_keys).orderBy(*[F.col(c) for c in order])
    w_reversed = Window.partitionBy(*part_keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    for i, s in enumerate(scans):
        v = F.col(values[i])
        carry = F.col(carries[i]) if carries else None
        if isinstance(s, Next) and s.skip_nulls:
            col = F.last(v, ignorenulls=True).over(_frame(w_reversed, False))
            if carry is not None:
                col = F.coalesce(col, carry)
        elif isinstance(s, Next):
            nxt = F.lead(F.struct(v.alias("v")), 1).over(w)
            col = nxt.getField("v")
            if carry is not None:
                col = F.when(nxt.isNotNull(), nxt.getField("v")).otherwise(carry)
        elif isinstance(s, Prev):
            col = F.last(v, ignorenulls=True).over(_frame(w, s.inclusive))
            if carry is not None:
                col = F.coalesce(col, carry)
        elif isinstance(s, RunningMax):
            col = F.max(v).over(_frame(w, s.inclusive))
            if carry is not None:
                col = F.greatest(col, carry)
        else:
            col = F.sum(F.when(v, 1).otherwise(0)).over(_frame(w, True)).cast("long")
            if carry is not None:
                col = col + F.coalesce(carry, F.lit(0).cast("long"))
        d = d.withColumn(s.name, col)
    return d


# Rows per bucket aimed at by adaptive bucketing: a few dozen MB of typical rows, so that a
# task that gets several buckets of a heavy key needs little more memory than others.
ROWS_PER_BUCKET = 250_000


# Rows aimed at for each partition of a scan that is too large to be dealt out by Spark's own
# choice, which lets partitions grow with the table.
ROWS_PER_PARTITION = 250_000


# Most buckets that one key is cut into.
MOST_BUCKETS = 4096


def instant_micros(t: Column) -> Column:
    """Microseconds since 1970 on the clock as written, whatever the session's zone."""
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return (days * 1440 + F.hour(t) * 60 + F.minute(t)) * 60_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")


def key_counts(df: DataFrame, keys: list[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Row counts of the keys with more than ``rows_per_bucket`` rows, and of all others together.

    The counts are combined map-side.  There are at most ``rows / rows_per_bucket`` such keys,
    so the result is small.  The key is wrapped in a struct (``__bucket_key``) so that NULL
    keys match; the row of the other keys has no struct.
    """
    counts = df.groupBy(F.struct(*[F.col(c) for c in keys]).alias("__bucket_key")).agg(F.count(F.lit(1)).alias("__n"))
    heavy = F.when(F.col("__n") > rows_per_bucket, F.col("__bucket_key")).alias("__bucket_key")
    return materialize(counts.groupBy(heavy).agg(F.sum("__n").alias("__n")), "key-counts")


def heavy_keys(df: DataFrame, keys: list[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Keys with more than ``rows_per_bucket`` rows, and their row counts."""
    return key_counts(df, keys, rows_per_bucket).where("__bucket_key is not null")


def partition_count(spark: SparkSession, rows: int) -> int | None:
    """Partitions for a scan of ``rows`` rows; None if the usual number keeps them small enough."""
    if rows <= ROWS_PER_PARTITION * spark.sparkContext.defaultParallelism:
        return None
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION))


def time_cuts(df: DataFrame, keys: list[str], time_col: str, heavy: DataFrame, rows_per_bucket: int) -> DataFrame:
    """For each heavy key the instants that part its rows into about equal numbers.

    The instants are approximate quantiles, kept in a summary of bounded size per key.  They
    are taken for the heaviest key; others keep every second, third and so on of theirs.
    """
    most = heavy.agg(F.max("__n")).first()[0] or 0
    parts = max(2, min(MOST_BUCKETS, -(-most // rows_per_bucket)))
    rows = df.select(F.struct(*[F.col(c) for c in keys]).alias("__bucket_key"), instant_micros(F.col(time_col)).alias("__at"))
    shares = [i / parts for i in range(1, parts)]
    cuts = rows.join(sized_broadcast(heavy), "__bucket_key").groupBy("__bucket_key", "__n").agg(F.percentile_approx("__at", shares, 10 * MOST_BUCKETS).alias("__cuts"))
    step = F.greatest(F.lit(1), F.floor(parts / F.ceil(F.col("__n") / rows_per_bucket)))
    kept = F.filter("__cuts", lambda cut, i: (i + 1) % step == 0)
    return cuts.select("__bucket_key", F.array_distinct(kept).alias("__cuts"))


def _attach(df: DataFrame, keys: list[str], time_col: str, cuts: DataFrame, name: str) -> DataFrame:
    """Number each row's bucket by the cuts at or before its time; rows without a time come first."""
    keyed = df.withColumn("__bucket_key", F.struct(*[F.col(c) for c in keys])).withColumn("__at", instant_micros(F.col(time_col)))
    joined = keyed.join(sized_broadcast(cuts), "__bucket_key", "left")
    before = F.size(F.filter("__cuts", lambda cut: cut <= F.col("__at")))
    bucket = F.when(F.col("__cuts").isNull(), WHOLE_KEY).otherwise(before).cast("long")
    return joined.withColumn(name, bucket).drop("__bucket_key", "__at", "__cuts")


def adaptive_bucket(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    name: str = "__time_bucket",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name``: a time bucket sized to each key's row count.

    Keys with at most ``rows_per_bucket`` rows get one bucket (``WHOLE_KEY``).  A heavier key's rows
    are cut at time quantiles into buckets of about equal row counts, so that bursts are
    spread as well; only rows of the very same instant stay together.

    ``stats`` (same key and time columns) is counted instead of ``df`` when ``df`` is
    expensive to compute twice; it should hold at least the (key, time) pairs of ``df``,
    such as the raw inputs that ``df`` is derived from.
    """
    counted = df if stats is None else stats
    cuts = time_cuts(counted, keys, time_col, heavy_keys(counted, keys, rows_per_bucket), rows_per_bucket)
    return _attach(df, keys, time_col, cuts, name)


BUCKET_COLUMN = "__time_bucket"


@dataclass(frozen=True)
class Adaptive:
    """Adaptive bucketing with a given row budget per bucket (see :func:`adaptive_bucket`)."""

    rows_per_bucket: int = ROWS_PER_BUCKET


def with_buckets(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    bucketing: str | int | None = "adaptive",
    stats: DataFrame | None = None,
) -> tuple[DataFrame, Parts]:
    """``df`` with the bucket column for :func:`keyed_scan`, and how to deal out its rows.

    ``bucketing`` is ``"adaptive"`` or :class:`Adaptive` (buckets sized to each key's
    rows, see :func:`adaptive_bucket`; a plain window when no key exceeds the budget), a
    fixed number of minutes, or ``None`` for a plain window.
    The bucket column is named ``BUCKET_COLUMN``; drop it when done.
    """
    if bucketing is None:
        return df, Parts()
    if bucketing == "adaptive":
        bucketing = Adaptive()
    if isinstance(bucketing, Adaptive):
        # With no heavy key every key's rows fit the budget, so the plain window (one
        # shuffle on the key) is bounded and is used instead.
        counted = df if stats is None else stats
        counts = key_counts(counted, keys, bucketing.rows_per_bucket)
        rows, heavy = counts.agg(F.sum("__n"), F.count("__bucket_key")).first()
        count = partition_count(df.sparkSession, rows or 0)
        if not heavy:
            return df, Parts(count=count)
        cuts = time_cuts(counted, keys, time_col, counts.where("__bucket_key is not null"), bucketing.rows_per_bucket)
        return _attach(df, keys, time_col, materialize(cuts, "time-cuts"), BUCKET_COLUMN), Parts(BUCKET_COLUMN, count)
    bucket = F.coalesce(time_bucket(time_col, int(bucketing)), F.lit(FIRST_BUCKET))
    return df.withColumn(BUCKET_COLUMN, bucket), Parts(F.col(BUCKET_COLUMN))
