"""A history as an ordered feed of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeslice.operators.scan import Next, Prev, keyed_scan, with_buckets
from timeslice.spec import VersionSpec, open_end


def change_feed(versions: DataFrame, spec: VersionSpec) -> DataFrame:
    """One row per change: key, ``op``, ``change_ts`` and the other columns but the period.

    A version that follows another without a gap is an update (``U``), any other start an
    insert (``I``), and an end that no version follows at once a delete (``D``) with the
    values that were deleted.  A key's versions must not overlap.
    """
    (key,) = spec.key
    start, end = spec.period
    rows, bucket = with_buckets(versions.where(F.col(start) < F.col(end)), [key], start)
    rows = keyed_scan(rows, [key], [start], [Prev("__before", F.col(end)), Next("__after", F.col(start))], bucket)
    begins = F.struct(F.when(F.col("__before") == F.col(start), "U").otherwise("I").alias("op"), F.col(start).alias("change_ts"))
    deleted = (F.col(end) != open_end()) & ~F.coalesce(F.col("__after") == F.col(end), F.lit(False))
    ends = F.when(deleted, F.struct(F.lit("D").alias("op"), F.col(end).alias("change_ts")))
    payload = [c for c in versions.columns if c not in (key, start, end)]
    return rows.select(key, F.explode(F.array_compact(F.array(begins, ends))).alias("change"), *payload).select(key, "change.*", *payload)
