"""As-of join: for each (key, time) probe, every version of the key valid at that time.

A key equality plus ``from <= ts < to`` as one join costs probes x versions for each
key, which is quadratic for a key with a long timeline.  This operator splits the work:

* Versions are ordered per key by (from, to, payload).  A version whose end lies after
  the next version's start *overlaps*; well-formed history has none.
* For the others, the only candidate for a probe is the last version starting at or
  before the probe, and it matches when the probe is before its end.  A union of
  versions and probes, ordered by time, carries that version forward in one ordered
  scan (:func:`timeslice.operators.scan.keyed_scan`), which stays parallel for hot keys.
* Overlapping versions, the dirty remainder, are matched with the plain range join.

Both parts together give exactly the rows of the plain range join: a probe matching a
version that is not the last one starting before it implies that version overlaps its
successor.  A probe with no match yields one row with NULL version columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeslice.operators.scan import BUCKET_COLUMN, Next, Prev, keyed_scan, with_buckets
from timeslice.spec import VersionSpec


def as_of_join(
    versions: DataFrame,
    spec: VersionSpec,
    probes: DataFrame,
    probe_key: str,
    probe_ts: str,
    columns: list[str] | None = None,
    bucketing: str | int | None = "adaptive",
) -> DataFrame:
    """Probe columns followed by ``columns`` of every matching version (NULLs if none).

    ``versions`` must already exclude zero-length rows.  ``columns`` defaults to every
    version column except the key; they must not clash with probe column names.
    """
    (key,) = spec.key
    vf, vto = spec.period
    cols = list(columns) if columns else [c for c in versions.columns if c != key]
    clash = set(cols) & set(probes.columns)
    if clash:
        raise ValueError(f"version columns clash with probe columns: {sorted(clash)}")
    carried = cols + [c for c in (vf, vto) if c not in cols]
    tiebreak = [c for c in versions.columns if c not in (key, vf, vto)]

    v = versions.select(F.col(key).alias("__k"), *[F.col(c) for c in [vf, vto] + tiebreak])
    v, bucket = with_buckets(v, ["__k"], vf, bucketing)
    v = keyed_scan(v, ["__k"], [vf, vto] + tiebreak, [Next("__next_from", F.col(vf))], bucket)
    if bucket.bucket is not None:
        v = v.drop(BUCKET_COLUMN)
    overlaps = F.coalesce(F.col(vto) > F.col("__next_from"), F.lit(False))
    flagged = v.where(overlaps).select("__k", *[F.col(c).alias(f"__v_{c}") for c in carried])
    plain = v.where(~overlaps)

    ver = F.struct(*[F.col(c) for c in carried])
    ver_type = plain.select(ver.alias("x")).schema["x"].dataType
    probe_struct = F.struct(*[F.col(c) for c in probes.columns])
    probe_type = probes.select(probe_struct.alias("x")).schema["x"].dataType

    events = plain.select(
        "__k",
        F.col(vf).alias("__t"),
        F.lit(0).alias("__kind"),
        ver.alias("__ver"),
        F.lit(None).cast(probe_type).alias("__probe"),
    ).unionByName(
        probes.select(
            F.col(probe_key).alias("__k"),
            F.col(probe_ts).alias("__t"),
            F.lit(1).alias("__kind"),
            F.lit(None).cast(ver_type).alias("__ver"),
            probe_struct.alias("__probe"),
        )
    )
    # Bucket sizes come from the raw (key, time) pairs, not from the scanned versions.
    raw_times = versions.select(F.col(key).alias("__k"), F.col(vf).alias("__t")).unionByName(
        probes.select(F.col(probe_key).alias("__k"), F.col(probe_ts).alias("__t"))
    )
    events, bucket = with_buckets(events, ["__k"], "__t", bucketing, stats=raw_times)
    scanned = keyed_scan(events, ["__k"], ["__t", "__kind"], [Prev("__carry", F.col("__ver"), inclusive=True)], bucket)
    probed = scanned.where(F.col("__kind") == 1).select(
        "__k",
        "__t",
        "__probe",
        F.when(F.col("__t") < F.col("__carry").getField(vto), F.col("__carry")).alias("__hit"),
    )

    # Matches among overlapping versions; a probe matching nothing keeps one NULL row.
    cond = (
        (probed["__k"] == flagged["__k"])
        & (flagged[f"__v_{vf}"] <= probed["__t"])
        & (probed["__t"] < flagged[f"__v_{vto}"])
    )
    joined = probed.join(flagged, cond, "left")
    from_overlaps = joined.where(
        F.col(f"__v_{vf}").isNotNull() | F.col("__hit").isNull()
    ).select("__probe.*", *[F.col(f"__v_{c}").alias(c) for c in cols])
    from_carry = probed.where(F.col("__hit").isNotNull()).select(
        "__probe.*", *[F.col("__hit").getField(c).alias(c) for c in cols]
    )
    return from_overlaps.unionByName(from_carry)


def as_of_join_plain(
    versions: DataFrame,
    spec: VersionSpec,
    probes: DataFrame,
    probe_key: str,
    probe_ts: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """The same result as one range join; fine when no key has a long timeline."""
    (key,) = spec.key
    vf, vto = spec.period
    cols = list(columns) if columns else [c for c in versions.columns if c != key]
    v = versions.select(F.col(key).alias("__k"), *[F.col(c).alias(f"__v_{c}") for c in set(cols) | {vf, vto}])
    cond = (
        (probes[probe_key] == v["__k"])
        & (v[f"__v_{vf}"] <= probes[probe_ts])
        & (probes[probe_ts] < v[f"__v_{vto}"])
    )
    return probes.join(v, cond, "left").select(
        *[probes[c] for c in probes.columns], *[F.col(f"__v_{c}").alias(c) for c in cols]
    )
