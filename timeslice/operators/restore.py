"""Writing a past state of a versioned table back as new versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeslice.spec import ntz, open_end
from timeslice.table import Instant, VersionedTable


def restore_as_of(vt: VersionedTable, past: Instant, at: Instant) -> tuple[VersionedTable, DataFrame]:
    """The table with the state of ``past`` written back at ``at``, and the keys left alone.

    Rows that differ from their past state close into history at ``at``; the past values
    become current from then on.  Keys that did not exist at ``past`` are deleted, deleted
    ones return.  No stored version is lost.  A key with a row that starts, or a history row
    that ends, after ``at`` can't be restored and stays as it is.
    """
    (key,) = vt.spec.key
    vf, vto = vt.spec.period
    payload = [c for c in vt.columns if c not in (key, vf, vto)]
    t, w = ntz(past), ntz(at)

    stored = vt.current.select(key, F.lit(True).alias("is_current"), F.struct(*payload).alias("image"), vf, vto)
    stored = stored.unionByName(vt.history.select(key, F.lit(False).alias("is_current"), F.struct(*payload).alias("image"), vf, vto))
    is_old = (F.col(vf) <= t) & (F.col(vto) > t)
    too_late = (F.col(vf) > w) | (~F.col("is_current") & (F.col(vto) > w))
    # One aggregation finds both images of each key; of a long history only one row goes on.
    keys = stored.groupBy(key).agg(
        F.max(F.when(is_old, F.struct("image"))).alias("old"),
        F.max(F.when(F.col("is_current"), F.struct("image", vf, vto))).alias("now"),
        F.max(too_late).alias("blocked"),
    )
    keeps = F.col("blocked") | F.col("old.image").eqNullSafe(F.col("now.image"))

    def row(origin: str, image: str, start, end):
        values = [F.col(f"{image}.image.{c}").alias(c) for c in payload]
        return F.struct(F.lit(origin).alias("origin"), *values, start.alias(vf), end.alias(vto))

    there, was = F.col("now").isNotNull(), F.col("old").isNotNull()
    rows = F.array(
        F.when(keeps & there, row("current", "now", F.col(f"now.{vf}"), F.col(f"now.{vto}"))),
        F.when(~keeps & there, row("history", "now", F.col(f"now.{vf}"), w)),
        F.when(~keeps & was, row("current", "old", w, open_end())),
    )
    out = keys.select(key, F.explode(F.array_compact(rows)).alias("r")).select(key, "r.*")
    current = out.where("origin = 'current'").select(*vt.columns)
    closed = out.where("origin = 'history'").select(*vt.columns)
    return vt.with_(current=current, history=vt.history.unionByName(closed)), keys.where("blocked").select(key)
