"""Checked bulk load of a table that becomes the current side of a versioned pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeslice.operators.writes import reason_column, width_violations
from timeslice.spec import VersionSpec, open_end


def split_load(df: DataFrame, spec: VersionSpec) -> tuple[DataFrame, DataFrame]:
    """Split raw current rows into (accepted, quarantined with ``reason``).

    Exact repeated rows count once.  A distinct row is rejected when its key is NULL or
    shared with a different row (all rows of that key), a required column is NULL, its
    period is not open (``valid_to`` must be the open end, after ``valid_from``), or a
    string is longer than its declared width.  Values are kept exactly as read.

    Key sharing is found with an aggregation and a join on the key rather than a window,
    so a key held by very many rows does not land in one task (adaptive execution
    splits the skewed join partition).
    """
    keys = list(spec.key)
    vf, vto = spec.period
    rows = df.dropDuplicates()
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows_of_key"))
    rows = rows.join(per_key, keys, "left")
    checks = [("key is NULL", F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull())]
    checks.append(("key held by several rows", F.col("__rows_of_key") > 1))
    checks += [(f"{c} is NULL", F.col(c).isNull()) for c in spec.required if c not in keys]
    checks.append(("period is not open", F.col(vto) != open_end()))
    checks.append(("period ends before it starts", F.col(vto) <= F.col(vf)))
    checks += width_violations(rows, spec.widths)
    judged = rows.withColumn("reason", reason_column(checks)).drop("__rows_of_key")
    accepted = judged.where(F.col("reason").isNull()).select(*df.columns)
    rejected = judged.where(F.col("reason").isNotNull()).select(*df.columns, "reason")
    return accepted, rejected


def create(df: DataFrame, spec: VersionSpec, at, columns: dict | None = None) -> "VersionedTable":
    """Declare a versioned table and bulk-load ``df`` into it at time ``at``.

    ``columns`` maps every column of the new table to its Spark type; columns missing
    from ``df`` load as NULL and the others are cast.  Rows start at ``at`` and stay
    open; history starts empty with the same columns.
    """
    from timeslice.spec import ntz
    from timeslice.table import VersionedTable

    vf, vto = spec.period
    if columns is not None:
        df = df.select(
            *[
                (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                for c, t in columns.items()
                if c not in (vf, vto)
            ]
        )
    current = df.withColumns({vf: ntz(at), vto: open_end()})
    return VersionedTable(current, current.where(F.lit(False)), spec)
