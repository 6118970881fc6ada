"""Row filters and masks for many viewers at once.

A row is visible to a viewer when the viewer is an owner, or when the row's role value
equals one of the viewer's roles.  Publishing per viewer is a join of rows with viewers;
to keep it an equi-join, both sides are expressed as *visibility keys*:

* a row offers ``(scope, role)`` for its own role and ``(owner, '')`` for owners;
  rows that everyone may see offer ``(all, '')``;
* a viewer asks for ``(scope, r)`` for each of its distinct roles, ``(owner, '')`` when
  it is an owner, and always ``(all, '')``.

Each (viewer, row) pair then meets through exactly one key.  The viewer side is small
(one row per viewer and role) and is broadcast by adaptive execution when its measured
size allows; otherwise the join is a sort-merge join whose skewed ``owner`` partition is
split by the adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, OWNER, ALL = "role", "owner", "all"


def viewer_keys(viewers: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Visibility keys asked for by each viewer (``__vk_kind``, ``__vk_value``)."""
    extra = extra or []
    base = ["viewer_name", *extra]
    by_role = viewers.where(~F.coalesce(F.col("is_owner"), F.lit(False))).select(
        *base,
        F.lit(ROLE).alias("__vk_kind"),
        F.explode(F.array_distinct(F.col("roles"))).alias("__vk_value"),
    )
    owners = viewers.where(F.coalesce(F.col("is_owner"), F.lit(False))).select(
        *base, F.lit(OWNER).alias("__vk_kind"), F.lit("").alias("__vk_value")
    )
    everyone = viewers.select(*base, F.lit(ALL).alias("__vk_kind"), F.lit("").alias("__vk_value"))
    return by_role.unionByName(owners).unionByName(everyone)


def row_keys(rows: DataFrame, role_col: str, filtered: Column | None = None) -> DataFrame:
    """Visibility keys offered by each row.

    ``filtered`` (default: every row) marks rows judged by their role; the others are
    offered to everyone.
    """
    judged = F.lit(True) if filtered is None else F.coalesce(filtered, F.lit(False))
    keys = F.when(
        judged,
        F.array(
            F.struct(F.lit(ROLE).alias("k"), F.col(role_col).alias("v")),
            F.struct(F.lit(OWNER).alias("k"), F.lit("").alias("v")),
        ),
    ).otherwise(F.array(F.struct(F.lit(ALL).alias("k"), F.lit("").alias("v"))))
    return rows.withColumn("__vk", F.explode(keys)).select(
        "*", F.col("__vk.k").alias("__vk_kind"), F.col("__vk.v").alias("__vk_value")
    ).drop("__vk")


def visible_to_viewers(
    rows: DataFrame,
    viewers: DataFrame,
    role_col: str,
    filtered: Column | None = None,
    viewer_columns: list[str] | None = None,
) -> DataFrame:
    """One row per viewer and row the viewer may see: ``viewer_name`` then the row.

    ``viewer_columns`` (e.g. rights flags) are carried along after ``viewer_name``.
    """
    extra = viewer_columns or []
    vk = viewer_keys(viewers, extra)
    rk = row_keys(rows, role_col, filtered)
    joined = rk.join(vk, ["__vk_kind", "__vk_value"], "inner")
    return joined.select("viewer_name", *extra, *rows.columns)
