"""Publishing customer versions per viewer: row filters, masks and history rights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.functions.scalars import mask_partial
from timeslice.operators.governance import visible_to_viewers
from timeslice.plans.common import customer_pair
from timeslice.plans.customer_reads import AS_OF_INSTANT
from timeslice.plans.customer_writes import WRITE_TIME, role_bucket
from timeslice.sources.tables import read_table
from timeslice.spec import CUSTOMER_COLUMNS, ntz

ROLES = ("A-H", "I-P", "Q-Z", "owner")


def _viewers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "viewers")


def publish_governed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewer, the customer versions it may see, phone masked unless it may unmask.

    Current and history rows are each judged by their own role; history reaches only
    viewers with history access; the mask applies after filtering, on read.
    """
    pair = customer_pair(spark, folder)
    rows = pair.current.select(F.lit("current").alias("__side"), *CUSTOMER_COLUMNS).unionByName(
        pair.history.where(F.col("c_valid_from") < F.col("c_valid_to")).select(
            F.lit("history").alias("__side"), *CUSTOMER_COLUMNS
        )
    )
    seen = visible_to_viewers(
        rows, _viewers(spark, folder), "db_role", viewer_columns=["history_access", "can_unmask"]
    )
    seen = seen.where((F.col("__side") == "current") | F.coalesce(F.col("history_access"), F.lit(False)))
    phone = F.when(
        F.coalesce(F.col("can_unmask"), F.lit(False)), F.col("c_phone")
    ).otherwise(mask_partial("c_phone", 2, "xxx", 5))
    return seen.withColumn("c_phone", phone).select("viewer_name", *CUSTOMER_COLUMNS)


def row_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Current customer rows each viewer may see by role bucket; owners see all."""
    cur = customer_pair(spark, folder).current
    return visible_to_viewers(cur, _viewers(spark, folder), "db_role")


def row_filter_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions per viewer with the filter on current only, and on both sides.

    Scope 'current' shows the leak of a filter attached to the current table alone:
    every past version stays readable by every viewer.
    """
    pair = customer_pair(spark, folder)
    live = F.col("c_valid_from") < F.col("c_valid_to")
    versions = pair.current.where(live).select(F.lit("current").alias("origin"), *CUSTOMER_COLUMNS).unionByName(
        pair.history.where(live).select(F.lit("history").alias("origin"), *CUSTOMER_COLUMNS)
    )
    viewers = _viewers(spark, folder)
    current_scope = visible_to_viewers(
        versions, viewers, "db_role", filtered=F.col("origin") == "current"
    ).select(F.lit("current").alias("scope"), "*")
    both_scope = visible_to_viewers(versions, viewers, "db_role").select(F.lit("both").alias("scope"), "*")
    return current_scope.unionByName(both_scope)


def restricted_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """What viewers without history rights may read: the as-of lookup for all keys.

    Their history-wide reads raise ``HistoryAccessDenied`` (see ``VersionedTable.view_as``).
    """
    snapshot = customer_pair(spark, folder).lookup(None, AS_OF_INSTANT)
    restricted = _viewers(spark, folder).where(~F.coalesce(F.col("history_access"), F.lit(False)))
    return visible_to_viewers(snapshot, restricted, "db_role", filtered=F.lit(False))


def viewer_role_moves(spark: SparkSession, folder: str) -> DataFrame:
    """What each viewer would reach by correcting the roles of the customers that they see.

    A corrected row may leave the viewer's sight, and its old image stays in history.  Rows
    are counted by role and right role first, so only these few counts meet the viewers.
    """
    pair = customer_pair(spark, folder)
    one = F.lit(1).cast("bigint")
    current = pair.current.select("db_role", role_bucket().alias("right_role"), one.alias("current"), (F.col("c_valid_from") < ntz(WRITE_TIME)).cast("bigint").alias("closed"), F.lit(0).alias("past"))
    history = pair.history.where("c_valid_from < c_valid_to").select("db_role", F.lit(None).alias("right_role"), F.lit(0).alias("current"), F.lit(0).alias("closed"), one.alias("past"))
    groups = current.unionByName(history).groupBy("db_role", "right_role").agg(*[F.sum(c).alias(c) for c in ("current", "closed", "past")])

    viewers = _viewers(spark, folder)
    seen = visible_to_viewers(groups, viewers, "db_role", viewer_columns=["roles", "is_owner", "history_access"])
    moved = F.col("right_role").isNotNull() & ~F.col("db_role").eqNullSafe(F.col("right_role"))
    still = ~moved | F.col("is_owner") | F.coalesce(F.array_contains("roles", F.col("right_role")), F.lit(False))
    counts = {
        "seen_before": F.col("current"),
        "updated": F.when(moved, F.col("current")),
        "seen_after": F.when(still, F.col("current")),
        "history_seen": F.when(F.col("history_access"), F.col("past") + F.when(moved, F.col("closed")).otherwise(0)),
    }
    sums = seen.groupBy("viewer_name").agg(*[F.sum(c).alias(name) for name, c in counts.items()])
    return viewers.select("viewer_name").join(sums, "viewer_name", "left").na.fill(0)


def fn_context(spark: SparkSession, folder: str) -> DataFrame:
    """Acting user and membership of each role bucket, per viewer."""
    v = _viewers(spark, folder)
    role = F.explode(F.array(*[F.lit(r) for r in ROLES])).alias("role")
    member = F.when(F.col("role") == "owner", F.coalesce(F.col("is_owner"), F.lit(False))).otherwise(
        F.coalesce(F.array_contains(F.col("roles"), F.col("role")), F.lit(False))
    )
    return v.select("viewer_name", "roles", "is_owner", role).select(
        "viewer_name", "role", F.col("viewer_name").alias("acting_user"), member.alias("is_member")
    )


# ------------------------------------------------------------------ reference SQL
_COLS = ", ".join(CUSTOMER_COLUMNS)
_VISIBLE = "(v.is_owner OR coalesce(list_contains(v.roles, r.db_role), false))"
_MASK = (
    "CASE WHEN v.can_unmask THEN r.c_phone WHEN r.c_phone IS NULL THEN NULL "
    "WHEN length(r.c_phone) > 7 THEN substr(r.c_phone, 1, 2) || 'xxx' || right(r.c_phone, 5) ELSE 'xxx' END"
)

PUBLISH_GOVERNED_HISTORY_SQL = f"""
WITH rows AS (
  SELECT 'current' AS side, {_COLS} FROM cust_current
  UNION ALL SELECT 'history', {_COLS} FROM cust_history WHERE c_valid_from < c_valid_to)
SELECT v.viewer_name, r.* EXCLUDE (side) REPLACE ({_MASK} AS c_phone)
FROM rows r, viewers v
WHERE {_VISIBLE} AND (r.side = 'current' OR coalesce(v.history_access, false))"""

ROW_FILTER_SQL = f"SELECT v.viewer_name, r.* FROM cust_current r, viewers v WHERE {_VISIBLE}"

ROW_FILTER_HISTORY_SQL = f"""
WITH rows AS (
  SELECT 'current' AS origin, {_COLS} FROM cust_current WHERE c_valid_from < c_valid_to
  UNION ALL SELECT 'history', {_COLS} FROM cust_history WHERE c_valid_from < c_valid_to)
SELECT 'current' AS scope, v.viewer_name, r.* FROM rows r, viewers v WHERE r.origin = 'history' OR {_VISIBLE}
UNION ALL SELECT 'both', v.viewer_name, r.* FROM rows r, viewers v WHERE {_VISIBLE}"""

RESTRICTED_SNAPSHOT_SQL = f"""
WITH s AS (
  SELECT * EXCLUDE (c_valid_from, c_valid_to) FROM (
    SELECT {_COLS} FROM cust_current UNION ALL SELECT {_COLS} FROM cust_history)
  WHERE c_valid_from < c_valid_to AND c_valid_from <= TIMESTAMP '{AS_OF_INSTANT}' AND c_valid_to > TIMESTAMP '{AS_OF_INSTANT}')
SELECT v.viewer_name, s.* FROM s, viewers v WHERE NOT coalesce(v.history_access, false)"""

_RIGHT_ROLE = "CASE WHEN c_name < 'I' THEN 'A-H' WHEN c_name < 'Q' THEN 'I-P' ELSE 'Q-Z' END"

VIEWER_ROLE_MOVES_SQL = f"""
WITH seen AS (
  SELECT v.viewer_name, v.is_owner OR coalesce(list_contains(v.roles, {_RIGHT_ROLE}), false) AS sees_right,
    r.db_role IS DISTINCT FROM {_RIGHT_ROLE} AS moved, r.c_valid_from FROM cust_current r, viewers v WHERE {_VISIBLE}),
now AS (
  SELECT viewer_name, count(*) AS seen_before, count(*) FILTER (moved) AS updated, count(*) FILTER (NOT moved OR sees_right) AS seen_after,
    count(*) FILTER (moved AND c_valid_from < TIMESTAMP '{WRITE_TIME}') AS closed FROM seen GROUP BY viewer_name),
past AS (SELECT v.viewer_name, count(*) AS past FROM cust_history r, viewers v WHERE {_VISIBLE} AND c_valid_from < c_valid_to GROUP BY v.viewer_name)
SELECT viewer_name, coalesce(seen_before, 0) AS seen_before, coalesce(updated, 0) AS updated, coalesce(seen_after, 0) AS seen_after,
  CASE WHEN history_access THEN coalesce(closed, 0) + coalesce(past, 0) ELSE 0 END AS history_seen
FROM viewers LEFT JOIN now USING (viewer_name) LEFT JOIN past USING (viewer_name)"""

FN_CONTEXT_SQL = """
SELECT v.viewer_name, r.role, v.viewer_name AS acting_user,
  CASE WHEN r.role = 'owner' THEN coalesce(v.is_owner, false) ELSE coalesce(list_contains(v.roles, r.role), false) END AS is_member
FROM viewers v, (VALUES ('A-H'), ('I-P'), ('Q-Z'), ('owner')) r(role)"""
