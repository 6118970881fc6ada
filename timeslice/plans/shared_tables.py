"""Jobs over the shared star-schema tables (events, customer, supplier).

* ``segment_snapshot_report``: events read as a per-user change log, the table as of
  one instant, joined to customers and aggregated by market segment.
* ``scripted_customer_writes``: a scripted sequence of versioned writes on customers.
* ``add_period``: period columns given to a plain table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.operators import writes as w
from timeslice.operators.changes import from_changes, snapshot_from_changes
from timeslice.operators.schema import add_period as _add_period
from timeslice.sources.tables import read_table
from timeslice.spec import VersionSpec, ntz, open_end
from timeslice.table import VersionedTable

SNAPSHOT_INSTANT = "2024-01-15 00:00:00"

USERS = VersionSpec(key=("user_id",), valid_from="valid_from", valid_to="valid_to", name="users")


def user_versions(spark: SparkSession, folder: str) -> VersionedTable:
    """Events as a change log per user: 'error' deletes the user, anything else sets its amount."""
    events = read_table(spark, folder, "events")
    return from_changes(
        events,
        USERS,
        ts="ts",
        order=["event_id"],
        is_delete=F.col("event_type") == "error",
        payload={"amount": F.col("value").cast("decimal(19,4)")},
    )


def segment_snapshot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Active users at 2024-01-15 and their total amount, per customer market segment.

    The snapshot is each user's latest change at or before the instant (one map-side
    combined aggregation over the events up to then), which equals the as-of read of
    the versions built by :func:`user_versions` without building them.
    """
    events = read_table(spark, folder, "events")
    snapshot = snapshot_from_changes(
        events,
        "user_id",
        "ts",
        ["event_id"],
        F.col("event_type") == "error",
        {"amount": F.col("value").cast("decimal(19,4)")},
        SNAPSHOT_INSTANT,
    )
    customers = read_table(spark, folder, "customer").select("c_custkey", "c_mktsegment")
    joined = snapshot.join(customers, snapshot["user_id"] == customers["c_custkey"], "inner")
    return joined.groupBy("c_mktsegment").agg(
        F.count(F.lit(1)).alias("active_count"),
        F.sum("amount").alias("total_amount"),
    )


SEGMENT_SNAPSHOT_REPORT_SQL = f"""
WITH ordered AS (
  SELECT user_id, ts, event_id, event_type, CAST(value AS DECIMAL(19,4)) AS amount,
    row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM events WHERE ts <= TIMESTAMP '{SNAPSHOT_INSTANT}'),
snap AS (SELECT user_id, amount FROM ordered WHERE rn = 1 AND event_type IS DISTINCT FROM 'error')
SELECT c.c_mktsegment, count(*) AS active_count, CAST(sum(s.amount) AS DECIMAL(29,4)) AS total_amount
FROM snap s JOIN customer c ON s.user_id = c.c_custkey GROUP BY c.c_mktsegment"""


CUSTOMER_SCRIPT = VersionSpec(key=("c_custkey",), valid_from="valid_from", valid_to="valid_to", name="customer")


WRITE_TIMES = tuple(f"2024-0{month}-01 00:00:00" for month in range(1, 6))


def scripted_customer_writes(spark: SparkSession, folder: str, times: tuple[str, ...] = WRITE_TIMES) -> DataFrame:
    """Load, bulk update, segment change, delete and reinsert, each at its own time.

    Each step is a projection of the previous pair (no shuffle); the reinsert takes the
    deleted rows' values from the step before the delete.
    """
    customers = read_table(spark, folder, "customer").select(
        "c_custkey",
        "c_name",
        "c_nationkey",
        F.col("c_acctbal").cast("decimal(19,4)").alias("c_acctbal"),
        "c_mktsegment",
    )
    loaded = customers.withColumns({"valid_from": ntz(times[0]), "valid_to": open_end()})
    vt = VersionedTable(loaded, loaded.where(F.lit(False)), CUSTOMER_SCRIPT)
    key = F.col("c_custkey")
    vt = w.update(vt, {"c_acctbal": F.col("c_acctbal") + 100}, key % 10 == 0, times[1])
    vt = w.update(vt, {"c_mktsegment": F.lit("RETAIL")}, key % 15 == 0, times[2])
    deleted = vt.current.where(key % 50 == 0).drop("valid_from", "valid_to")
    vt = w.delete(vt, key % 25 == 0, times[3])
    vt = w.insert(vt, deleted, times[4], validate=False)
    return vt.audit_trail()


def add_period(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers with period columns: existing rows start 2024-01-01 and stay open."""
    suppliers = read_table(spark, folder, "supplier")
    return _add_period(suppliers, "2024-01-01 00:00:00", ("s_starttime", "s_endtime"))


ADD_PERIOD_SQL = """
SELECT *, TIMESTAMP '2024-01-01 00:00:00' AS s_starttime, TIMESTAMP '9999-12-31 23:59:59' AS s_endtime
FROM supplier"""
