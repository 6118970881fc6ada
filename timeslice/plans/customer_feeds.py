"""Customer histories made from batches of snapshots, published as a feed, and archived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.operators import schema, writes
from timeslice.operators.feed import change_feed
from timeslice.operators.snapshots import totals_by_batch, versions_from_snapshots
from timeslice.operators.sync import DigestedTable, synchronise
from timeslice.plans.customer_repair import ADOPT_CUSTOMER_HISTORY_SQL, ADOPT_HISTORY_KEEP_GAPS_SQL, NOW, adopt_customer_history, adopt_history_keep_gaps
from timeslice.plans.customer_writes import customer_change_apply
from timeslice.sources.pairs import load_pair, save_pair, save_table
from timeslice.sources.tables import new_run_folder, read_table, store
from timeslice.spec import CUSTOMER_COLUMNS, CUSTOMER_PAYLOAD, CUSTOMERS, OPEN_END_TEXT, ntz, open_end
from timeslice.table import VersionedTable

# History rows that ended before this time move to the archive: a year before now.
ARCHIVE_BEFORE = "2024-11-05 00:00:00"
# When the outdated copy of the customer table last received changes.
COPIED_AT = "2025-10-25 00:00:00"


def history_from_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """A versioned pair from the per-batch snapshots of customers; contradictory keys are quarantined."""
    snapshots = read_table(spark, folder, "cust_state").select("c_custkey", "batch_id", *CUSTOMER_COLUMNS[1:])
    pair, quarantine = versions_from_snapshots(snapshots, CUSTOMERS)
    run = new_run_folder(spark, "history_from_snapshots")
    save_table(quarantine, f"{run}/quarantine")
    save_pair(pair, f"{run}/pair")
    return load_pair(spark, f"{run}/pair", pair.current.schema, CUSTOMERS).audit_trail()


def segment_totals_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and their total balance per market segment after each batch, stored batch by batch."""
    totals = totals_by_batch(read_table(spark, folder, "cust_state"), "c_custkey", F.col("c_valid_to") == open_end(), F.upper(F.trim("c_mktsegment")), "c_acctbal")
    totals = totals.select("batch_id", F.col("group").alias("segment"), F.col("rows").alias("customers"), F.col("total").cast("decimal(29,4)").alias("total_balance"))
    run = new_run_folder(spark, "segment_totals")
    save_table(totals.repartition("batch_id"), run, ["batch_id"])
    return spark.read.schema(totals.schema).parquet(run).select(*totals.columns)


def history_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired history as inserts, updates and deletes, stored in order of time."""
    feed = change_feed(adopt_history_keep_gaps(spark, folder).drop("origin"), CUSTOMERS)
    ordered = feed.repartitionByRange("change_ts", "c_custkey").sortWithinPartitions("change_ts", "c_custkey")
    return store(spark, ordered, new_run_folder(spark, "customer_feed"))


def history_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Move history that ended more than a year ago to an archive, and show where each row is now.

    The archive is written before versioning is switched off to delete the moved rows.
    """
    rows = adopt_customer_history(spark, folder)
    current, history = (rows.where(F.col("origin") == side).drop("origin") for side in ("current", "history"))
    old = F.col("c_valid_to") < ntz(ARCHIVE_BEFORE)
    run = new_run_folder(spark, "history_retention")
    archive = store(spark, history.where(old), f"{run}/archive")
    plain = writes.delete_history(schema.disable(VersionedTable(current, history, CUSTOMERS)), old)
    save_pair(plain, f"{run}/pair")
    kept = load_pair(spark, f"{run}/pair", current.schema, CUSTOMERS)
    kept = schema.enable(spark, kept.current, kept.history, CUSTOMERS, NOW)
    return kept.audit_trail().withColumnRenamed("origin", "place").unionByName(archive.select(F.lit("archive").alias("place"), "*"))


def replica_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a copy that stopped on 2025-10-25 up to date, and list the rows exchanged for it."""
    run = new_run_folder(spark, "replica_sync")
    original = DigestedTable.save(customer_change_apply(spark, folder), "c_custkey", f"{run}/original")
    copy = DigestedTable.save(customer_change_apply(spark, folder, COPIED_AT), "c_custkey", f"{run}/copy")
    return synchronise(original, copy, "c_custkey", f"{run}/updated")[1]


# ------------------------------------------------------------------ reference SQL
_PAYLOAD = ", ".join(CUSTOMER_PAYLOAD)
_SNAPSHOTS = "(SELECT DISTINCT * FROM cust_state)"

HISTORY_FROM_SNAPSHOTS_SQL = f"""
WITH s AS (SELECT *, lag(c_valid_from) OVER w AS p, lead(c_valid_from) OVER w AS n FROM {_SNAPSHOTS} WINDOW w AS (PARTITION BY c_custkey ORDER BY batch_id)),
bad AS (SELECT c_custkey FROM s WHERE c_valid_to < c_valid_from OR c_valid_from < p),
v AS (SELECT *, least(c_valid_to, n) AS e FROM s WHERE c_custkey NOT IN (SELECT c_custkey FROM bad))
SELECT CASE WHEN e = TIMESTAMP '{OPEN_END_TEXT}' THEN 'current' ELSE 'history' END AS origin, c_custkey, batch_id, {_PAYLOAD}, c_valid_from, e AS c_valid_to FROM v"""

SEGMENT_TOTALS_BY_BATCH_SQL = f"""
WITH v AS (SELECT *, lead(batch_id) OVER (PARTITION BY c_custkey ORDER BY batch_id) AS n FROM {_SNAPSHOTS})
SELECT b.batch_id, upper(trim(c_mktsegment, ' ')) AS segment, count(*) AS customers, CAST(sum(c_acctbal) AS DECIMAL(29,4)) AS total_balance
FROM (SELECT DISTINCT batch_id FROM cust_state) b JOIN v ON v.batch_id <= b.batch_id AND (n IS NULL OR b.batch_id < n)
WHERE c_valid_to = TIMESTAMP '{OPEN_END_TEXT}' GROUP BY ALL"""

HISTORY_CHANGE_FEED_SQL = f"""
WITH v AS (SELECT * FROM ({ADOPT_HISTORY_KEEP_GAPS_SQL}) WHERE c_valid_from < c_valid_to)
SELECT c_custkey, CASE WHEN EXISTS (SELECT 1 FROM v o WHERE o.c_custkey = v.c_custkey AND o.c_valid_to = v.c_valid_from) THEN 'U' ELSE 'I' END AS op,
  c_valid_from AS change_ts, {_PAYLOAD} FROM v
UNION ALL SELECT c_custkey, 'D', c_valid_to, {_PAYLOAD} FROM v WHERE c_valid_to <> TIMESTAMP '{OPEN_END_TEXT}'
  AND NOT EXISTS (SELECT 1 FROM v o WHERE o.c_custkey = v.c_custkey AND o.c_valid_from = v.c_valid_to)"""

HISTORY_RETENTION_SQL = f"""
SELECT * EXCLUDE (origin) FROM (SELECT CASE WHEN origin = 'history' AND c_valid_to < TIMESTAMP '{ARCHIVE_BEFORE}' THEN 'archive' ELSE origin END AS place, *
FROM ({ADOPT_CUSTOMER_HISTORY_SQL}))"""
