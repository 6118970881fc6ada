"""Write jobs on the customer pair: checked load, change-log replay and scripted writes.

Jobs that store tables (the loaded pair, replay results, quarantines and rejects) write
them to a new folder under the session's shared checkpoint folder and return what they
stored, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from timeslice.operators import schema as schema_ops
from timeslice.operators import writes as w
from timeslice.operators.changes import apply_changes
from timeslice.operators.load import split_load
from timeslice.operators.restore import restore_as_of
from timeslice.plans.common import customer_current, customer_pair, distinct_changes, normalized_op
from timeslice.sources.pairs import load_pair, save_pair, save_table
from timeslice.sources.tables import new_run_folder, read_table
from timeslice.spec import CUSTOMER_COLUMNS, CUSTOMER_PAYLOAD, CUSTOMERS, ntz
from timeslice.table import VersionedTable

log = logging.getLogger(__name__)

WRITE_TIME = "2025-11-06 00:00:00"
REINSERT_TIME = "2025-11-08 00:00:00"
RESTORED_INSTANT = "2025-10-20 12:00:00"


def loaded_customers(spark: SparkSession, folder: str) -> tuple[VersionedTable, DataFrame]:
    """Current customers passing the load checks, as a pair with empty history."""
    raw = customer_current(spark, folder)
    accepted, rejected = split_load(raw, CUSTOMERS)
    return VersionedTable(accepted, accepted.where(F.lit(False)), CUSTOMERS), rejected


def load_versioned_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load raw current customers as a new versioned pair with empty history.

    Rows breaking the key, required-column, open-period or width rules go to a
    quarantine with a reason.  The pair and the quarantine are stored; the number of
    loaded rows is observed during the write (no extra job) and logged.
    """
    vt, rejected = loaded_customers(spark, folder)
    run = new_run_folder(spark, "load_versioned_customers")
    seen = Observation("loaded")
    save_pair(vt, f"{run}/pair", observation=seen)
    save_table(rejected, f"{run}/quarantine")
    log.info("loaded %s customer rows into %s", seen.get.get("current_rows"), run)
    return load_pair(spark, f"{run}/pair", vt.current.schema, CUSTOMERS).current


def customer_change_apply(spark: SparkSession, folder: str, arrived_before: str | None = None) -> DataFrame:
    """Replay the whole customer change log on the loaded table, as if run in order.

    With ``arrived_before``, only the changes that had arrived by then.

    Redelivered changes count once; kinds are trimmed and upper-cased; invalid and
    rejected changes are stored with a reason.  Returns every stored row afterwards.
    """
    vt, _ = loaded_customers(spark, folder)
    changes = read_table(spark, folder, "cust_changes")
    if arrived_before is not None:
        changes = changes.where(F.col("ingested_at") < ntz(arrived_before))
    result, rejects = apply_changes(vt, changes, normalized_op(), "change_ts", ["seq", "change_id"], copies=True)
    run = new_run_folder(spark, "customer_change_apply")
    save_pair(result, f"{run}/pair")
    save_table(rejects, f"{run}/rejects")
    return load_pair(spark, f"{run}/pair", vt.current.schema, CUSTOMERS).audit_trail()


def restore_customers_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customers' state of a past instant back over all changes made since.

    Starts from the replayed change log.  The restored pair and the keys that can't be
    restored are stored; returns every stored row.
    """
    vt, _ = loaded_customers(spark, folder)
    stored = customer_change_apply(spark, folder)
    current, history = (stored.where(F.col("origin") == side).drop("origin") for side in ("current", "history"))
    restored, blocked = restore_as_of(vt.with_(current=current, history=history), RESTORED_INSTANT, WRITE_TIME)
    run = new_run_folder(spark, "restore_customers_as_of")
    save_table(blocked, f"{run}/not_restored")
    save_pair(restored, f"{run}/pair")
    return load_pair(spark, f"{run}/pair", vt.current.schema, CUSTOMERS).audit_trail()


def _insert_candidates(spark: SparkSession, folder: str) -> DataFrame:
    ch = distinct_changes(spark, folder, "cust_changes")
    return ch.where(normalized_op() == "I").select(*CUSTOMER_COLUMNS[:-2])


def insert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new customers from the change log at the write time; rejects are stored."""
    vt = customer_pair(spark, folder)
    accepted, rejected = w.split_inserts(vt, _insert_candidates(spark, folder))
    save_table(rejected, new_run_folder(spark, "insert_rejects"))
    return w.insert(vt, accepted, WRITE_TIME, validate=False).audit_trail()


def update(spark: SparkSession, folder: str) -> DataFrame:
    """Raise the balance of every tenth customer by 100; old images go to history."""
    vt = customer_pair(spark, folder)
    out = w.update(vt, {"c_acctbal": F.col("c_acctbal") + 100}, F.col("c_custkey") % 10 == 0, WRITE_TIME)
    return out.audit_trail()


def update_from(spark: SparkSession, folder: str) -> DataFrame:
    """Set e-mail addresses from update changes; keys with conflicting values are reported."""
    vt = customer_pair(spark, folder)
    ch = distinct_changes(spark, folder, "cust_changes")
    source = ch.where((normalized_op() == "U") & F.col("c_email").isNotNull()).select(
        "c_custkey", F.col("c_email").alias("new_email")
    )
    save_table(w.update_from_conflicts(source, ["c_custkey"]), new_run_folder(spark, "update_from_conflicts"))
    out = w.update_from(vt, source, ["c_custkey"], {"c_email": F.col("new_email")}, WRITE_TIME)
    return out.audit_trail()


def delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete every 25th customer; its current row closes into history."""
    vt = customer_pair(spark, folder)
    return w.delete(vt, F.col("c_custkey") % 25 == 0, WRITE_TIME).audit_trail()


def update_key(spark: SparkSession, folder: str) -> DataFrame:
    """Move every 1000th customer to key + 2; refused if a new key is taken."""
    vt = customer_pair(spark, folder)
    out = w.update_key(vt, F.col("c_custkey") + 2, F.col("c_custkey") % 1000 == 0, WRITE_TIME)
    return out.audit_trail()


def delete_reinsert(spark: SparkSession, folder: str) -> DataFrame:
    """Delete every 50th customer, then insert the same rows two days later (a gap)."""
    vt = customer_pair(spark, folder)
    hit = F.col("c_custkey") % 50 == 0
    deleted = vt.current.where(hit).select(*CUSTOMER_COLUMNS[:-2])
    vt = w.delete(vt, hit, WRITE_TIME)
    return w.insert(vt, deleted, REINSERT_TIME, validate=False).audit_trail()


def transaction(spark: SparkSession, folder: str) -> DataFrame:
    """An update and a delete stamped with one transaction time."""
    vt = customer_pair(spark, folder)
    out = w.transaction(
        vt,
        WRITE_TIME,
        [
            lambda t, at: w.update(t, {"c_acctbal": F.col("c_acctbal") - 10}, F.col("c_custkey") % 20 == 0, at),
            lambda t, at: w.delete(t, F.col("c_custkey") % 40 == 0, at),
        ],
    )
    return out.audit_trail()


def _stamped(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    vt = customer_pair(spark, folder)
    vt = schema_ops.add_column(vt, "c_update_user", "string", nullable=False, default="unknown")
    out = w.update(
        vt,
        {"c_mktsegment": F.lit("RETAIL")},
        F.col("c_custkey") % 15 == 0,
        WRITE_TIME,
        audit=w.Audit("c_update_user", "svc_loader", mode),
    )
    return out.audit_trail()


def audit_stamp_after(spark: SparkSession, folder: str) -> DataFrame:
    """Segment change stamped by a second update, as an after-update trigger does."""
    return _stamped(spark, folder, "after")


def audit_stamp_inline(spark: SparkSession, folder: str) -> DataFrame:
    """Segment change and user stamp written in one update."""
    return _stamped(spark, folder, "inline")


def role_bucket(name_col: str = "c_name"):
    """Row-filter bucket of a name by code point: below 'I', below 'Q', else (NULL too)."""
    c = F.col(name_col)
    return F.when(c < "I", F.lit("A-H")).when(c < "Q", F.lit("I-P")).otherwise(F.lit("Q-Z"))


def backfill_unversioned(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing roles on current rows with versioning off: no history, periods kept."""
    vt = schema_ops.disable(customer_pair(spark, folder))
    vt = w.backfill(vt, {"db_role": role_bucket()}, F.col("db_role").isNull())
    return vt.with_(versioning=True).audit_trail()


def edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """With versioning off, delete inverted history rows and cut long comments; switch back on."""
    vt = schema_ops.disable(customer_pair(spark, folder))
    vt = w.delete_history(vt, F.col("c_valid_to") < F.col("c_valid_from"))
    vt = w.update_history(
        vt, {"c_comment": F.substring("c_comment", 1, 118)}, F.char_length("c_comment") > 118
    )
    return vt.with_(versioning=True).history_rows()


def stale_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each change as applicable or stale; both groups are also stored apart."""
    vt = customer_pair(spark, folder)
    ch = distinct_changes(spark, folder, "cust_changes").select("change_id", "c_custkey", "change_ts")
    tagged = w.split_stale(vt, ch, "c_custkey", "change_ts").select(
        "change_id", "c_custkey", "change_ts", "boundary", "stale"
    )
    run = new_run_folder(spark, "stale_writes")
    save_table(tagged, run, partition_by=["stale"])
    return spark.read.schema(tagged.schema).parquet(run).select(*tagged.columns)


def rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Move the loaded customers to a new key column and restart versioning.

    The new pair is stored with an empty history; returns its current rows.
    """
    vt, _ = loaded_customers(spark, folder)
    out = schema_ops.rekey(vt, "customer_id", F.col("c_custkey"), WRITE_TIME)
    run = new_run_folder(spark, "rekeyed_pair")
    save_pair(out, run)
    return load_pair(spark, run, out.current.schema, out.spec).current


# ------------------------------------------------------------------ reference SQL
_COLS = ", ".join(CUSTOMER_COLUMNS)
_PAYLOAD = ", ".join(CUSTOMER_PAYLOAD)
_AT = f"TIMESTAMP '{WRITE_TIME}'"
_OPEN = "TIMESTAMP '9999-12-31 23:59:59'"


UPDATE_SQL = f"""
SELECT 'current' AS origin, {_COLS} FROM cust_current WHERE c_custkey % 10 <> 0
UNION ALL SELECT 'current', c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email,
  CAST(c_acctbal + 100 AS DECIMAL(19,4)), c_comment, db_role, {_AT}, {_OPEN} FROM cust_current WHERE c_custkey % 10 = 0
UNION ALL SELECT 'history', {_COLS} FROM cust_history
UNION ALL SELECT 'history', c_custkey, {_PAYLOAD}, c_valid_from, {_AT} FROM cust_current WHERE c_custkey % 10 = 0"""

DELETE_SQL = f"""
SELECT 'current' AS origin, {_COLS} FROM cust_current WHERE c_custkey % 25 <> 0
UNION ALL SELECT 'history', {_COLS} FROM cust_history
UNION ALL SELECT 'history', c_custkey, {_PAYLOAD}, c_valid_from, {_AT} FROM cust_current WHERE c_custkey % 25 = 0"""

DELETE_REINSERT_SQL = f"""
SELECT 'current' AS origin, {_COLS} FROM cust_current WHERE c_custkey % 50 <> 0
UNION ALL SELECT 'current', c_custkey, {_PAYLOAD}, TIMESTAMP '{REINSERT_TIME}', {_OPEN} FROM cust_current WHERE c_custkey % 50 = 0
UNION ALL SELECT 'history', {_COLS} FROM cust_history
UNION ALL SELECT 'history', c_custkey, {_PAYLOAD}, c_valid_from, {_AT} FROM cust_current WHERE c_custkey % 50 = 0"""

TRANSACTION_SQL = f"""
SELECT 'current' AS origin, {_COLS} FROM cust_current WHERE c_custkey % 20 <> 0 AND c_custkey % 40 <> 0
UNION ALL SELECT 'current', c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email,
  CAST(c_acctbal - 10 AS DECIMAL(19,4)), c_comment, db_role, {_AT}, {_OPEN} FROM cust_current WHERE c_custkey % 20 = 0 AND c_custkey % 40 <> 0
UNION ALL SELECT 'history', {_COLS} FROM cust_history
UNION ALL SELECT 'history', c_custkey, {_PAYLOAD}, c_valid_from, {_AT} FROM cust_current WHERE c_custkey % 20 = 0
UNION ALL SELECT 'history', c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email,
  CAST(c_acctbal - 10 AS DECIMAL(19,4)), c_comment, db_role, {_AT}, {_AT} FROM cust_current WHERE c_custkey % 40 = 0
UNION ALL SELECT 'history', c_custkey, {_PAYLOAD}, c_valid_from, {_AT} FROM cust_current WHERE c_custkey % 40 = 0 AND c_custkey % 20 <> 0"""

_RETAIL = "c_custkey, 'RETAIL', c_nationkey, c_name, c_address, c_phone, c_email, c_acctbal, c_comment, db_role"

AUDIT_STAMP_INLINE_SQL = f"""
SELECT 'current' AS origin, {_COLS}, 'unknown' AS c_update_user FROM cust_current WHERE c_custkey % 15 <> 0
UNION ALL SELECT 'current', {_RETAIL}, {_AT}, {_OPEN}, 'svc_loader' FROM cust_current WHERE c_custkey % 15 = 0
UNION ALL SELECT 'history', {_COLS}, 'unknown' FROM cust_history
UNION ALL SELECT 'history', c_custkey, {_PAYLOAD}, c_valid_from, {_AT}, 'unknown' FROM cust_current WHERE c_custkey % 15 = 0"""

AUDIT_STAMP_AFTER_SQL = AUDIT_STAMP_INLINE_SQL + f"""
UNION ALL SELECT 'history', {_RETAIL}, {_AT}, {_AT}, 'unknown' FROM cust_current WHERE c_custkey % 15 = 0"""

BACKFILL_UNVERSIONED_SQL = f"""
SELECT 'current' AS origin, c_custkey, {_PAYLOAD.replace('db_role', '''coalesce(db_role, CASE WHEN c_name < 'I' THEN 'A-H' WHEN c_name < 'Q' THEN 'I-P' ELSE 'Q-Z' END) AS db_role''')}, c_valid_from, c_valid_to FROM cust_current
UNION ALL SELECT 'history', {_COLS} FROM cust_history"""

EDIT_HISTORY_SQL = f"""
SELECT * REPLACE (CASE WHEN length(c_comment) > 118 THEN substr(c_comment, 1, 118) ELSE c_comment END AS c_comment)
FROM cust_history WHERE NOT (c_valid_to < c_valid_from)"""

STALE_WRITES_SQL = """
WITH ch AS (SELECT DISTINCT change_id, c_custkey, change_ts FROM cust_changes),
cur AS (SELECT c_custkey, max(c_valid_from) AS s FROM cust_current GROUP BY c_custkey),
his AS (SELECT c_custkey, max(c_valid_to) AS e FROM cust_history GROUP BY c_custkey)
SELECT ch.change_id, ch.c_custkey, ch.change_ts, coalesce(cur.s, his.e) AS boundary,
  coalesce(ch.change_ts < coalesce(cur.s, his.e), false) AS stale
FROM ch LEFT JOIN cur USING (c_custkey) LEFT JOIN his USING (c_custkey)"""

UPDATE_KEY_SQL = f"""
SELECT 'current' AS origin, {_COLS} FROM cust_current WHERE c_custkey % 1000 <> 0
UNION ALL SELECT 'current', c_custkey + 2, {_PAYLOAD}, {_AT}, {_OPEN} FROM cust_current WHERE c_custkey % 1000 = 0
UNION ALL SELECT 'history', {_COLS} FROM cust_history
UNION ALL SELECT 'history', c_custkey, {_PAYLOAD}, c_valid_from, {_AT} FROM cust_current WHERE c_custkey % 1000 = 0"""

_W = {"c_mktsegment": 10, "c_name": 25, "c_address": 40, "c_phone": 15, "c_email": 255, "c_comment": 118}
_WIDTH_OK = " AND ".join(f"coalesce(length({c}) <= {n}, true)" for c, n in _W.items())

LOAD_VERSIONED_CUSTOMERS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM cust_current),
k AS (SELECT c_custkey, count(*) AS n FROM d GROUP BY c_custkey)
SELECT d.* FROM d JOIN k USING (c_custkey)
WHERE k.n = 1 AND c_custkey IS NOT NULL AND c_nationkey IS NOT NULL AND c_valid_from IS NOT NULL
  AND c_valid_to = {_OPEN} AND c_valid_to > c_valid_from AND {_WIDTH_OK}"""

INSERT_SQL = f"""
WITH cand AS (
  SELECT c_custkey, {_PAYLOAD} FROM (SELECT DISTINCT * FROM cust_changes) WHERE upper(trim(op)) = 'I'),
n AS (SELECT c_custkey, count(*) AS n FROM cand GROUP BY c_custkey),
ok AS (
  SELECT cand.* FROM cand JOIN n USING (c_custkey)
  WHERE n.n = 1 AND c_custkey NOT IN (SELECT c_custkey FROM cust_current)
    AND c_nationkey IS NOT NULL AND {_WIDTH_OK})
SELECT 'current' AS origin, {_COLS} FROM cust_current
UNION ALL SELECT 'current', c_custkey, {_PAYLOAD}, {_AT}, {_OPEN} FROM ok
UNION ALL SELECT 'history', {_COLS} FROM cust_history"""

UPDATE_FROM_SQL = f"""
WITH src AS (
  SELECT DISTINCT c_custkey, c_email FROM (SELECT DISTINCT * FROM cust_changes)
  WHERE upper(trim(op)) = 'U' AND c_email IS NOT NULL),
one AS (SELECT c_custkey, any_value(c_email) AS new_email FROM src GROUP BY c_custkey HAVING count(*) = 1)
SELECT 'current' AS origin, {_COLS} FROM cust_current WHERE c_custkey NOT IN (SELECT c_custkey FROM one)
UNION ALL SELECT 'current', c.c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, one.new_email,
  c_acctbal, c_comment, db_role, {_AT}, {_OPEN} FROM cust_current c JOIN one USING (c_custkey)
UNION ALL SELECT 'history', {_COLS} FROM cust_history
UNION ALL SELECT 'history', {_COLS.replace('c_valid_to', _AT)} FROM cust_current WHERE c_custkey IN (SELECT c_custkey FROM one)"""

REKEY_SQL = f"""
SELECT c_custkey AS customer_id, {_PAYLOAD}, {_AT} AS c_valid_from, c_valid_to
FROM ({LOAD_VERSIONED_CUSTOMERS_SQL})"""
