"""Schema changes and versioning switches on the customer pair, and its clustered storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.operators import schema as schema_ops
from timeslice.plans.common import customer_pair
from timeslice.sources.pairs import load_pair, save_pair, save_table
from timeslice.sources.tables import new_run_folder, read_table
from timeslice.spec import CUSTOMER_COLUMNS, CUSTOMER_WIDTHS, CUSTOMERS

NOW = "2025-11-05 00:00:00"


def enable_versioning(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether current and history customers may be paired; pair them only if so."""
    cur, his = read_table(spark, folder, "cust_current"), read_table(spark, folder, "cust_history")
    checks = schema_ops.enable_checks(spark, cur, his, CUSTOMERS, NOW)
    if checks.where("violations > 0").isEmpty():
        save_pair(schema_ops.enable(spark, cur, his, CUSTOMERS, NOW), new_run_folder(spark, "enabled_pair"))
    return checks


def pair_column_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Column properties in which current customers and their planned history differ.

    The current table is declared with a shorter address, a hidden period and a masked
    phone; its history has the plain declaration.
    """
    current, history = (read_table(spark, folder, name).schema for name in ("cust_current", "cust_history"))
    declared = schema_ops.Declaration(CUSTOMER_WIDTHS | {"c_address": 30}, frozenset(CUSTOMERS.period), frozenset({"c_phone"}))
    return schema_ops.column_diff(spark, current, history, declared, schema_ops.Declaration(CUSTOMER_WIDTHS))


def disable_versioning(spark: SparkSession, folder: str) -> DataFrame:
    """Split the pair into two plain tables without period columns; both are stored."""
    vt = schema_ops.disable(customer_pair(spark, folder))
    current, history = schema_ops.drop_period(vt)
    run = new_run_folder(spark, "disable_versioning")
    save_table(current, f"{run}/current")
    save_table(history, f"{run}/history")
    cur = spark.read.schema(current.schema).parquet(f"{run}/current")
    his = spark.read.schema(history.schema).parquet(f"{run}/history")
    return cur.select(F.lit("current").alias("origin"), "*").unionByName(
        his.select(F.lit("history").alias("origin"), "*")
    )


def add_column(spark: SparkSession, folder: str) -> DataFrame:
    """A nullable fax column added to both sides; old versions read NULL."""
    vt = schema_ops.add_column(customer_pair(spark, folder), "c_fax", "string")
    return vt.audit_trail()


def add_column_default(spark: SparkSession, folder: str) -> DataFrame:
    """A required mobile column whose default fills current and history alike."""
    vt = schema_ops.add_column(
        customer_pair(spark, folder), "c_mobile", "string", nullable=False, default="not given", max_len=20
    )
    return vt.audit_trail()


def drop_column(spark: SparkSession, folder: str) -> DataFrame:
    """The comment column dropped from both sides."""
    return schema_ops.drop_column(customer_pair(spark, folder), "c_comment").audit_trail()


def alter_column(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose address would not fit 30 characters; the change applies only if none."""
    vt = customer_pair(spark, folder)
    violations = schema_ops.alter_violations(vt, "c_address", max_len=30)
    if violations.isEmpty():
        save_pair(schema_ops.alter_column(vt, "c_address", max_len=30), new_run_folder(spark, "altered_pair"))
    return violations


def narrow_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses cut to 30 characters on both sides, then narrowed."""
    vt = schema_ops.alter_column(customer_pair(spark, folder), "c_address", max_len=30, on_overflow="truncate")
    return vt.audit_trail()


def rename_column(spark: SparkSession, folder: str) -> DataFrame:
    """The phone column renamed on both sides, in place."""
    return schema_ops.rename_column(customer_pair(spark, folder), "c_phone", "c_phone_number").audit_trail()


def save_clustered_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the pair clustered and partitioned by month of period end, then reload it."""
    vt = customer_pair(spark, folder)
    run = new_run_folder(spark, "clustered_pair")
    save_pair(vt, run, cluster=True)
    return load_pair(spark, run, vt.current.schema, CUSTOMERS).audit_trail()


def clustered_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table as of 2025-01-01 read from the clustered store, months pruned.

    The pair is stored clustered and partitioned by month of period end; the read lists
    only the history months that can hold versions still open at the instant.
    """
    from timeslice.plans.customer_reads import AS_OF_INSTANT
    from timeslice.sources.pairs import StoredPair

    vt = customer_pair(spark, folder)
    run = new_run_folder(spark, "clustered_pair")
    save_pair(vt, run, cluster=True)
    return StoredPair(spark, run, vt.current.schema, CUSTOMERS).as_of(AS_OF_INSTANT)


# ------------------------------------------------------------------ reference SQL
_COLS = ", ".join(CUSTOMER_COLUMNS)
_BOTH = f"""SELECT 'current' AS origin, {_COLS} FROM cust_current
UNION ALL SELECT 'history' AS origin, {_COLS} FROM cust_history"""

ADD_COLUMN_SQL = f"SELECT *, CAST(NULL AS VARCHAR) AS c_fax FROM ({_BOTH})"
ADD_COLUMN_DEFAULT_SQL = f"SELECT *, 'not given' AS c_mobile FROM ({_BOTH})"
DROP_COLUMN_SQL = f"SELECT * EXCLUDE (c_comment) FROM ({_BOTH})"
RENAME_COLUMN_SQL = f"SELECT * RENAME (c_phone AS c_phone_number) FROM ({_BOTH})"
DISABLE_VERSIONING_SQL = f"SELECT * EXCLUDE (c_valid_from, c_valid_to) FROM ({_BOTH})"
NARROW_TRUNCATE_SQL = f"""
SELECT * REPLACE (CASE WHEN length(c_address) > 30 THEN substr(c_address, 1, 30) ELSE c_address END AS c_address)
FROM ({_BOTH})"""
ALTER_COLUMN_SQL = f"""
SELECT origin, c_custkey, c_valid_from, c_valid_to, c_address, CAST(length(c_address) AS INTEGER) AS chars
FROM ({_BOTH}) WHERE length(c_address) > 30"""

_KEY_VIOLATIONS = """
SELECT count(*) FROM (
  SELECT c_custkey FROM (SELECT *, count(*) AS n FROM cust_current GROUP BY ALL)
  GROUP BY c_custkey HAVING c_custkey IS NULL OR sum(n) > 1)"""
ENABLE_VERSIONING_SQL = f"""
WITH cs AS (SELECT c_custkey, min(c_valid_from) AS s FROM cust_current GROUP BY c_custkey),
live AS (
  SELECT c_custkey, c_valid_from, c_valid_to,
    max(c_valid_to) OVER (PARTITION BY c_custkey ORDER BY c_valid_from, c_valid_to
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
  FROM cust_history WHERE c_valid_from < c_valid_to),
v AS (
  SELECT (SELECT count(*) FROM cust_history WHERE c_valid_to < c_valid_from)
       + (SELECT count(*) FROM cust_history WHERE c_valid_to > TIMESTAMP '{NOW}')
       + (SELECT count(*) FROM cust_history h JOIN cs USING (c_custkey) WHERE c_valid_to > cs.s)
       + (SELECT count(*) FROM live WHERE c_valid_from < pe) AS n),
checks AS (
  SELECT 'key' AS check_name, ({_KEY_VIOLATIONS}) AS violations
  UNION ALL SELECT 'schema', 0
  UNION ALL SELECT 'history', (SELECT n FROM v))
SELECT check_name, CAST(violations AS BIGINT) AS violations,
  (SELECT sum(violations) FROM checks) = 0 AS enabled FROM checks"""
