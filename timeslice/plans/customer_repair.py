"""Validating, repairing and adopting imported customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.operators import repair
from timeslice.operators.scan import Position, Prev, keyed_scan, with_buckets
from timeslice.operators.schema import enable
from timeslice.plans.common import customer_current, customer_history
from timeslice.sources.pairs import load_pair, save_pair, save_table
from timeslice.sources.tables import new_run_folder
from timeslice.spec import CUSTOMER_COLUMNS, CUSTOMERS

NOW = "2025-11-05 00:00:00"


def validate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation that blocks attaching the imported customer history."""
    return repair.validate_history(
        customer_current(spark, folder), customer_history(spark, folder), CUSTOMERS, NOW
    )


def drop_invalid_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Imported history without rows whose period ends at or before its start."""
    return repair.drop_invalid(customer_history(spark, folder), CUSTOMERS)


def stitch_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Imported history made contiguous: each version ends where the next one starts."""
    return repair.stitch(customer_history(spark, folder), CUSTOMERS)


def align_current_start(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows starting where their key's history ends."""
    return repair.align_current(customer_current(spark, folder), customer_history(spark, folder), CUSTOMERS)


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """History rows per key, for keys with more than one."""
    return repair.version_counts(customer_history(spark, folder), CUSTOMERS)


def last_version_end(spark: SparkSession, folder: str) -> DataFrame:
    """Latest history end per key."""
    return repair.last_history_end(customer_history(spark, folder), CUSTOMERS)


def lead_next_start(spark: SparkSession, folder: str) -> DataFrame:
    """Each history row with the start of its key's next row (own end on the last row)."""
    return repair.next_start(customer_history(spark, folder), CUSTOMERS)


def version_chain_walk(spark: SparkSession, folder: str) -> DataFrame:
    """How far each key's history reaches along exact end-to-start links from its start."""
    return repair.chain_walk(customer_history(spark, folder), CUSTOMERS)


def adopt_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the imported history, quarantine keys that still break the rules, and pair.

    Versioning is enabled only after the repaired pair passes every precondition check;
    the pair and the quarantine are stored and the stored rows returned.
    """
    return _adopt(spark, folder, "adopt_customer_history", fill_gaps=True)


def adopt_history_keep_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``adopt_customer_history``, but only overlaps are cut: times in which a customer
    was deleted stay without a version, and current rows are unchanged."""
    return _adopt(spark, folder, "adopt_history_keep_gaps", fill_gaps=False)


def _adopt(spark: SparkSession, folder: str, label: str, fill_gaps: bool) -> DataFrame:
    pair, quarantine = repair.adopt(
        spark, customer_current(spark, folder), customer_history(spark, folder), CUSTOMERS, NOW, fill_gaps=fill_gaps
    )
    run = new_run_folder(spark, label)
    save_pair(pair, f"{run}/pair")
    save_table(quarantine, f"{run}/quarantine")
    stored = load_pair(spark, f"{run}/pair", pair.current.schema, CUSTOMERS)
    enabled = enable(spark, stored.current, stored.history, CUSTOMERS, NOW)
    return enabled.audit_trail()


def segment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each unbroken stay of a customer in a market segment.

    Versions of the repaired history that follow each other without a gap and agree in the
    segment, whatever its case and padding, are one stay.
    """
    pair, _ = repair.adopt(spark, customer_current(spark, folder), customer_history(spark, folder), CUSTOMERS, NOW)
    versions = pair.all_versions().select("c_custkey", F.upper(F.trim("c_mktsegment")).alias("segment"), "c_valid_from", "c_valid_to")
    rows, bucket = with_buckets(versions, ["c_custkey"], "c_valid_from", "adaptive")
    before = Prev("before", F.struct("segment", F.col("c_valid_to").alias("end")))
    rows = keyed_scan(rows, ["c_custkey"], ["c_valid_from"], [before], bucket)
    goes_on = (F.col("before.end") == F.col("c_valid_from")) & F.col("before.segment").eqNullSafe(F.col("segment"))
    first = ~F.coalesce(goes_on, F.lit(False))
    rows = keyed_scan(rows, ["c_custkey"], ["c_valid_from"], [Position("stay", first)], bucket)
    stays = rows.groupBy("c_custkey", "stay", "segment").agg(
        F.min("c_valid_from").alias("stay_from"), F.max("c_valid_to").alias("stay_to"), F.count("*").alias("versions")
    )
    return stays.drop("stay")


# ------------------------------------------------------------------ reference SQL
_COLS = ", ".join(CUSTOMER_COLUMNS)
_OTHER = ", ".join(f"{c} NULLS FIRST" for c in CUSTOMER_COLUMNS[1:-2])
_ORDER = f"ORDER BY c_valid_from, c_valid_to, {_OTHER}"

VALIDATE_HISTORY_SQL = f"""
WITH cs AS (SELECT c_custkey, min(c_valid_from) AS s FROM cust_current GROUP BY c_custkey),
live AS (
  SELECT c_custkey, c_valid_from, c_valid_to,
    max(c_valid_to) OVER (PARTITION BY c_custkey ORDER BY c_valid_from, c_valid_to
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
  FROM cust_history WHERE c_valid_from < c_valid_to)
SELECT c_custkey, c_valid_from, c_valid_to, 'end_before_start' AS violation FROM cust_history WHERE c_valid_to < c_valid_from
UNION ALL SELECT c_custkey, c_valid_from, c_valid_to, 'future_end' FROM cust_history WHERE c_valid_to > TIMESTAMP '{NOW}'
UNION ALL SELECT h.c_custkey, c_valid_from, c_valid_to, 'after_current_start' FROM cust_history h JOIN cs USING (c_custkey) WHERE c_valid_to > cs.s
UNION ALL SELECT c_custkey, c_valid_from, c_valid_to, 'overlap' FROM live WHERE c_valid_from < pe"""

DROP_INVALID_PERIODS_SQL = f"SELECT {_COLS} FROM cust_history WHERE c_valid_to > c_valid_from"

STITCH_PERIODS_SQL = f"""
SELECT * REPLACE (coalesce(lead(c_valid_from) OVER (PARTITION BY c_custkey {_ORDER}), c_valid_to) AS c_valid_to)
FROM cust_history"""

LEAD_NEXT_START_SQL = f"""
SELECT *, coalesce(lead(c_valid_from) OVER (PARTITION BY c_custkey {_ORDER}), c_valid_to) AS next_start
FROM cust_history"""

ALIGN_CURRENT_START_SQL = f"""
WITH e AS (SELECT c_custkey, max(c_valid_to) AS e FROM cust_history GROUP BY c_custkey)
SELECT c.* REPLACE (coalesce(e.e, c.c_valid_from) AS c_valid_from) FROM cust_current c LEFT JOIN e USING (c_custkey)"""

VERSION_COUNTS_SQL = "SELECT c_custkey, count(*) AS versions FROM cust_history GROUP BY c_custkey HAVING count(*) > 1"

LAST_VERSION_END_SQL = "SELECT c_custkey, max(c_valid_to) AS last_end FROM cust_history GROUP BY c_custkey"

ADOPT_CUSTOMER_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM cust_current),
h0 AS (SELECT DISTINCT * FROM cust_history WHERE c_valid_to > c_valid_from),
h AS (SELECT * REPLACE (coalesce(lead(c_valid_from) OVER (PARTITION BY c_custkey {_ORDER}), c_valid_to) AS c_valid_to) FROM h0),
e AS (SELECT c_custkey, max(c_valid_to) AS e FROM h GROUP BY c_custkey),
c2 AS (SELECT c.* REPLACE (coalesce(e.e, c.c_valid_from) AS c_valid_from) FROM c LEFT JOIN e USING (c_custkey)),
bad AS (
  SELECT c_custkey FROM c2 GROUP BY c_custkey HAVING count(*) > 1 OR max(c_valid_from) > TIMESTAMP '{NOW}'
  UNION SELECT c_custkey FROM h GROUP BY c_custkey HAVING max(c_valid_to) > TIMESTAMP '{NOW}')
SELECT 'current' AS origin, {_COLS} FROM c2 WHERE c_custkey NOT IN (SELECT c_custkey FROM bad)
UNION ALL SELECT 'history', {_COLS} FROM h WHERE c_custkey NOT IN (SELECT c_custkey FROM bad)"""

ADOPT_HISTORY_KEEP_GAPS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM cust_current),
s AS (SELECT c_custkey, min(c_valid_from) AS s FROM c GROUP BY c_custkey),
h0 AS (SELECT DISTINCT * FROM cust_history WHERE c_valid_to > c_valid_from),
h1 AS (SELECT *, lead(c_valid_from) OVER (PARTITION BY c_custkey {_ORDER}) AS n FROM h0),
h AS (SELECT h1.* EXCLUDE (n) REPLACE (least(c_valid_to, coalesce(n, s.s)) AS c_valid_to) FROM h1 LEFT JOIN s USING (c_custkey)),
bad AS (
  SELECT c_custkey FROM c GROUP BY c_custkey HAVING count(*) > 1 OR max(c_valid_from) > TIMESTAMP '{NOW}'
  UNION SELECT c_custkey FROM h LEFT JOIN s USING (c_custkey) WHERE c_valid_to > TIMESTAMP '{NOW}' OR c_valid_from > s.s)
SELECT 'current' AS origin, {_COLS} FROM c WHERE c_custkey NOT IN (SELECT c_custkey FROM bad)
UNION ALL SELECT 'history', {_COLS} FROM h WHERE c_custkey NOT IN (SELECT c_custkey FROM bad)"""

SEGMENT_TIMELINE_SQL = f"""
WITH v AS (SELECT *, upper(trim(c_mktsegment, ' ')) AS segment FROM ({ADOPT_CUSTOMER_HISTORY_SQL}) WHERE c_valid_from < c_valid_to),
p AS (SELECT *, coalesce(lag(c_valid_to) OVER w = c_valid_from AND lag(segment) OVER w IS NOT DISTINCT FROM segment, false) AS goes_on
  FROM v WINDOW w AS (PARTITION BY c_custkey ORDER BY c_valid_from)),
n AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY c_custkey ORDER BY c_valid_from) AS stay FROM p)
SELECT c_custkey, segment, min(c_valid_from) AS stay_from, max(c_valid_to) AS stay_to, count(*) AS versions
FROM n GROUP BY c_custkey, stay, segment"""

VERSION_CHAIN_WALK_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT c_custkey, c_valid_from, c_valid_to FROM cust_history WHERE c_valid_from < c_valid_to),
s AS (SELECT c_custkey, min(c_valid_from) AS m FROM p GROUP BY c_custkey),
r(c_custkey, c_valid_from, c_valid_to) AS (
  SELECT p.c_custkey, p.c_valid_from, p.c_valid_to FROM p JOIN s ON p.c_custkey = s.c_custkey AND p.c_valid_from = s.m
  UNION
  SELECT p.c_custkey, p.c_valid_from, p.c_valid_to FROM r JOIN p ON p.c_custkey = r.c_custkey AND p.c_valid_from = r.c_valid_to),
t AS (SELECT c_custkey, count(*) AS n FROM p GROUP BY c_custkey)
SELECT r.c_custkey, count(*) AS reached, max(r.c_valid_to) AS chain_end, count(*) = any_value(t.n) AS complete
FROM r JOIN t USING (c_custkey) GROUP BY r.c_custkey"""
