"""Audit reports over versioned data: what changed per column, where timelines have gaps,
and how late changes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.operators.scan import BUCKET_COLUMN, Next, Position, RunningMax, keyed_scan, with_buckets
from timeslice.plans.common import customer_pair, distinct_changes
from timeslice.plans.customer_repair import ADOPT_HISTORY_KEEP_GAPS_SQL, adopt_history_keep_gaps
from timeslice.sources.tables import new_run_folder
from timeslice.sources.time_blocks import TimeBlocks
from timeslice.spec import CUSTOMER_COLUMNS, CUSTOMER_PAYLOAD, CUSTOMERS

_ORDER = ["c_valid_from", "c_valid_to", *CUSTOMER_PAYLOAD]


def customer_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Column-level audit of customer versions.

    Versions (both sides, zero-length hidden) are numbered per key in (start, end,
    payload) order; each version n >= 2 is compared with version n-1 and gives one row per
    payload column whose value differs (NULLs compare equal): key, version number, column,
    the later version's start and both values as text.  Numbering is an ordered scan and
    the comparison an equi-join on (key, number), so a long timeline is spread out.
    """
    versions = customer_pair(spark, folder).all_versions()
    versions, bucket = with_buckets(versions, ["c_custkey"], "c_valid_from")
    numbered = keyed_scan(versions, ["c_custkey"], _ORDER, [Position("version_no")], bucket).drop(BUCKET_COLUMN)
    new = numbered.select(
        "c_custkey", "version_no", "c_valid_from", *[F.col(c).cast("string").alias(f"n_{c}") for c in CUSTOMER_PAYLOAD]
    )
    old = numbered.select(
        "c_custkey",
        (F.col("version_no") + 1).alias("version_no"),
        *[F.col(c).cast("string").alias(f"o_{c}") for c in CUSTOMER_PAYLOAD],
    )
    pairs = new.join(old, ["c_custkey", "version_no"], "inner")
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"o_{c}").alias("old_value"), F.col(f"n_{c}").alias("new_value"))
            for c in CUSTOMER_PAYLOAD
        ]
    )
    return (
        pairs.select("c_custkey", "version_no", F.col("c_valid_from").alias("changed_at"), F.explode(cells).alias("cell"))
        .where(~F.col("cell.old_value").eqNullSafe(F.col("cell.new_value")))
        .select("c_custkey", "version_no", "cell.column_name", "changed_at", "cell.old_value", "cell.new_value")
    )


def version_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of time inside a customer's timeline that no version covers.

    Versions in (start, end, payload) order; after each version, if the next one starts
    later than the largest end so far, the time in between is a gap (a deletion followed
    by a re-insert, or history lost on import).  One ordered scan gives both the running
    end and the next start.
    """
    versions = customer_pair(spark, folder).all_versions()
    versions, bucket = with_buckets(versions, ["c_custkey"], "c_valid_from")
    scanned = keyed_scan(
        versions,
        ["c_custkey"],
        _ORDER,
        [RunningMax("covered_to", F.col("c_valid_to"), inclusive=True), Next("next_from", F.col("c_valid_from"))],
        bucket,
    )
    gaps = scanned.where(F.col("next_from") > F.col("covered_to"))
    return gaps.select(
        "c_custkey",
        F.col("covered_to").alias("gap_from"),
        F.col("next_from").alias("gap_to"),
        F.timestamp_diff("SECOND", F.col("covered_to"), F.col("next_from")).alias("gap_seconds"),
    )


LATE_AFTER_SECONDS = 3600


def change_arrival_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per change log and day of change time: how long distinct changes took to arrive.

    Latency is ``ingested_at - change_ts`` in seconds; ``late_changes`` counts those
    arriving more than an hour after they took effect.  One aggregation per log.
    """

    def per_day(table: str) -> DataFrame:
        ch = distinct_changes(spark, folder, table)
        latency = F.timestamp_diff("SECOND", F.col("change_ts"), F.col("ingested_at"))
        return ch.groupBy(F.to_date("change_ts").alias("day")).agg(
            F.count(F.lit(1)).alias("changes"),
            F.count(F.when(latency > LATE_AFTER_SECONDS, 1)).alias("late_changes"),
            F.avg(latency).alias("avg_latency_seconds"),
            F.max(latency).alias("max_latency_seconds"),
        ).select(F.lit(table).alias("change_log"), "*")

    return per_day("cust_changes").unionByName(per_day("production_changes"))


MONTH_STARTS = [f"{year}-{month:02d}-01 00:00:00" for year in (2023, 2024, 2025) for month in range(1, 13)][1:-1]


def month_end_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and their total balance per market segment at every month end.

    The repaired history is stored once in nested blocks of time; one read of it serves all
    instants.
    """
    versions = adopt_history_keep_gaps(spark, folder).drop("origin")
    stored = TimeBlocks.save(versions, new_run_folder(spark, "customer_time_blocks"), CUSTOMERS)
    segment = F.upper(F.trim("c_mktsegment")).alias("segment")
    return stored.as_of(MONTH_STARTS).groupBy("as_of", segment).agg(F.count("*").alias("customers"), F.sum("c_acctbal").alias("total_balance"))


# ------------------------------------------------------------------ reference SQL
_COLS = ", ".join(CUSTOMER_COLUMNS)
_VERSIONS = f"""
SELECT {_COLS} FROM cust_current WHERE c_valid_from < c_valid_to
UNION ALL SELECT {_COLS} FROM cust_history WHERE c_valid_from < c_valid_to"""
_SQL_ORDER = "c_valid_from, c_valid_to, " + ", ".join(f"{c} NULLS FIRST" for c in CUSTOMER_PAYLOAD)

CUSTOMER_FIELD_CHANGES_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY {_SQL_ORDER}) AS version_no FROM ({_VERSIONS})),
p AS (SELECT n.c_custkey, n.version_no, n.c_valid_from AS changed_at,
        {", ".join(f"CAST(o.{c} AS VARCHAR) AS o_{c}, CAST(n.{c} AS VARCHAR) AS n_{c}" for c in CUSTOMER_PAYLOAD)}
      FROM v n JOIN v o ON o.c_custkey = n.c_custkey AND o.version_no = n.version_no - 1)
""" + "\nUNION ALL ".join(
    f"SELECT c_custkey, version_no, '{c}' AS column_name, changed_at, o_{c} AS old_value, n_{c} AS new_value "
    f"FROM p WHERE o_{c} IS DISTINCT FROM n_{c}"
    for c in CUSTOMER_PAYLOAD
)

VERSION_GAP_REPORT_SQL = f"""
WITH v AS (
  SELECT c_custkey,
    max(c_valid_to) OVER (PARTITION BY c_custkey ORDER BY {_SQL_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS covered_to,
    lead(c_valid_from) OVER (PARTITION BY c_custkey ORDER BY {_SQL_ORDER}) AS next_from
  FROM ({_VERSIONS}))
SELECT c_custkey, covered_to AS gap_from, next_from AS gap_to,
  CAST(date_diff('second', covered_to, next_from) AS BIGINT) AS gap_seconds
FROM v WHERE next_from > covered_to"""

_LATENCY = "date_diff('second', change_ts, ingested_at)"
CHANGE_ARRIVAL_LATENCY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS change_log, CAST(change_ts AS DATE) AS day, count(*) AS changes,
  count(*) FILTER (WHERE {_LATENCY} > {LATE_AFTER_SECONDS}) AS late_changes,
  avg({_LATENCY}) AS avg_latency_seconds, CAST(max({_LATENCY}) AS BIGINT) AS max_latency_seconds
FROM (SELECT DISTINCT * FROM {t}) GROUP BY CAST(change_ts AS DATE)"""
    for t in ("cust_changes", "production_changes")
)

MONTH_END_BALANCES_SQL = f"""
SELECT t AS as_of, upper(trim(c_mktsegment, ' ')) AS segment, count(*) AS customers, CAST(sum(c_acctbal) AS DECIMAL(29,4)) AS total_balance
FROM generate_series(TIMESTAMP '{MONTH_STARTS[0]}', TIMESTAMP '{MONTH_STARTS[-1]}', INTERVAL 1 MONTH) AS g(t)
JOIN ({ADOPT_HISTORY_KEEP_GAPS_SQL}) ON c_valid_from <= t AND t < c_valid_to GROUP BY ALL"""
