"""Read jobs over the stored customer pair (``cust_current`` + ``cust_history``).

Each job takes ``(spark, folder)`` where ``folder`` holds the input tables, and returns
a DataFrame.  The ``*_SQL`` constants state the same result in plain SQL over the input
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.functions.scalars import (
    local_to_utc,
    minutes_crossed,
    quote_name,
    trimmed_length,
    utc_offset_minutes,
    utc_to_local,
)
from timeslice.operators import schema as schema_ops
from timeslice.operators.asof import as_of_join as _as_of_join
from timeslice.plans.common import customer_pair, distinct_changes
from timeslice.sources.tables import read_table
from timeslice.spec import CUSTOMER_COLUMNS, CUSTOMER_TEXT_COLUMNS, ntz

AS_OF_INSTANT = "2025-01-01 00:00:00"
RANGE_FROM_TO = ("2024-06-01 00:00:00", "2024-07-01 00:00:00")
RANGE_CONTAINED = ("2024-01-01 00:00:00", "2024-07-01 00:00:00")

_COLS = ", ".join(CUSTOMER_COLUMNS)
_VERSIONS_SQL = f"""
SELECT {_COLS} FROM cust_current WHERE c_valid_from < c_valid_to
UNION ALL
SELECT {_COLS} FROM cust_history WHERE c_valid_from < c_valid_to"""


def scan_current(spark: SparkSession, folder: str) -> DataFrame:
    """Present customer rows only, as stored."""
    return customer_pair(spark, folder).current_rows()


SCAN_CURRENT_SQL = f"SELECT {_COLS} FROM cust_current"


def scan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customer history with no time filter, invalid periods included."""
    return customer_pair(spark, folder).history_rows()


SCAN_HISTORY_SQL = f"SELECT {_COLS} FROM cust_history"


def versions_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer version of both sides; zero-length and inverted rows hidden."""
    return customer_pair(spark, folder).all_versions()


VERSIONS_ALL_SQL = _VERSIONS_SQL


def as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table as it stood at 2025-01-01 00:00."""
    return customer_pair(spark, folder).as_of(AS_OF_INSTANT)


AS_OF_SQL = f"""
SELECT * FROM ({_VERSIONS_SQL})
WHERE c_valid_from <= TIMESTAMP '{AS_OF_INSTANT}' AND c_valid_to > TIMESTAMP '{AS_OF_INSTANT}'"""


def from_to(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions valid at some moment inside June 2024."""
    return customer_pair(spark, folder).from_to(*RANGE_FROM_TO)


FROM_TO_SQL = f"""
SELECT * FROM ({_VERSIONS_SQL})
WHERE c_valid_from < TIMESTAMP '{RANGE_FROM_TO[1]}' AND c_valid_to > TIMESTAMP '{RANGE_FROM_TO[0]}'"""


def contained_in(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions opened and closed within the first half of 2024."""
    return customer_pair(spark, folder).contained_in(*RANGE_CONTAINED)


CONTAINED_IN_SQL = f"""
SELECT * FROM ({_VERSIONS_SQL})
WHERE c_valid_from >= TIMESTAMP '{RANGE_CONTAINED[0]}' AND c_valid_to <= TIMESTAMP '{RANGE_CONTAINED[1]}'"""


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored customer row tagged with the side it came from."""
    return customer_pair(spark, folder).audit_trail()


AUDIT_TRAIL_SQL = f"""
SELECT 'current' AS origin, {_COLS} FROM cust_current
UNION ALL SELECT 'history' AS origin, {_COLS} FROM cust_history"""


def hidden_period(spark: SparkSession, folder: str) -> DataFrame:
    """All versions with the period hidden from the default column list."""
    return customer_pair(spark, folder).hide_period().all_versions()


HIDDEN_PERIOD_SQL = f"SELECT * EXCLUDE (c_valid_from, c_valid_to) FROM ({_VERSIONS_SQL})"


def most_changed_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the customer with the most stored history rows."""
    return customer_pair(spark, folder).most_changed(1)


MOST_CHANGED_TIMELINE_SQL = f"""
WITH top AS (
  SELECT c_custkey FROM cust_history GROUP BY c_custkey
  ORDER BY count(*) DESC, c_custkey LIMIT 1)
SELECT * FROM ({_VERSIONS_SQL}) v WHERE v.c_custkey IN (SELECT c_custkey FROM top)"""


def sampled_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of a repeatable sample of 100 current BUILDING customers."""
    return customer_pair(spark, folder).sample_timelines(
        100, where=F.col("c_mktsegment") == "BUILDING", seed=42
    )


SAMPLED_TIMELINE_SQL = f"""
WITH cand AS (SELECT DISTINCT c_custkey FROM cust_current WHERE c_mktsegment = 'BUILDING'),
pick AS (SELECT c_custkey FROM cand ORDER BY md5('42:' || CAST(c_custkey AS VARCHAR)), c_custkey LIMIT 100)
SELECT * FROM ({_VERSIONS_SQL}) v WHERE v.c_custkey IN (SELECT c_custkey FROM pick)"""


def as_of_join(spark: SparkSession, folder: str) -> DataFrame:
    """For each distinct customer change, the customer version valid when it was stamped."""
    pair = customer_pair(spark, folder)
    probes = distinct_changes(spark, folder, "cust_changes").select("change_id", "c_custkey", "change_ts")
    versions = pair.all_versions().select(
        "c_custkey", "c_acctbal", "c_mktsegment", "c_valid_from", "c_valid_to", *[
            c for c in CUSTOMER_COLUMNS if c not in ("c_custkey", "c_acctbal", "c_mktsegment", "c_valid_from", "c_valid_to")
        ]
    )
    return _as_of_join(
        versions,
        pair.spec,
        probes,
        "c_custkey",
        "change_ts",
        ["c_acctbal", "c_mktsegment", "c_valid_from", "c_valid_to"],
    )


AS_OF_JOIN_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM cust_changes), v AS ({_VERSIONS_SQL})
SELECT p.change_id, p.c_custkey, p.change_ts, v.c_acctbal, v.c_mktsegment, v.c_valid_from, v.c_valid_to
FROM p LEFT JOIN v ON p.c_custkey = v.c_custkey AND v.c_valid_from <= p.change_ts AND p.change_ts < v.c_valid_to"""


LOOKUP_FUNCTION = "customers_as_of"


def tvf_as_of_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Register the as-of table function and call it for all keys at 2025-01-01."""
    pair = customer_pair(spark, folder)
    pair.register_lookup(spark, LOOKUP_FUNCTION)
    return spark.sql(f"SELECT * FROM {LOOKUP_FUNCTION}(NULL, TIMESTAMP_NTZ'{AS_OF_INSTANT}')")


TVF_AS_OF_LOOKUP_SQL = f"SELECT * EXCLUDE (c_valid_from, c_valid_to) FROM ({AS_OF_SQL})"


def semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers with at least one entry in the change log."""
    changes = read_table(spark, folder, "cust_changes").select("c_custkey")
    return customer_pair(spark, folder).current.join(changes, "c_custkey", "left_semi")


SEMI_JOIN_SQL = f"""
SELECT {_COLS} FROM cust_current c
WHERE EXISTS (SELECT 1 FROM cust_changes x WHERE x.c_custkey = c.c_custkey)"""


def union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (key, name) pair ever stored, current or past."""
    pair = customer_pair(spark, folder)
    return (
        pair.current.select("c_custkey", "c_name")
        .unionByName(pair.history.select("c_custkey", "c_name"))
        .distinct()
    )


UNION_DISTINCT_SQL = """
SELECT c_custkey, c_name FROM cust_current UNION SELECT c_custkey, c_name FROM cust_history"""


def except_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Keys found only in history: deleted customers."""
    pair = customer_pair(spark, folder)
    return pair.history.select("c_custkey").subtract(pair.current.select("c_custkey"))


EXCEPT_DISTINCT_SQL = "SELECT c_custkey FROM cust_history EXCEPT SELECT c_custkey FROM cust_current"


def pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Name, role and row count of each table in the customer pair."""
    return customer_pair(spark, folder).summary()


PAIR_SUMMARY_SQL = """
SELECT 'cust_current' AS table_name, 'current' AS role, count(*) AS row_count FROM cust_current
UNION ALL SELECT 'cust_history', 'history', count(*) FROM cust_history"""


def column_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Longest stored value (bytes and characters) of each text column over both sides.

    One aggregation pass over both tables, then the single result row is unpivoted.
    """
    pair = customer_pair(spark, folder)
    both = pair.current.select(*CUSTOMER_TEXT_COLUMNS).unionByName(
        pair.history.select(*CUSTOMER_TEXT_COLUMNS)
    )
    aggs = []
    for c in CUSTOMER_TEXT_COLUMNS:
        aggs.append(F.max(F.octet_length(c)).cast("int").alias(f"{c}__b"))
        aggs.append(F.max(F.char_length(c)).cast("int").alias(f"{c}__c"))
    wide = both.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__b`, `{c}__c`" for c in CUSTOMER_TEXT_COLUMNS)
    return wide.selectExpr(
        f"stack({len(CUSTOMER_TEXT_COLUMNS)}, {stack}) AS (column_name, max_bytes, max_chars)"
    )


COLUMN_WIDTH_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(max(strlen({c})) AS INTEGER) AS max_bytes, "
    f"CAST(max(length({c})) AS INTEGER) AS max_chars FROM "
    f"(SELECT {c} FROM cust_current UNION ALL SELECT {c} FROM cust_history)"
    for c in CUSTOMER_TEXT_COLUMNS
)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Key values of the current table that are NULL or held by more than one row.

    Two aggregations, both combined map-side: rows per distinct row, then per key.
    """
    cur = customer_pair(spark, folder).current
    per_row = cur.groupBy(*cur.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy("c_custkey")
        .agg(F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("c_custkey").isNull() | (F.col("rows") > 1))
    )


KEY_VIOLATIONS_SQL = f"""
WITH d AS (SELECT {_COLS}, count(*) AS n FROM cust_current GROUP BY ALL)
SELECT c_custkey, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows FROM d
GROUP BY c_custkey HAVING c_custkey IS NULL OR sum(n) > 1"""


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Column differences between the current customer table and the change log."""
    left = read_table(spark, folder, "cust_current").schema
    right = read_table(spark, folder, "cust_changes").schema
    return schema_ops.schema_diff(spark, left, right)


def mask_partial(spark: SparkSession, folder: str) -> DataFrame:
    """All customer versions with the phone partially masked; stored values untouched."""
    return customer_pair(spark, folder).with_mask("c_phone", 2, "xxx", 5).all_versions()


_MASKED_PHONE = (
    "CASE WHEN c_phone IS NULL THEN NULL WHEN length(c_phone) > 7 "
    "THEN substr(c_phone, 1, 2) || 'xxx' || right(c_phone, 5) ELSE 'xxx' END"
)
MASK_PARTIAL_SQL = f"SELECT * REPLACE ({_MASKED_PHONE} AS c_phone) FROM ({_VERSIONS_SQL})"


def tvf_row_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """Versions passing a user-written row predicate, judged on each side by its own values."""
    pair = customer_pair(spark, folder).with_row_filter(
        lambda: (F.col("db_role") == "A-H") | F.col("db_role").isNull(), scope="both"
    )
    return pair.all_versions()


TVF_ROW_PREDICATE_SQL = f"SELECT * FROM ({_VERSIONS_SQL}) WHERE db_role = 'A-H' OR db_role IS NULL"


# ---------------------------------------------------------------- scalar function families
LOAD_TIME = "2025-10-05 00:00:00"
LOCAL_ZONE = "Europe/Warsaw"


def fn_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Look-back instants, minute boundaries crossed since load, and calendar day per change."""
    ch = distinct_changes(spark, folder, "cust_changes")
    return ch.select(
        "change_id",
        (F.col("change_ts") - F.expr("INTERVAL 15 MINUTES")).alias("look_back"),
        minutes_crossed(ntz(LOAD_TIME), F.col("change_ts")).alias("minutes_from_load"),
        F.to_date("change_ts").alias("change_day"),
    )


FN_DATETIME_SQL = f"""
SELECT DISTINCT change_id, change_ts - INTERVAL 15 MINUTE AS look_back,
  CAST(date_diff('minute', TIMESTAMP '{LOAD_TIME}', date_trunc('minute', change_ts)) AS BIGINT) AS minutes_from_load,
  CAST(change_ts AS DATE) AS change_day
FROM cust_changes"""


def fn_timezone(spark: SparkSession, folder: str) -> DataFrame:
    """UTC change times as Warsaw wall time with each instant's offset, and the reverse reading."""
    ch = distinct_changes(spark, folder, "cust_changes")
    return ch.select(
        "change_id",
        utc_to_local("change_ts", LOCAL_ZONE).alias("local_ts"),
        utc_offset_minutes("change_ts", LOCAL_ZONE).alias("offset_minutes"),
        local_to_utc("change_ts", LOCAL_ZONE).alias("utc_from_local"),
    )


def fn_string(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed length, bytes, initial, phone tail and bracket quoting of names."""
    cur = customer_pair(spark, folder).current
    return cur.select(
        "c_custkey",
        trimmed_length("c_name").cast("int").alias("name_chars"),
        F.octet_length("c_name").cast("int").alias("name_bytes"),
        F.substring("c_name", 1, 1).alias("initial"),
        F.right(F.col("c_phone"), F.lit(5)).alias("phone_tail"),
        quote_name("c_name").alias("quoted_name"),
    )


FN_STRING_SQL = """
SELECT c_custkey, CAST(length(rtrim(c_name, ' ')) AS INTEGER) AS name_chars,
  CAST(strlen(c_name) AS INTEGER) AS name_bytes, substr(c_name, 1, 1) AS initial,
  right(c_phone, 5) AS phone_tail, '[' || replace(c_name, ']', ']]') || ']' AS quoted_name
FROM cust_current"""
