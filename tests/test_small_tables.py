"""Jobs on small tables made up for the test, with every expected row written out or replayed."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from timeslice.operators.changes import apply_updates, snapshot_updates_at
from timeslice.plans.customer_reads import schema_diff
from timeslice.plans.shared_tables import scripted_customer_writes
from timeslice.sources.tables import new_run_folder, table_path
from timeslice.spec import VersionSpec
from timeslice.table import VersionedTable

OPEN = datetime(9999, 12, 31, 23, 59, 59)


def test_schema_diff_lists_moved_retyped_and_missing_columns(spark):
    folder = new_run_folder(spark, "schemas")
    for name, columns in {"cust_current": "a bigint, b string, c int, d date", "cust_changes": "a bigint, c int, b string, e string, d string"}.items():
        spark.createDataFrame([], columns).write.parquet(table_path(folder, name))
    assert {tuple(r) for r in schema_diff(spark, folder).collect()} == {
        ("b", 2, 3, "string", "string"),
        ("c", 3, 2, "int", "int"),
        ("d", 4, 5, "date", "string"),
        ("e", None, 4, None, "string"),
    }


def test_scripted_writes_match_a_replay(spark):
    customers = [(k, f"name {k}", k % 25, None if k % 7 == 0 else k / 4, None if k % 4 == 0 else "BUILDING") for k in range(1, 151)]
    folder = new_run_folder(spark, "customers")
    spark.createDataFrame(customers, "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string").write.parquet(table_path(folder, "customer"))

    month = lambda n: datetime(2024, n, 1)
    expected = []
    for key, name, nation, balance, segment in customers:
        balance = None if balance is None else Decimal(balance)
        row, since = (balance, segment), month(1)
        steps = [(2, key % 10 == 0, lambda r: (r[0] and r[0] + 100, r[1])), (3, key % 15 == 0, lambda r: (r[0], "RETAIL"))]
        for at, applies, change in steps:
            if applies:
                expected.append(("history", key, name, nation, *row, since, month(at)))
                row, since = change(row), month(at)
        if key % 25 == 0:
            expected.append(("history", key, name, nation, *row, since, month(4)))
            since = month(5) if key % 50 == 0 else None
        if since:
            expected.append(("current", key, name, nation, *row, since, OPEN))
    found = [tuple(r) for r in scripted_customer_writes(spark, folder).collect()]
    assert sorted(found, key=str) == sorted([(*e[:4], None if e[4] is None else e[4].quantize(Decimal("0.0001")), *e[5:]) for e in expected], key=str)


def test_a_state_read_at_once_equals_the_version_after_all_updates(spark):
    """An update to NULL clears the value, unless the column keeps its last known one."""
    at = lambda day: datetime(2024, 1, day)
    current = spark.createDataFrame([(k, "a", "x", at(1), OPEN) for k in (1, 2, 3)], "id int, note string, place string, since timestamp_ntz, until timestamp_ntz")
    changes = spark.createDataFrame([(1, None, None, at(2), 1), (2, "b", "y", at(2), 2), (2, None, None, at(3), 3), (3, "c", "z", at(9), 4)], "id int, note string, place string, t timestamp_ntz, seq int")
    vt = VersionedTable(current, current.where(F.lit(False)), VersionSpec(key=("id",), valid_from="since", valid_to="until", name="notes"))
    values = {"note": (F.col("note"), False), "place": (F.col("place"), True)}
    versions, _ = apply_updates(vt, changes, "t", ["seq"], values)
    now = F.lit("2024-01-05").cast("timestamp_ntz")
    valid = versions.where((F.col("since") <= now) & (now < F.col("until"))).select("id", "note", "place", "since")
    read = snapshot_updates_at(vt, changes, "t", ["seq"], values, "2024-01-05 00:00:00").select(*valid.columns)
    assert {tuple(r) for r in read.collect()} == {tuple(r) for r in valid.collect()} == {(1, None, "x", at(2)), (2, None, "y", at(3)), (3, "a", "x", at(1))}
