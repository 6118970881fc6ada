from collections import Counter

from pyspark.sql import functions as F

from tests.oracle import norm
from tests.replay import replay_customer_changes
from timeslice.operators.changes import apply_changes
from timeslice.operators.load import split_load
from timeslice.operators.scan import Adaptive
from timeslice.plans.common import customer_current, distinct_changes, normalized_op
from timeslice.spec import CUSTOMER_COLUMNS, CUSTOMER_PAYLOAD, CUSTOMERS
from timeslice.operators.changes import apply_updates
from timeslice.spec import VersionSpec, ntz
from timeslice.table import VersionedTable


def _spark_replay(spark, folder, bucketing):
    accepted, _ = split_load(customer_current(spark, folder), CUSTOMERS)
    vt = VersionedTable(accepted, accepted.where(F.lit(False)), CUSTOMERS)
    changes = distinct_changes(spark, folder, "cust_changes")
    result, rejects = apply_changes(
        vt, changes, normalized_op(), "change_ts", ["seq", "change_id"], bucketing=bucketing
    )
    return accepted, changes, result, rejects


def _model(accepted, changes):
    cur = [r.asDict() for r in accepted.collect()]
    ch = [r.asDict() for r in changes.collect()]
    return replay_customer_changes(cur, ch, "c_custkey", CUSTOMER_PAYLOAD)


def _as_counter(rows):
    return Counter(
        (origin, *[norm(r[c]) for c in CUSTOMER_COLUMNS]) for origin, r in rows
    )


def test_apply_matches_sequential_replay(spark, sf001, odd):
    for folder in (sf001, odd):
        for bucket in (60, None, Adaptive(rows_per_bucket=20)):
            accepted, changes, result, rejects = _spark_replay(spark, folder, bucket)
            expected, rejected = _model(accepted, changes)
            got = Counter(tuple(norm(v) for v in r) for r in result.audit_trail().collect())
            assert got == _as_counter(expected)
            assert {r.change_id for r in rejects.collect()} == set(rejected)


def test_updates_are_shuffled_once_and_copies_count_once(spark):
    times = {c: ntz(F.col(c)) for c in ("f", "t")}
    items = spark.createDataFrame([(k, 0, "2025-01-02", "9999-12-31") for k in range(3)], "k int, v int, f string, t string").withColumns(times)
    # Item 0 has most updates; every update is delivered twice; some come before the load or name no item.
    rows = [(i, 0 if i % 4 else i % 5, i, f"2025-01-{1 + i % 9:02d}") for i in range(80)] * 2
    changes = spark.createDataFrame(rows, "id int, k int, n int, at string").withColumn("at", ntz(F.col("at")))
    vt = VersionedTable(items, items.where("false"), VersionSpec(key=("k",), valid_from="f", valid_to="t"))
    run = lambda log, **how: apply_updates(vt, log, "at", ["id"], {"v": (F.col("n"), False)}, materialize=False, **how)
    want = [Counter(map(tuple, side.collect())) for side in run(changes.distinct(), bucketing=None)]
    for bucketing in (None, Adaptive(rows_per_bucket=5)):
        assert [Counter(map(tuple, side.collect())) for side in run(changes, bucketing=bucketing, copies=True)] == want
    plan = run(changes, copies=True)[0]._jdf.queryExecution().sparkPlan().toString()
    prepared = run(changes, copies=True)[0]._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and prepared.count("Exchange hashpartitioning") == 1
