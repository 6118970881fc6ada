"""The bucketed ordered scan and the hybrid as-of join equal their plain forms."""

import datetime
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import norm
from timeslice.operators.asof import as_of_join, as_of_join_plain
from timeslice.operators import scan
from timeslice.operators.scan import Adaptive, Next, Parts, Position, Prev, RunningMax, adaptive_bucket, drop_copies, keyed_scan, time_bucket, with_buckets
from timeslice.spec import VersionSpec

T0 = datetime.datetime(2024, 1, 1)
SPEC = VersionSpec(key=("k",), valid_from="vf", valid_to="vto")

# Key 0 is hot: most generated rows land on it.  Times are minutes apart so that a
# 5-minute bucket splits a key's rows over several buckets.
keys = st.one_of(st.just(0), st.just(0), st.just(0), st.integers(1, 4), st.none())
minutes = st.integers(0, 120)
maybe_minutes = st.one_of(st.none(), st.just(7), minutes)  # rows without a time, and bursts
rows = st.lists(st.tuples(keys, maybe_minutes, st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=60)


def _df(spark, data):
    tagged = [(k, None if m is None else T0 + datetime.timedelta(minutes=m), v, i) for i, (k, m, v) in enumerate(data)]
    return spark.createDataFrame(tagged, "k bigint, t timestamp_ntz, v int, id int")


def _scan(df, bucket):
    scans = [
        Next("nxt", F.col("t")),
        Next("nxt_v", F.col("v"), skip_nulls=True),
        Prev("last_v", F.col("v")),
        Prev("last_v_incl", F.col("v"), inclusive=True),
        RunningMax("max_v", F.col("v")),
        Position("pos"),
        Position("pos_pos", F.col("v") > 0),
    ]
    out = keyed_scan(df, ["k"], ["t", "id"], scans, bucket)
    return Counter(tuple(norm(x) for x in r) for r in out.select("id", "nxt", "nxt_v", "last_v", "last_v_incl", "max_v", "pos", "pos_pos").collect())


@settings(max_examples=12, deadline=None)
@given(data=rows)
def test_bucketed_scan_equals_plain_window(spark, data):
    df = _df(spark, data)
    plain = _scan(df, None)
    assert _scan(df, time_bucket("t", 5)) == plain
    # Adaptive buckets: keys above 3 rows are cut into slices of their time span.
    adaptive = adaptive_bucket(df, ["k"], "t", name="b", rows_per_bucket=3)
    assert _scan(adaptive, F.col("b")).keys() == plain.keys() and _scan(adaptive, F.col("b")) == plain


def test_a_burst_of_a_heavy_key_is_cut_by_row_count(spark):
    # All but one of 5,000 rows lie within one second.
    times = F.when(F.col("id") == 0, F.lit("2020-01-01 00:00:00")).otherwise(F.concat(F.lit("2024-01-01 00:00:00."), F.lpad(F.col("id"), 6, "0")))
    df = spark.range(5000).select(F.lit(None).cast("int").alias("k"), times.cast("timestamp_ntz").alias("t"))
    sizes = [r["count"] for r in adaptive_bucket(df, ["k"], "t", name="b", rows_per_bucket=100).groupBy("b").count().collect()]
    assert len(sizes) >= 45 and max(sizes) <= 110


intervals = st.lists(
    st.tuples(st.sampled_from([0, 0, 0, 1, 2]), st.integers(0, 100), st.integers(0, 40), st.integers(0, 9)),
    min_size=1,
    max_size=40,
)
probes = st.lists(st.tuples(st.sampled_from([0, 0, 1, 2, 3]), st.integers(-5, 150)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(versions=intervals, probe_rows=probes)
def test_hybrid_as_of_join_equals_range_join(spark, versions, probe_rows):
    v = spark.createDataFrame(
        [(k, T0 + datetime.timedelta(minutes=s), T0 + datetime.timedelta(minutes=s + d), p) for k, s, d, p in versions],
        "k bigint, vf timestamp_ntz, vto timestamp_ntz, payload int",
    ).where("vf < vto")
    p = spark.createDataFrame(
        [(i, k, T0 + datetime.timedelta(minutes=m)) for i, (k, m) in enumerate(probe_rows)],
        "probe_id int, pk bigint, ts timestamp_ntz",
    )
    cols = ["payload", "vf", "vto"]

    def rows_of(df):
        return Counter(tuple(norm(x) for x in r) for r in df.select("probe_id", *cols).collect())

    hybrid = as_of_join(v, SPEC, p, "pk", "ts", cols, bucketing=10)
    adaptive = as_of_join(v, SPEC, p, "pk", "ts", cols, bucketing=Adaptive(rows_per_bucket=4))
    plain = as_of_join_plain(v, SPEC, p, "pk", "ts", cols)
    assert rows_of(hybrid) == rows_of(plain)
    assert rows_of(adaptive) == rows_of(plain)


def test_tasks_of_a_larger_scan_hold_no_more_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_PARTITION", 100)
    at = F.timestamp_seconds(F.col("id")).cast("timestamp_ntz").alias("t")
    df = spark.range(8000).select((F.col("id") % 2000).alias("k"), at)
    for bucketing in ("adaptive", Adaptive(rows_per_bucket=3)):
        rows, parts = with_buckets(df, ["k"], "t", bucketing)
        for dealt in (False, True):
            given = drop_copies(rows, ["k"], ["t"], parts) if dealt else rows
            out = keyed_scan(given, ["k"], ["t"], [Position("pos")], parts, dealt=dealt)
            sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 8000 and max(sizes) < 250


def test_scanned_values_are_not_shuffled_beside_their_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "k int, t int, b int")
    out = keyed_scan(df, ["k"], ["t"], [Prev("before", F.col("t") + 1)], Parts("b"))
    plan = out._jdf.queryExecution().optimizedPlan().toString().splitlines()
    (at,) = [i for i, line in enumerate(plan) if "RepartitionByExpression" in line]
    depth = plan[at].index("RepartitionByExpression")
    below = []
    for line in plan[at + 1:]:
        if len(line) - len(line.lstrip(" :+-")) <= depth:
            break
        below.append(line)
    assert below and not any("__scan_v" in line for line in below)
