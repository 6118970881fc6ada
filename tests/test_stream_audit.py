"""Late changes, differing histories and restored states against plain Python."""

from collections import defaultdict

from pyspark.sql import functions as F

from timeslice.operators.restore import restore_as_of
from timeslice.operators.schema import Declaration, column_diff
from timeslice.plans.production import production_versions
from timeslice.plans.customer_schema import pair_column_diff
from timeslice.spec import OPEN_END, VersionSpec, ntz
from timeslice.streaming.compaction import compact, newest_snapshots, read_newest
from timeslice.streaming.production_stream import production_change_stream
from timeslice.streaming.stream_audit import late_change_impact, version_differences
from timeslice.table import VersionedTable


def test_each_late_change_names_what_overtook_it(spark, sf001):
    rows = late_change_impact(spark, sf001).collect()
    logs = {"production": defaultdict(list), "customer": defaultdict(list)}
    for log, key, table in (("production", "production_id", "production_changes"), ("customer", "c_custkey", "cust_changes")):
        for r in spark.read.parquet(f"{sf001}/{table}.parquet").select(key, "change_id", "change_ts", "ingested_at").distinct().collect():
            logs[log][r[0]].append((r.ingested_at, r.change_id, r.change_ts))
    assert {r.log for r in rows} == set(logs)
    late = {(r.log, r.change_id) for r in rows}
    assert len(late) == len(rows)
    for r in rows:
        assert r.overtaken_by_ts > r.change_ts and (r.log, r.overtaken_by) not in late
        assert (r.overtaken_by_ingested_at, r.overtaken_by) < (r.ingested_at, r.change_id)
        if r.log == "production":  # there, late is the only reason against changes after the load
            start = min(t for *_, t in logs[r.log][r.key])
            assert r.change_ts >= start
            first = min(c for c in logs[r.log][r.key] if c[2] > r.change_ts and (r.log, c[1]) not in late)
            assert first[1] == r.overtaken_by


def test_version_differences_equal_a_join_of_overlapping_versions(spark, sf001):
    streamed, replayed = production_change_stream(spark, sf001).cache(), production_versions(spark, sf001)[0].cache()
    got = {tuple(r) for r in version_differences(streamed, replayed).collect()}
    sides = []
    for side in (streamed, replayed):
        items = defaultdict(list)
        for r in side.where("valid_from < valid_to").collect():
            items[r.production_id].append((r.valid_from, r.valid_to, r.production_status_id, r.production_station_id))
        sides.append(items)
    want = set()
    for item, versions in sides[0].items():
        others, at = sorted(sides[1][item]), 0
        for a, b, *state in sorted(versions):
            while at < len(others) and others[at][1] <= a:
                at += 1
            for c, d, *other in others[at:]:
                if c >= b:
                    break
                if state != other:
                    want.add((item, max(a, c), min(b, d), *state, *other))
    assert got == want and want


def test_a_past_state_comes_back_as_new_versions(spark):
    spec = VersionSpec(key=("k",), valid_from="f", valid_to="t")
    end = str(OPEN_END)
    table = lambda rows: spark.createDataFrame(rows, "k int, v string, f string, t string").withColumns({c: ntz(F.col(c)) for c in ("f", "t")})
    current = table([(1, "new", "2025-01-05", end), (2, "same", "2025-01-01", end), (4, "young", "2025-01-06", end), (5, "ahead", "2025-03-01", end), (6, None, "2025-01-05", end)])
    history = table([(1, "old", "2025-01-01", "2025-01-05"), (3, "gone", "2025-01-01", "2025-01-07"), (5, "before", "2025-01-01", "2025-03-01"), (6, None, "2025-01-01", "2025-01-05")])
    out, blocked = restore_as_of(VersionedTable(current, history, spec), "2025-01-03", "2025-02-01")
    assert {(r.k, r.v, str(r.f)[:10]) for r in out.current.collect()} == {
        (1, "old", "2025-02-01"), (2, "same", "2025-01-01"), (3, "gone", "2025-02-01"), (5, "ahead", "2025-03-01"), (6, None, "2025-01-05"),
    }
    added = out.history.exceptAll(history).collect()
    assert {(r.k, r.v, str(r.t)[:10]) for r in added} == {(1, "new", "2025-02-01"), (4, "young", "2025-02-01")}
    assert [r.k for r in blocked.collect()] == [5]


def test_folding_in_steps_equals_folding_at_once(spark, sf001, tmp_path):
    state = spark.read.parquet(f"{sf001}/cust_state.parquet")
    compact(spark, state.where("batch_id <= 2"), "c_custkey", str(tmp_path / "state"))
    stepped = read_newest(spark, state, "c_custkey", str(tmp_path / "state"))
    whole = newest_snapshots(state, "c_custkey")
    assert stepped.exceptAll(whole).isEmpty() and whole.exceptAll(stepped).isEmpty()


def test_column_differences(spark, sf001):
    rows = {tuple(r) for r in pair_column_diff(spark, sf001).collect()}
    assert rows == {
        ("c_address", "length", "30", "40"), ("c_phone", "masked", "true", "false"),
        ("c_valid_from", "hidden", "true", "false"), ("c_valid_to", "hidden", "true", "false"),
    }
    left, right = (spark.createDataFrame([], s).schema for s in ("a int, b string, c int", "b string, a bigint"))
    rows = {tuple(r) for r in column_diff(spark, left, right, Declaration({"b": 5}), Declaration()).collect()}
    assert rows == {
        ("a", "position", "1", "2"), ("a", "type", "int", "bigint"), ("b", "position", "2", "1"),
        ("b", "length", "5", None), ("c", "missing", "present", None),
    }
