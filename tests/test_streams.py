import os
import tempfile
from collections import Counter


from tests.oracle import norm
from tests.replay import replay_customer_stream
from timeslice.operators.load import split_load
from timeslice.plans.common import customer_current
from timeslice.spec import CUSTOMER_COLUMNS, CUSTOMER_PAYLOAD, CUSTOMERS
from timeslice.streaming import customer_stream as cs


def _split_source(spark, folder, table, parts):
    """Copy a table into ``parts`` files in arrival order, for batch-boundary tests."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(f"{folder}/{table}.parquet").orderBy("ingested_at", "change_id")
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if not chunk:
            continue
        path = os.path.join(src, f"part{i:03d}")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return src, paths


def _stage(spark, paths, dest):
    """Make parquet files visible to a file stream source, oldest first."""
    import glob
    import shutil
    import time

    os.makedirs(dest, exist_ok=True)
    for p in paths:
        for f in sorted(glob.glob(os.path.join(p, "*.parquet"))):
            shutil.copy(f, os.path.join(dest, os.path.basename(p) + ".parquet"))
            time.sleep(0.01)


def _counter(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_customer_stream_matches_arrival_replay_and_restarts(spark, sf001):
    accepted, _ = split_load(customer_current(spark, sf001), CUSTOMERS)
    changes = spark.read.parquet(f"{sf001}/cust_changes.parquet")
    expected, rejected = replay_customer_stream(
        [r.asDict() for r in accepted.collect()], [r.asDict() for r in changes.collect()], "c_custkey", CUSTOMER_PAYLOAD
    )
    want = Counter((o, *[norm(r[c]) for c in CUSTOMER_COLUMNS]) for o, r in expected)

    # One batch over the whole log.
    whole = cs.customer_change_stream(spark, sf001)
    assert _counter(whole) == want

    # Four batches, stopped after two and restarted from the checkpoint.
    _, paths = _split_source(spark, sf001, "cust_changes", 4)
    dest = tempfile.mkdtemp(prefix="stream-in-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    _stage(spark, paths[:2], dest)
    src = spark.readStream.format("parquet").schema(cs.CHANGES_SCHEMA).option("maxFilesPerTrigger", 1).load(dest)
    cs.run_customer_stream(spark, src, accepted, root)
    _stage(spark, paths[2:], dest)
    src = spark.readStream.format("parquet").schema(cs.CHANGES_SCHEMA).option("maxFilesPerTrigger", 1).load(dest)
    store = cs.run_customer_stream(spark, src, accepted, root)
    assert _counter(cs.stored_rows(store)) == want
    assert {r.change_id for r in cs.rejected_changes(store).collect()} == set(rejected)


def test_production_stream_matches_arrival_replay_and_restarts(spark, sf001):
    from tests.replay import replay_production_stream
    from timeslice.streaming import production_stream as ps

    line = spark.read.parquet(f"{sf001}/production_line.parquet")
    changes = spark.read.parquet(f"{sf001}/production_changes.parquet")
    versions, rejects = replay_production_stream(
        [r.asDict() for r in line.collect()], [r.asDict() for r in changes.collect()]
    )
    want = Counter(tuple(norm(v) for v in r) for r in versions)

    assert _counter(ps.production_change_stream(spark, sf001)) == want
    got_rejects = {r.change_id: r.reason for r in ps.production_stream_rejects(spark, sf001).collect()}
    assert got_rejects == rejects

    _, paths = _split_source(spark, sf001, "production_changes", 5)
    dest = tempfile.mkdtemp(prefix="stream-in-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    _stage(spark, paths[:3], dest)
    src = spark.readStream.format("parquet").schema(ps.CHANGES_SCHEMA).option("maxFilesPerTrigger", 1).load(dest)
    ps.run_production_stream(spark, src, line, root)
    _stage(spark, paths[3:], dest)
    src = spark.readStream.format("parquet").schema(ps.CHANGES_SCHEMA).option("maxFilesPerTrigger", 1).load(dest)
    store = ps.run_production_stream(spark, src, line, root)
    assert _counter(ps.stored_versions(store)) == want
    assert {r.change_id: r.reason for r in ps.stored_rejects(store).collect()} == rejects


def test_streams_on_odd_rows(spark, odd):
    from tests.replay import replay_production_stream
    from timeslice.streaming import production_stream as ps

    accepted, _ = split_load(customer_current(spark, odd), CUSTOMERS)
    changes = spark.read.parquet(f"{odd}/cust_changes.parquet")
    expected, _ = replay_customer_stream(
        [r.asDict() for r in accepted.collect()], [r.asDict() for r in changes.collect()], "c_custkey", CUSTOMER_PAYLOAD
    )
    want = Counter((o, *[norm(r[c]) for c in CUSTOMER_COLUMNS]) for o, r in expected)
    assert _counter(cs.customer_change_stream(spark, odd)) == want

    line = spark.read.parquet(f"{odd}/production_line.parquet")
    pchanges = spark.read.parquet(f"{odd}/production_changes.parquet")
    versions, _ = replay_production_stream([r.asDict() for r in line.collect()], [r.asDict() for r in pchanges.collect()])
    assert _counter(ps.production_change_stream(spark, odd)) == Counter(tuple(norm(v) for v in r) for r in versions)


def test_source_reads_files_and_folders_alike(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/cust_changes.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "parts" / "cust_changes.parquet"))
    for folder in (sf001, str(tmp_path / "parts")):
        name = f"source_{abs(hash(folder))}"
        query = cs.change_source(spark, folder, "cust_changes", cs.CHANGES_SCHEMA).writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(name).count() == table.count()


def test_folded_states_give_the_same_rows(spark, sf001, monkeypatch):
    from timeslice.streaming import store as stores

    # Two batches a fold, so that later batches read folded states; the last file repeats the first.
    monkeypatch.setattr(stores, "FOLD_EVERY", 2)
    accepted, _ = split_load(customer_current(spark, sf001), CUSTOMERS)
    _, paths = _split_source(spark, sf001, "cust_changes", 5)
    dest, root = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    _stage(spark, paths, dest)
    again = os.path.join(os.path.dirname(paths[0]), "part999")
    spark.read.parquet(paths[0]).coalesce(1).write.parquet(again)
    _stage(spark, [again], dest)
    src = spark.readStream.format("parquet").schema(cs.CHANGES_SCHEMA).option("maxFilesPerTrigger", 1).load(dest)
    store = cs.run_customer_stream(spark, src, accepted, root)
    assert sorted(os.listdir(store.path("output-folded"))) == ["1", "3", "5"]
    assert _counter(cs.stored_rows(store)) == _counter(cs.customer_change_stream(spark, sf001))
    newest = lambda before: _counter(store.states("output", cs.OUTPUT_SCHEMA, "c_custkey", before=before).drop("batch_id"))
    folded = newest(6)
    monkeypatch.setattr(stores, "FOLD_EVERY", 100)  # now every batch is read
    assert newest(6) == folded


def test_production_stream_spreads_the_updates_of_a_heavy_item(spark, sf001, monkeypatch):
    from timeslice.operators.scan import Adaptive, with_buckets
    from timeslice.streaming import production_stream as ps
    from timeslice.streaming.store import BatchStore

    whole = ps.run_on_tables(spark, sf001, "whole_items")
    plans, write = [], BatchStore.write

    def noted(store, df, name, batch_id):
        if batch_id >= 0:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(store, df, name, batch_id)

    monkeypatch.setattr(BatchStore, "write", noted)
    monkeypatch.setattr(ps, "with_buckets", lambda df, keys, at, _: with_buckets(df, keys, at, Adaptive(rows_per_bucket=20)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = ps.run_on_tables(spark, sf001, "cut_items")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert _counter(ps.stored_versions(cut)) == _counter(ps.stored_versions(whole))
    assert _counter(ps.stored_rejects(cut)) == _counter(ps.stored_rejects(whole))
    # No join brings all updates of an item to one task.
    joins = [line for plan in plans for line in plan.splitlines() if "Join [production_id#" in line]
    assert joins and all("__time_bucket" in line for line in joins)
