from collections import Counter

from pyspark.sql import functions as F

from timeslice.operators.sync import DigestedTable, differing_ranges, synchronise
from timeslice.plans.customer_feeds import COPIED_AT, replica_sync
from timeslice.plans.customer_writes import customer_change_apply


def counted(frame):
    return Counter(map(tuple, frame.collect()))


def test_only_differing_rows_are_exchanged(spark, tmp_path):
    rows = [(key, text) for key in range(2000) for text in ("a", None)] + [(7, "a")] * 3 + [(None, "no key")]
    theirs = spark.createDataFrame(rows + [(8, "new"), (9, None)], "k int, t string")
    mine = spark.createDataFrame(rows[2:] + [(5, "old")] * 2, "k int, t string")
    original, copy = DigestedTable.save(theirs, "k", str(tmp_path / "a")), DigestedTable.save(mine, "k", str(tmp_path / "b"))
    ranges = differing_ranges(original, copy)
    assert 1 <= ranges.count() <= 4  # those of keys 0, 5, 8 and 9
    assert original.rows(ranges).count() < 30
    updated, changes = synchronise(original, copy, "k", str(tmp_path / "c"))
    assert counted(changes) == Counter({("add", 0, "a"): 1, ("add", 0, None): 1, ("add", 8, "new"): 1, ("add", 9, None): 1, ("remove", 5, "old"): 2})
    assert counted(updated.rows()) == counted(theirs)
    assert synchronise(original, updated, "k", str(tmp_path / "d"))[1].isEmpty()


def test_a_null_in_another_column_is_a_difference(spark, tmp_path):
    one, other = (DigestedTable.save(spark.createDataFrame([row], "k int, a string, b string"), "k", str(tmp_path / str(i))) for i, row in enumerate([(1, "x", None), (1, None, "x")]))
    assert differing_ranges(one, other).count() == 1


def test_customers(spark, sf001):
    whole, before = counted(customer_change_apply(spark, sf001)), counted(customer_change_apply(spark, sf001, COPIED_AT))
    got = replica_sync(spark, sf001)
    assert got.columns[:3] == ["action", "origin", "c_custkey"]
    exchanged = lambda action: counted(got.where(F.col("action") == action).drop("action"))
    assert (exchanged("add"), exchanged("remove")) == (whole - before, before - whole)
    assert exchanged("add") and exchanged("remove")
