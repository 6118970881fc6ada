"""Histories and running totals from the state snapshots of a table that changes in batches.

A snapshot is a key's whole row as it stood after a batch, numbered by ``batch_id``.  A key
has at most one snapshot a batch, so its rows number no more than the batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeslice.sources.tables import materialize
from timeslice.spec import VersionSpec, open_end
from timeslice.table import VersionedTable

BATCH = "batch_id"


def versions_from_snapshots(snapshots: DataFrame, spec: VersionSpec) -> tuple[VersionedTable, DataFrame]:
    """(versioned pair, quarantined snapshots with ``reason``).

    Each snapshot is a version that ends at its own end or where the key's next one starts,
    whichever is earlier, so the time after a deletion stays empty.  All snapshots of a key
    are quarantined if one ends before it starts or starts before the one of an earlier batch.
    """
    (key,) = spec.key
    start, end = spec.period
    in_order = Window.partitionBy(key).orderBy(BATCH)
    whole = Window.partitionBy(key)
    wrong = F.when(F.col(end) < F.col(start), "ends before it starts").when(F.col(start) < F.lag(start).over(in_order), "starts before an earlier batch")
    rows = snapshots.dropDuplicates([key, BATCH]).withColumns({"__wrong": wrong, "__next": F.lead(start).over(in_order)})
    rows = materialize(rows.withColumn("reason", F.min("__wrong").over(whole)).drop("__wrong"), "snapshot-versions")
    versions = rows.where("reason is null").withColumn(end, F.least(end, "__next")).select(*snapshots.columns)
    opened = F.col(end) == open_end()
    return VersionedTable(versions.where(opened), versions.where(~opened), spec), rows.where("reason is not null").drop("__next")


def totals_by_batch(snapshots: DataFrame, key: str, exists: Column, group: Column, amount: str) -> DataFrame:
    """Rows and total ``amount`` of each ``group`` after every batch.

    A snapshot takes its key's earlier image out of the totals and adds its own.  These
    changes are summed up per batch and group before anything is carried forward, so only
    groups times batches, never the keys, are added up over time.  Returns ``batch_id``,
    ``group``, ``rows``, ``total`` (NULL if all amounts are), for groups with rows.
    """
    image = F.when(exists, F.struct(group.alias("group"), F.col(amount).alias("amount")))
    rows = snapshots.dropDuplicates([key, BATCH]).select(key, BATCH, image.alias("new"))
    rows = rows.withColumn("old", F.lag("new").over(Window.partitionBy(key).orderBy(BATCH)))
    changes = rows.select(BATCH, F.explode(F.array(F.struct(F.col("new").alias("image"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("image"), F.lit(-1).alias("sign")))).alias("c"))
    known = F.col("c.image.amount").isNotNull().cast("int") * F.col("c.sign")
    changes = changes.where("c.image is not null").groupBy(BATCH, F.struct("c.image.group").alias("of")).agg(
        F.sum("c.sign").alias("rows"), F.sum(known).alias("known"), F.sum(F.coalesce("c.image.amount", F.lit(0)) * F.col("c.sign")).alias("total")
    )

    # Batches are numbered without gaps, so that totals can be repeated until the group's next change.
    numbers = materialize(snapshots.select(BATCH).distinct().withColumn("number", F.row_number().over(Window.orderBy(BATCH))), "batches")
    last = numbers.agg(F.max("number").alias("last"))
    over_time = Window.partitionBy("of").orderBy("number")
    sums = [F.sum(c).over(over_time.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in ("rows", "known", "total")]
    until = F.coalesce(F.lead("number").over(over_time) - 1, F.lit(last.first().last))
    carried = changes.join(numbers, BATCH).select("of", "number", until.alias("until"), *sums).where("rows > 0")
    each = carried.select(F.explode(F.sequence("number", "until")).alias("number"), "of", "rows", "known", "total").join(numbers, "number")
    return each.select(BATCH, F.col("of.group").alias("group"), "rows", F.when(F.col("known") > 0, F.col("total")).alias("total"))
