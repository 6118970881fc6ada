"""Grouping helpers that stay even when one group holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeslice.operators.joins import sized_broadcast
from timeslice.sources.tables import materialize

# Slices that the rows of one key are dealt over before they meet.
SLICES = 1024


def label_groups(rows: DataFrame, keys: list[str], item: str, slices: int = SLICES) -> DataFrame:
    """Add ``first`` (smallest ``item``) and ``size`` of each row's group of equal ``keys``.

    Rows of a key are dealt over slices by their item, summed up in each slice, and only
    one row per key and slice meets the others; the answer returns the same way.
    """
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(item), F.lit(slices)))
    part = sliced.groupBy(*keys, "slice").agg(F.min(item).alias("part_first"), F.count("*").alias("part_size"))
    whole = part.groupBy(*keys).agg(F.min("part_first").alias("first"), F.sum("part_size").alias("size"))
    answered = part.join(whole, keys).select(*keys, "slice", "first", "size")
    return sliced.join(answered, [*keys, "slice"]).drop("slice")


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node reachable over ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are hung on its smallest neighbour.  Distances shrink geometrically, so
    the steps number about the logarithm of the longest path.  Each result is written to
    the shared folder, so a lost executor costs a re-read.  Nodes without links are absent.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        least = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least")
        large = both.where("other > node").join(sized_broadcast(least), "node").select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()
        down = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(down, "hi").select(F.explode(F.array(F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")), F.struct("hi", F.col("least").alias("lo")))).alias("e"))
        edges = materialize(small.select("e.*").where("hi > lo").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy("hi").agg(F.min("lo").alias("component")).withColumnRenamed("hi", "node").union(edges.select("lo", "lo").distinct())
        state = now
