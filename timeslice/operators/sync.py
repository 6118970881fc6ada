"""Bringing a copy of a table up to date by exchanging only the rows that differ.

Both tables are stored in ranges of the key's hash, with a digest for each range.  Digests
form a tree: those of 64 wide ranges are compared first, and only where they differ those of
the 64 ranges within each, and so on.  Rows are read from ranges whose digests differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.operators.joins import sized_broadcast
from timeslice.sources.tables import materialize

# Bits of the hash that number the ranges of each level, widest first.
LEVELS = (6, 12, 18)
WIDE, RANGE = "wide_range", "hash_range"


def _range(bits: int, of: str = RANGE):
    return F.shiftright(of, LEVELS[-1] - bits)


class DigestedTable:
    """Rows stored by :meth:`save`, repeated ones included."""

    def __init__(self, spark: SparkSession, folder: str, schema):
        self.spark, self.folder, self.schema = spark, folder, schema

    @staticmethod
    def save(rows: DataFrame, key: str, folder: str) -> "DigestedTable":
        placed = rows.withColumn(RANGE, F.shiftrightunsigned(F.xxhash64(key), 64 - LEVELS[-1]).cast("int")).withColumn(WIDE, _range(LEVELS[0]))
        placed.repartitionByRange(WIDE, RANGE, key).sortWithinPartitions(WIDE, RANGE, key).write.partitionBy(WIDE).parquet(f"{folder}/rows")
        stored = DigestedTable(rows.sparkSession, folder, rows.schema)
        # A hash leaves NULLs out, so where they stand is hashed as well.
        row = F.xxhash64(*rows.columns, *(F.isnull(c) for c in rows.columns)).cast("decimal(38,0)")
        stored._read().groupBy(RANGE).agg(F.count("*").alias("rows"), F.sum(row).alias("digest")).write.parquet(f"{folder}/digests")
        return stored

    def _read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rows")

    def digests(self, bits: int) -> DataFrame:
        ranges = self.spark.read.parquet(f"{self.folder}/digests")
        return ranges.groupBy(_range(bits).alias("range")).agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest"))

    def rows(self, ranges: DataFrame | None = None, inside: bool = True) -> DataFrame:
        """All rows, or those inside or outside of ``ranges`` (column ``range``)."""
        rows = self._read()
        if ranges is not None:
            if inside:  # lists only the folders of wide ranges that hold any
                rows = rows.where(F.col(WIDE).isin([r[0] for r in ranges.select(_range(LEVELS[0], "range")).distinct().collect()]))
            rows = rows.join(sized_broadcast(ranges.withColumnRenamed("range", RANGE)), RANGE, "left_semi" if inside else "left_anti")
        return rows.select(*self.schema.names)


def differing_ranges(one: DigestedTable, other: DigestedTable) -> DataFrame:
    """The narrowest ranges in which the tables differ; at most 2 to the power of 18 rows."""
    found = None
    for above, bits in zip((0, *LEVELS), LEVELS):
        sides = [table.digests(bits) for table in (one, other)]
        if found is not None:
            parents = F.broadcast(found.withColumnRenamed("range", "parent"))
            sides = [side.join(parents, F.shiftright("range", bits - above) == F.col("parent"), "left_semi") for side in sides]
        only = sides[0].exceptAll(sides[1]).unionByName(sides[1].exceptAll(sides[0]))
        found = materialize(only.select("range").distinct(), "differing-ranges")
    return found


def row_differences(original: DigestedTable, copy: DigestedTable) -> tuple[DataFrame, DataFrame]:
    """(``action`` and row for each row that the copy lacks or has in excess, differing ranges).

    Repeated rows are counted, and NULLs are equal.
    """
    ranges = differing_ranges(original, copy)
    theirs, mine = (table.rows(ranges).withColumn("__n", F.lit(n)) for table, n in ((original, 1), (copy, -1)))
    columns = original.schema.names
    counted = theirs.unionByName(mine).groupBy(*columns).agg(F.sum("__n").cast("int").alias("__n")).where("__n <> 0")
    times = F.explode(F.sequence(F.lit(1), F.abs("__n"))).alias("__time")
    rows = counted.select(F.when(F.col("__n") > 0, "add").otherwise("remove").alias("action"), *columns, times)
    return materialize(rows.drop("__time"), "row-differences"), ranges


def synchronise(original: DigestedTable, copy: DigestedTable, key: str, folder: str) -> tuple[DigestedTable, DataFrame]:
    """(the copy brought up to date and stored at ``folder``, the exchanged rows).

    Refuses to return a copy that still differs from the original.
    """
    changes, ranges = row_differences(original, copy)
    side = lambda action: changes.where(F.col("action") == action).drop("action")
    updated = copy.rows(ranges, inside=False).unionByName(copy.rows(ranges).exceptAll(side("remove"))).unionByName(side("add"))
    stored = DigestedTable.save(updated, key, folder)
    if not differing_ranges(original, stored).isEmpty():
        raise RuntimeError("the updated copy differs from the original")
    return stored, changes
