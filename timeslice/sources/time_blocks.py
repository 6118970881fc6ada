"""Versions stored in nested blocks of time, for reads at any instant of a long history.

The shortest blocks are 32 days long; each longer block joins two of the level below.  A version is
stored in the shortest block that holds its whole period, so a read at an instant opens one
block of each level: their number grows with the logarithm of the time span, and versions
that ended long before or began long after are never read.  Blocks are partitions of a
Parquet table; within them, rows are ordered by key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from timeslice.spec import VersionSpec, ntz

FIRST_DAY, SHORTEST = "0001-01-01", 32
# Levels that a period may need between the first day and the open end of current rows.
LEVELS = 18
LEVEL, BLOCK = "time_level", "time_block"


def _shortest_block(t: Column) -> Column:
    return F.floor(F.datediff(F.to_date(t), F.lit(FIRST_DAY).cast("date")) / SHORTEST)


class TimeBlocks:
    """A table of versions stored by :meth:`save`."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, spec: VersionSpec):
        self.spark, self.folder, self.schema, self.spec = spark, folder, schema, spec

    @staticmethod
    def save(versions: DataFrame, folder: str, spec: VersionSpec) -> "TimeBlocks":
        """Store all ``versions`` but those without length, which no instant falls into."""
        start, end = spec.period
        first, last = _shortest_block(F.col(start)), _shortest_block(F.col(end) - F.expr("interval 1 microsecond"))
        differ = first.bitwiseXOR(last)
        level = F.when(differ == 0, 0).otherwise(F.length(F.bin(differ)))  # the highest bit in which they differ
        rows = versions.where(F.col(start) < F.col(end)).withColumn(LEVEL, level)
        rows = rows.withColumn(BLOCK, F.floor(first / F.pow(F.lit(2), F.col(LEVEL))).cast("int"))
        placed = rows.repartitionByRange(LEVEL, BLOCK, *spec.key).sortWithinPartitions(LEVEL, BLOCK, *spec.key)
        placed.write.mode("errorifexists").partitionBy(LEVEL, BLOCK).parquet(folder)
        return TimeBlocks(versions.sparkSession, folder, versions.schema, spec)

    def near(self, instants: list[str | datetime]) -> DataFrame:
        """All versions in the blocks that hold any of ``instants``."""
        shortest = [(datetime.fromisoformat(str(t)) - datetime.fromisoformat(FIRST_DAY)).days // SHORTEST for t in instants]
        blocks = {level: sorted({block >> level for block in shortest}) for level in range(LEVELS)}
        full = StructType([*self.schema.fields, StructField(LEVEL, IntegerType()), StructField(BLOCK, IntegerType())])
        held = F.lit(False)
        for level, numbers in blocks.items():
            held = held | ((F.col(LEVEL) == level) & F.col(BLOCK).isin(numbers))
        return self.spark.read.schema(full).parquet(self.folder).where(held)

    def as_of(self, instants: list[str | datetime], name: str = "as_of") -> DataFrame:
        """The versions valid at each of ``instants``, which column ``name`` holds, in one read."""
        start, end = self.spec.period
        valid = F.filter(F.array(*map(ntz, instants)), lambda t: (F.col(start) <= t) & (t < F.col(end)))
        return self.near(instants).select(F.explode(valid).alias(name), *self.schema.names)
