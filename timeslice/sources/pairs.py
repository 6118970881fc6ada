"""Storing and reloading a versioned pair.

Layout of a stored pair under one folder::

    <folder>/origin=current/...
    <folder>/origin=history/end_month=2024-06/...
    <folder>/origin=history/end_month=none/...      no rows, only the columns

The rows of both sides are written by one job; the part without rows makes sure that an
empty history is stored as a table too.  History is partitioned by the calendar month of
its period end, so a time-travel read that adds the month predicate skips whole
months; within files rows are ordered by key, end and start so that Parquet row-group
statistics skip data for key lookups.  A pair is always written to a new folder and
never over its own input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from timeslice.spec import VersionSpec, ntz
from timeslice.table import VersionedTable

ORIGIN = "origin"
END_MONTH = "end_month"


def _stored_rows(vt: VersionedTable) -> DataFrame:
    cur = vt.current.select(F.lit("current").alias(ORIGIN), *vt.history.columns)
    his = vt.history.select(F.lit("history").alias(ORIGIN), *vt.history.columns)
    return cur.unionByName(his)


def save_pair(
    vt: VersionedTable,
    folder: str,
    cluster: bool = True,
    observation: Observation | None = None,
) -> None:
    """Write both sides of ``vt`` to ``folder`` in one job.

    With ``cluster`` the rows are range-partitioned on (side, month, key), which splits
    a large month or a hot key over several files, and sorted within files by key, end
    and start.  ``observation``, if given, receives the row count per side.
    """
    vf, vto = vt.spec.period
    keys = list(vt.spec.key)
    rows = _stored_rows(vt).withColumn(
        END_MONTH,
        F.when(F.col(ORIGIN) == "history", F.date_format(F.col(vto), "yyyy-MM")).otherwise(F.lit("open")),
    )
    if observation is not None:
        rows = rows.observe(
            observation,
            F.count(F.when(F.col(ORIGIN) == "current", 1)).alias("current_rows"),
            F.count(F.when(F.col(ORIGIN) == "history", 1)).alias("history_rows"),
        )
    if cluster:
        rows = rows.repartitionByRange(ORIGIN, END_MONTH, *keys).sortWithinPartitions(
            ORIGIN, END_MONTH, *keys, vto, vf
        )
    rows.write.mode("errorifexists").partitionBy(ORIGIN, END_MONTH).parquet(folder)
    nothing = vt.history.where(F.lit(False)).coalesce(1)
    nothing.write.mode("errorifexists").parquet(f"{folder}/{ORIGIN}=history/{END_MONTH}=none")


def load_pair(spark: SparkSession, folder: str, schema: StructType, spec: VersionSpec) -> VersionedTable:
    """Read a pair written by :func:`save_pair` with its column types as saved."""
    full = StructType(
        list(schema.fields)
        + [StructField(ORIGIN, StringType()), StructField(END_MONTH, StringType())]
    )
    rows = spark.read.schema(full).parquet(folder)
    cols = [f.name for f in schema.fields]
    current = rows.where(F.col(ORIGIN) == "current").select(*cols)
    history = rows.where(F.col(ORIGIN) == "history").select(*cols)
    return VersionedTable(current, history, spec)


def save_table(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Write a plain table (quarantines, rejects, disabled pairs) to a new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def _month(t) -> Column:
    """The month of an instant in any accepted form, as history partitions are named."""
    return F.date_format(ntz(t), "yyyy-MM")


class StoredPair:
    """A pair stored by :func:`save_pair`, read with partition pruning for time travel.

    History is partitioned by the month of its period end, so a read that bounds the end
    from below (as of ``t``, from ``a`` to ``b``) lists only the months from that bound
    on, and a contained-in read lists only the months up to its upper bound.  The results equal the same reads of the full pair.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, spec: VersionSpec):
        self.spark, self.folder, self.schema, self.spec = spark, folder, schema, spec

    def _rows(self) -> DataFrame:
        full = StructType(
            list(self.schema.fields)
            + [StructField(ORIGIN, StringType()), StructField(END_MONTH, StringType())]
        )
        return self.spark.read.schema(full).parquet(self.folder)

    def _pair(self, history_months: Column | None) -> VersionedTable:
        rows = self._rows()
        cols = [f.name for f in self.schema.fields]
        his = rows.where(F.col(ORIGIN) == "history")
        if history_months is not None:
            his = his.where(history_months)
        cur = rows.where(F.col(ORIGIN) == "current")
        return VersionedTable(cur.select(*cols), his.select(*cols), self.spec)

    def table(self) -> VersionedTable:
        return self._pair(None)

    def as_of(self, t) -> DataFrame:
        return self._pair(F.col(END_MONTH) >= _month(t)).as_of(t)

    def from_to(self, a, b) -> DataFrame:
        return self._pair(F.col(END_MONTH) >= _month(a)).from_to(a, b)

    def contained_in(self, a, b) -> DataFrame:
        return self._pair(F.col(END_MONTH) <= _month(b)).contained_in(a, b)
