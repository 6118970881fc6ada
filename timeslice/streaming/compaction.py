"""Folding the state snapshots of many batches into one table.

A streaming job that stores a key's whole row after each batch reads ever more snapshots to
find the newest ones.  Folding them keeps that work bounded: later batches read the folded
table and the snapshots that came after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.sources.tables import new_run_folder, read_table, store

BATCH = "batch_id"


def newest_snapshots(snapshots: DataFrame, key: str) -> DataFrame:
    """The snapshot of each key's latest batch, whole: its NULLs are not filled from older ones.

    Tasks combine their rows before the shuffle, so a key with very many snapshots sends
    one row per task.  Folding in steps, in any grouping of batches, gives the same rows.
    """
    newest = F.max_by(F.struct(*snapshots.columns), BATCH).alias("newest")
    return snapshots.groupBy(key).agg(newest).select("newest.*")


def compact(spark: SparkSession, snapshots: DataFrame, key: str, root: str) -> DataFrame:
    """Store the newest snapshots under ``root`` with the last batch that they include."""
    folded = store(spark, newest_snapshots(snapshots, key), f"{root}/folded")
    store(spark, folded.agg(F.max(BATCH).alias("last_batch")), f"{root}/last_batch")
    return folded


def read_newest(spark: SparkSession, snapshots: DataFrame, key: str, root: str) -> DataFrame:
    """The newest snapshots by the folded table at ``root`` and the batches after it only."""
    folded = spark.read.schema(snapshots.schema).parquet(f"{root}/folded")
    last = spark.read.parquet(f"{root}/last_batch").first().last_batch
    later = snapshots if last is None else snapshots.where(F.col(BATCH) > last)
    return newest_snapshots(folded.unionByName(later), key)


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot of each customer of the streaming job, deleted ones included."""
    return compact(spark, read_table(spark, folder, "cust_state"), "c_custkey", new_run_folder(spark, "history_compaction"))


HISTORY_COMPACTION_SQL = "SELECT DISTINCT * FROM cust_state QUALIFY rank() OVER (PARTITION BY c_custkey ORDER BY batch_id DESC) = 1"
