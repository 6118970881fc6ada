"""Reading input tables and finding a shared place to write results.

Inputs are Parquet tables named ``<folder>/<name>.parquet``.  Jobs that store tables
write them under the session's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage, so that written tables survive the loss of any
executor and cut long lineages.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    When none is configured and Spark runs in local mode, a private folder is created
    and registered as the checkpoint folder.  On a cluster a missing setting is an
    error, because a machine-local folder would not survive losing that machine.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs "
            "that write tables"
        )
    folder = tempfile.mkdtemp(prefix="timeslice-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root; jobs never write into their own inputs."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return the stored table read back."""
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used where one intermediate result feeds several consumers: they read the table
    instead of recomputing its plan, and the lineage is cut, so a lost executor costs a
    re-read rather than a recomputation.  (An eager ``checkpoint()`` would run the plan
    twice unless cached.)
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
