"""Keeping the versioned customer table current from a stream of changes.

Changes arrive in order of ``(ingested_at, change_id)``.  Each distinct change is
applied once, per key in arrival order, with the rules of the batch replay (see
:func:`timeslice.operators.changes.apply_changes`) plus one more: a change stamped
before the latest change already accepted for its key is rejected, so history is
never rewritten.

Every micro-batch:

1. leaves out redelivered changes, also those of earlier batches (see :mod:`.store`);
2. reads the stored state of the keys it touches (current image, start, latest
   accepted time, latest history end);
3. replays each key's changes in arrival order.  The acceptance of a change depends on
   the outcome of the key's earlier changes (a rejected update does not move the
   "latest accepted" time), so this step is a short per-key loop in an Arrow function,
   after Spark has shuffled the batch by a hash bucket of the key (one Python call per
   bucket, each looping over its keys);
4. writes new state snapshots, closed versions, and rejects as one
   partition of one table, with dynamic overwrite (see :mod:`.store`).

The work per batch and key is bounded by the micro-batch size, which the source's
``maxFilesPerTrigger`` / ``maxBytesPerTrigger`` options control.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timeslice.operators.load import split_load
from timeslice.plans.common import customer_current
from timeslice.sources.tables import new_run_folder
from timeslice.spec import CUSTOMER_COLUMNS, CUSTOMER_PAYLOAD, CUSTOMERS, open_end
from timeslice.streaming.arrow import arrow_schema, flat_schema
from timeslice.streaming.key_replay import key_replayer
from timeslice.streaming.store import BATCH, BatchStore

CHANGES_SCHEMA = flat_schema(
    "change_id bigint, c_custkey bigint, op string, change_ts timestamp_ntz, seq int, changed_by string,"
    " c_mktsegment string, c_nationkey int, c_name string, c_address string, c_phone string,"
    " c_email string, c_acctbal decimal(19,4), c_comment string, db_role string, ingested_at timestamp_ntz"
)

OUTPUT_SCHEMA = flat_schema(
    "kind string, c_custkey bigint, c_mktsegment string, c_nationkey int, c_name string,"
    " c_address string, c_phone string, c_email string, c_acctbal decimal(19,4), c_comment string,"
    " db_role string, c_valid_from timestamp_ntz, c_valid_to timestamp_ntz, alive boolean,"
    " last_ts timestamp_ntz, hist_end timestamp_ntz, change_id bigint, op string,"
    " change_ts timestamp_ntz, seq int, changed_by string, ingested_at timestamp_ntz, reason string"
)
STATE, HISTORY, REJECT = "state", "history", "reject"


class CustomerVersioner:
    """``foreachBatch`` handler that applies change batches to the stored customer table."""

    def __init__(self, store: BatchStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = BatchStore(spark, self.store.root)
        keys = batch.select("c_custkey").distinct()
        state = store.states("output", OUTPUT_SCHEMA, "c_custkey", before=batch_id, keys=keys).drop(BATCH)
        replay = key_replayer(CHANGES_SCHEMA.names, CUSTOMER_PAYLOAD, arrow_schema(OUTPUT_SCHEMA))
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucket = F.pmod(F.xxhash64("c_custkey"), F.lit(buckets))
        out = (
            batch.withColumn("__bucket", bucket)
            .groupBy("__bucket")
            .cogroup(state.withColumn("__bucket", bucket).groupBy("__bucket"))
            .applyInArrow(replay, OUTPUT_SCHEMA)
        )
        store.write(out, "output", batch_id)
        store.fold("output", OUTPUT_SCHEMA, "c_custkey", batch_id)


def start_store(spark: SparkSession, root: str, initial_current: DataFrame) -> BatchStore:
    """Create the store with the initial current rows as batch -1 (once per store)."""
    store = BatchStore(spark, root)
    if not store.exists("output"):
        base = initial_current.select(
            F.lit(STATE).alias("kind"),
            *CUSTOMER_COLUMNS[:-1],
            F.lit(None).cast("timestamp_ntz").alias("c_valid_to"),
            F.lit(True).alias("alive"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in OUTPUT_SCHEMA.fields[14:]],
        )
        store.write(base.select(*OUTPUT_SCHEMA.names), "output", -1)
    return store


def change_source(spark: SparkSession, folder: str, table: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A change log read as a stream of Parquet files with a fixed schema.

    The table may be a single file or a folder of part files.  A path with a pattern is
    listed either way, whereas a plain path must be a folder.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(f"{folder.rstrip('/')}/{table}.parque[t]")


def run_customer_stream(
    spark: SparkSession,
    changes: DataFrame,
    initial_current: DataFrame,
    root: str,
) -> BatchStore:
    """Process every available change into the store at ``root`` and stop.

    A later call with the same ``root`` continues from the checkpoint.
    """
    store = start_store(spark, root, initial_current)
    store.run(changes, "change_id", CustomerVersioner(store))
    return store


def stored_rows(store: BatchStore) -> DataFrame:
    """Every stored row of the versioned table: latest live state per key, plus history."""
    output = store.read("output", OUTPUT_SCHEMA)
    current = store.states("output", OUTPUT_SCHEMA, "c_custkey").where(F.col("alive")).select(
        F.lit("current").alias("origin"), *CUSTOMER_COLUMNS[:-1], open_end().alias("c_valid_to")
    )
    history = output.where(F.col("kind") == HISTORY).select(F.lit("history").alias("origin"), *CUSTOMER_COLUMNS)
    return current.unionByName(history)


def rejected_changes(store: BatchStore) -> DataFrame:
    output = store.read("output", OUTPUT_SCHEMA)
    return output.where(F.col("kind") == REJECT).select(*CHANGES_SCHEMA.names, "reason")


def run_on_tables(spark: SparkSession, folder: str, label: str) -> BatchStore:
    """Run the whole stored log through the stream into a new store with the loaded customers."""
    accepted, _ = split_load(customer_current(spark, folder), CUSTOMERS)
    return run_customer_stream(spark, change_source(spark, folder, "cust_changes", CHANGES_SCHEMA), accepted, new_run_folder(spark, label))


def customer_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Version the loaded customers from ``cust_changes`` read as a stream; stored rows at the end."""
    return stored_rows(run_on_tables(spark, folder, "customer_change_stream"))
