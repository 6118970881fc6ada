"""Ingesting exported event logs as they arrive into the shredded event table.

Each micro-batch drops logs seen before (the same ``log_id`` in this or an earlier
batch), shreds the rest with :func:`timeslice.sources.xevents.shred_logs`, and writes
events, quarantined documents and processed ids as one partition of one table (see
:mod:`.store`).  A stop and restart from the checkpoint neither loses nor repeats a log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from timeslice.sources.tables import new_run_folder
from timeslice.sources.xevents import shred_logs
from timeslice.streaming.arrow import flat_schema
from timeslice.streaming.customer_stream import change_source
from timeslice.streaming.store import BatchStore

LOGS_SCHEMA = flat_schema(
    "log_id bigint, session_name string, target_name string, captured_at timestamp_ntz, target_data string"
)

OUTPUT_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("log_id", LongType()),
        StructField("event_seq", IntegerType()),
        StructField("session_name", StringType()),
        StructField("event_name", StringType()),
        StructField("event_ts", TimestampNTZType()),
        StructField(
            "data",
            ArrayType(
                StructType(
                    [
                        StructField("name", StringType()),
                        StructField("value", StringType()),
                        StructField("text", StringType()),
                    ]
                )
            ),
        ),
        StructField(
            "action",
            ArrayType(StructType([StructField("name", StringType()), StructField("value", StringType())])),
        ),
        StructField("reason", StringType()),
    ]
)
EVENT_COLUMNS = ["log_id", "event_seq", "session_name", "event_name", "event_ts", "data", "action"]
EVENT, QUARANTINE, SEEN = "event", "quarantine", "seen"


def _out(df: DataFrame, kind: str) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in OUTPUT_SCHEMA.fields[1:]
        ],
    )


class LogIngester:
    """``foreachBatch`` handler shredding each new log once."""

    def __init__(self, store: BatchStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch.sparkSession, self.store.root)
        seen = store.read("output", OUTPUT_SCHEMA, before=batch_id).where(F.col("kind") == SEEN).select("log_id")
        logs = batch.dropDuplicates(["log_id"]).join(seen, "log_id", "left_anti")
        events, quarantine = shred_logs(logs, ["log_id", "session_name"])
        out = (
            _out(events, EVENT)
            .unionByName(_out(quarantine, QUARANTINE))
            .unionByName(_out(logs.select("log_id"), SEEN))
        )
        store.write(out, "output", batch_id)


def run_log_stream(spark: SparkSession, logs: DataFrame, root: str) -> BatchStore:
    """Ingest every available log into the store at ``root`` and stop; restartable."""
    store = BatchStore(spark, root)
    if not store.exists("output"):
        store.create("output", OUTPUT_SCHEMA)
    query = (
        logs.writeStream.foreachBatch(LogIngester(store))
        .option("checkpointLocation", store.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def stored_events(store: BatchStore) -> DataFrame:
    return store.read("output", OUTPUT_SCHEMA).where(F.col("kind") == EVENT).select(*EVENT_COLUMNS)


def stored_quarantine(store: BatchStore) -> DataFrame:
    return store.read("output", OUTPUT_SCHEMA).where(F.col("kind") == QUARANTINE).select("log_id", "reason")


def xevent_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Shredded events of every log in ``xevent_logs`` read as a stream, once per log."""
    source = change_source(spark, folder, "xevent_logs", LOGS_SCHEMA)
    return stored_events(run_log_stream(spark, source, new_run_folder(spark, "xevent_stream_ingest")))
