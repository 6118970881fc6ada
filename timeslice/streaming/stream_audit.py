"""What late changes cost: refused changes and the periods in which streamed history differs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.operators.joins import sized_broadcast
from timeslice.operators.scan import Next, Prev, keyed_scan, with_buckets
from timeslice.plans.production import production_versions
from timeslice.sources.tables import materialize, read_table
from timeslice.spec import open_end
from timeslice.streaming import customer_stream, production_stream


def overtaken(changes: DataFrame, rejects: DataFrame, log: str, key: str) -> DataFrame:
    """Each late change of a log with the accepted change that overtook it.

    Accepted changes of a key have ascending times in arrival order, so the first to arrive
    with a later time is also the next one by time.  ``changes`` may hold redelivered copies.
    """
    refused = rejects.select("change_id", F.when(F.startswith("reason", F.lit("late")), True).otherwise(False).alias("late"))
    rows = changes.join(sized_broadcast(refused), "change_id", "left").where("late is null or late")
    rows = rows.select(F.lit(log).alias("log"), F.col(key).alias("key"), "change_id", "change_ts", "ingested_at", F.coalesce("late", F.lit(False)).alias("late"))
    rows, bucket = with_buckets(rows, ["key"], "change_ts", "adaptive", stats=changes.withColumnRenamed(key, "key"))
    accepted = F.when(~F.col("late"), F.struct("change_id", "change_ts", "ingested_at"))
    rows = keyed_scan(rows, ["key"], ["change_ts", "late", "ingested_at", "change_id"], [Next("by", accepted, skip_nulls=True)], bucket)
    return rows.where("late").dropDuplicates(["change_id"]).select(
        "log", "key", "change_id", "change_ts", "ingested_at",
        F.col("by.change_id").alias("overtaken_by"), F.col("by.change_ts").alias("overtaken_by_ts"), F.col("by.ingested_at").alias("overtaken_by_ingested_at"),
    )


def late_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of both logs that the streaming jobs refuse as late, with what overtook them."""
    production = production_stream.stored_rejects(production_stream.run_on_tables(spark, folder, "late_production_changes"))
    customers = customer_stream.rejected_changes(customer_stream.run_on_tables(spark, folder, "late_customer_changes"))
    return overtaken(read_table(spark, folder, "production_changes"), production, "production", "production_id").unionByName(
        overtaken(read_table(spark, folder, "cust_changes"), customers, "customer", "c_custkey")
    )


def version_differences(streamed: DataFrame, replayed: DataFrame) -> DataFrame:
    """Periods in which two histories of the same items differ in status or station.

    Both sides' versions are put in one order of time; at each start the values of the
    other side still hold.  So an item with very many versions needs no join of versions.
    """
    live = lambda versions, side: versions.where("valid_from < valid_to").select(
        "production_id", F.lit(side).alias("side"), "valid_from", F.struct(F.col("production_status_id").alias("status"), F.col("production_station_id").alias("station")).alias("state")
    )
    starts = materialize(live(streamed, 0).unionByName(live(replayed, 1)), "version_starts")
    rows, bucket = with_buckets(starts, ["production_id"], "valid_from", "adaptive")
    scans = [
        Prev("streamed", F.when(F.col("side") == 0, F.col("state")), inclusive=True),
        Prev("replayed", F.when(F.col("side") == 1, F.col("state")), inclusive=True),
        Next("next_start", F.col("valid_from")),
    ]
    rows = keyed_scan(rows, ["production_id"], ["valid_from", "side"], scans, bucket).withColumn("differs_to", F.coalesce("next_start", open_end()))
    both = F.col("streamed").isNotNull() & F.col("replayed").isNotNull()
    return rows.where(both & (F.col("valid_from") < F.col("differs_to")) & ~F.col("streamed").eqNullSafe(F.col("replayed"))).select(
        "production_id", F.col("valid_from").alias("differs_from"), "differs_to",
        F.col("streamed.status").alias("streamed_status"), F.col("streamed.station").alias("streamed_station"),
        F.col("replayed.status").alias("replayed_status"), F.col("replayed.station").alias("replayed_station"),
    )


def stream_history_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which the streamed production history differs from a full replay of the log."""
    streamed = production_stream.production_change_stream(spark, folder)
    return version_differences(streamed, production_versions(spark, folder, materialize=False)[0])
