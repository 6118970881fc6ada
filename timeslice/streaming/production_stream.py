"""Keeping the versioned production line current from a stream of status updates.

Updates arrive in order of ``(ingested_at, change_id)``.  An update is accepted when
its item exists, it is not stamped before the item's load, and it is not stamped before
any earlier-arriving accepted update of the item.  Accepted updates therefore have
non-decreasing times in arrival order and apply in that order.

Items are never deleted, so acceptance needs no loop: an update is accepted exactly
when its time is at least the largest time among the item's earlier-arriving eligible
updates (a rejected update never exceeds that maximum) and the item's stored latest
accepted time.  Each micro-batch is therefore two ordered scans per item
(:func:`timeslice.operators.scan.keyed_scan`, spread over time buckets of arrival) and
joins with the stored state of the items it touches; no Python runs in the executors.

All outputs of a batch (state snapshots, closed versions, rejects) go
to one partition of one table with dynamic overwrite (see :mod:`.store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.functions.scalars import counter_to_long
from timeslice.operators.scan import Next, Position, Prev, RunningMax, keyed_scan, with_buckets
from timeslice.sources.tables import materialize, new_run_folder, read_table
from timeslice.spec import open_end
from timeslice.streaming.arrow import flat_schema
from timeslice.streaming.customer_stream import change_source
from timeslice.streaming.store import BATCH, BatchStore

CHANGES_SCHEMA = flat_schema(
    "change_id bigint, production_id bigint, change_ts timestamp_ntz, seq bigint,"
    " production_status_id binary, production_station_id bigint, worker string, ingested_at timestamp_ntz"
)

OUTPUT_SCHEMA = flat_schema(
    "kind string, production_id bigint, version_no bigint, production_date date,"
    " production_station_id bigint, production_employee_id bigint, production_status_id bigint,"
    " valid_from timestamp_ntz, valid_to timestamp_ntz, last_ts timestamp_ntz, load_from timestamp_ntz,"
    " change_id bigint, change_ts timestamp_ntz, seq bigint, raw_status binary, raw_station bigint,"
    " worker string, ingested_at timestamp_ntz, reason string"
)
STATE, HISTORY, REJECT = "state", "history", "reject"
# What a batch needs of an item's stored state.
STATE_COLUMNS = [
    "version_no",
    "production_date",
    "production_station_id",
    "production_employee_id",
    "production_status_id",
    "valid_from",
    "last_ts",
    "load_from",
]
VERSION_COLUMNS = [
    "production_id",
    "version_no",
    "origin",
    "production_date",
    "production_station_id",
    "production_employee_id",
    "production_status_id",
    "valid_from",
    "valid_to",
]


def _out(df: DataFrame, kind: str, **cols) -> DataFrame:
    """Project ``df`` onto the output schema; unnamed columns are NULL."""
    exprs = []
    for f in OUTPUT_SCHEMA.fields:
        if f.name == "kind":
            exprs.append(F.lit(kind).alias("kind"))
        elif f.name in cols:
            exprs.append(cols[f.name].cast(f.dataType).alias(f.name))
        else:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*exprs)


def _row(kind: str, **cols) -> F.Column:
    """One output row as a struct of the output schema; unnamed fields are NULL."""
    fields = []
    for f in OUTPUT_SCHEMA.fields:
        if f.name == "kind":
            value = F.lit(kind)
        else:
            value = cols[f.name].cast(f.dataType) if f.name in cols else F.lit(None).cast(f.dataType)
        fields.append(value.alias(f.name))
    return F.struct(*fields)


class ProductionVersioner:
    """``foreachBatch`` handler applying status-update batches to the stored line."""

    def __init__(self, store: BatchStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch.sparkSession, self.store.root)
        # Updates are shuffled once, by item and, for items with very many, by time as well.  Each
        # such part of an item then meets a copy of the item's state, by a hash join because the
        # states of a task are few and its updates need no sort for it.
        updates, parts = with_buckets(batch, ["production_id"], "ingested_at", "adaptive")
        part = parts.columns(["production_id"])
        touched = updates.select(*part).distinct()
        state = store.states("output", OUTPUT_SCHEMA, "production_id", before=batch_id, keys=touched).drop(BATCH)
        st = state.select(
            "production_id",
            *[F.col(c).alias(f"s_{c}") for c in STATE_COLUMNS],
        )
        if parts.bucket is not None:
            st = materialize(st.join(touched, "production_id"), "item-states")
        j = parts.deal(updates, ["production_id"]).join(st.hint("shuffle_hash"), part, "left")
        pre = F.when(F.col("s_load_from").isNull(), F.lit("unknown item")).when(
            F.col("change_ts") < F.col("s_load_from"), F.lit("before load")
        )
        j = j.withColumn("__pre", pre)

        # Scan 1: the largest time among the item's earlier-arriving eligible updates.
        order = ["ingested_at", "change_id"]
        eligible_ts = F.when(F.col("__pre").isNull(), F.col("change_ts"))
        j = keyed_scan(j, ["production_id"], order, [RunningMax("__prior_max", eligible_ts)], parts, dealt=True)
        bound = F.greatest(F.col("__prior_max"), F.col("s_last_ts"))
        late = F.col("__pre").isNull() & F.coalesce(F.col("change_ts") < bound, F.lit(False))
        j = j.withColumn("__reason", F.coalesce(F.col("__pre"), F.when(late, F.lit("late"))))

        # Scan 2, over the same rows: number, carried station and end of accepted versions.
        ok = F.col("__reason").isNull()
        j = keyed_scan(
            j,
            ["production_id"],
            order,
            [
                Position("__n", ok),
                Prev("__station", F.when(ok, F.col("production_station_id")), inclusive=True),
                Next("__next", F.when(ok, F.col("change_ts")), skip_nulls=True),
            ],
            parts,
            dealt=True,
        )

        version = dict(
            production_id=F.col("production_id"),
            version_no=F.col("s_version_no") + F.col("__n"),
            production_date=F.col("s_production_date"),
            production_station_id=F.coalesce(F.col("__station"), F.col("s_production_station_id")),
            production_employee_id=F.col("s_production_employee_id"),
            production_status_id=counter_to_long("production_status_id"),
            valid_from=F.col("change_ts"),
        )
        closed_new = _row(HISTORY, **version, valid_to=F.col("__next"))
        new_state = _row(STATE, **version, last_ts=F.col("change_ts"), load_from=F.col("s_load_from"))
        closed_old = _row(
            HISTORY,
            production_id=F.col("production_id"),
            version_no=F.col("s_version_no"),
            production_date=F.col("s_production_date"),
            production_station_id=F.col("s_production_station_id"),
            production_employee_id=F.col("s_production_employee_id"),
            production_status_id=F.col("s_production_status_id"),
            valid_from=F.col("s_valid_from"),
            valid_to=F.col("change_ts"),
        )
        reject = _row(
            REJECT,
            change_id=F.col("change_id"),
            production_id=F.col("production_id"),
            change_ts=F.col("change_ts"),
            seq=F.col("seq"),
            raw_status=F.col("production_status_id"),
            raw_station=F.col("production_station_id"),
            worker=F.col("worker"),
            ingested_at=F.col("ingested_at"),
            reason=F.col("__reason"),
        )
        # Every change yields its output rows in one projection: no branch recomputes the scans.
        rows = F.array(
            F.when(ok & F.col("__next").isNotNull(), closed_new),
            F.when(ok & F.col("__next").isNull(), new_state),
            F.when(ok & (F.col("__n") == 1), closed_old),
            F.when(~ok, reject),
        )
        out = j.select(F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("r")).select("r.*")
        store.write(out, "output", batch_id)
        store.fold("output", OUTPUT_SCHEMA, "production_id", batch_id)


def start_store(spark: SparkSession, root: str, line: DataFrame) -> BatchStore:
    """Create the store with every item's loaded row as version 0 (batch -1), once."""
    store = BatchStore(spark, root)
    if store.exists("output"):
        return store
    base = _out(
        line,
        STATE,
        production_id=F.col("production_id"),
        version_no=F.lit(0),
        production_date=F.col("production_date"),
        production_station_id=F.col("production_station_id"),
        production_employee_id=F.col("production_employee_id"),
        production_status_id=counter_to_long("production_status_id"),
        valid_from=F.col("valid_from"),
        load_from=F.col("valid_from"),
    )
    store.write(base, "output", -1)
    return store


def run_production_stream(spark: SparkSession, changes: DataFrame, line: DataFrame, root: str) -> BatchStore:
    """Process every available update into the store at ``root`` and stop; restartable."""
    store = start_store(spark, root, line)
    store.run(changes, "change_id", ProductionVersioner(store))
    return store


def stored_versions(store: BatchStore) -> DataFrame:
    """Every stored version: the latest state of each item plus closed versions."""
    output = store.read("output", OUTPUT_SCHEMA)
    current = store.states("output", OUTPUT_SCHEMA, "production_id").withColumn("origin", F.lit("current")).withColumn("valid_to", open_end())
    history = output.where(F.col("kind") == HISTORY).withColumn("origin", F.lit("history"))
    return current.select(*VERSION_COLUMNS).unionByName(history.select(*VERSION_COLUMNS))


def stored_rejects(store: BatchStore) -> DataFrame:
    output = store.read("output", OUTPUT_SCHEMA)
    return output.where(F.col("kind") == REJECT).select(
        "change_id",
        "production_id",
        "change_ts",
        "seq",
        F.col("raw_status").alias("production_status_id"),
        F.col("raw_station").alias("production_station_id"),
        "worker",
        "ingested_at",
        "reason",
    )


def run_on_tables(spark: SparkSession, folder: str, label: str) -> BatchStore:
    """Run the whole stored log through the stream into a new store."""
    line = read_table(spark, folder, "production_line")
    source = change_source(spark, folder, "production_changes", CHANGES_SCHEMA)
    return run_production_stream(spark, source, line, new_run_folder(spark, label))


def production_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Version the production line from ``production_changes`` read as a stream."""
    return stored_versions(run_on_tables(spark, folder, "production_change_stream"))


def production_stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The updates the streaming job refuses, with the reason for each."""
    return stored_rejects(run_on_tables(spark, folder, "production_stream_rejects"))
