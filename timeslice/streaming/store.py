"""Tables written by streaming jobs, one partition per micro-batch.

Every output of batch ``n`` goes to partition ``batch_id=n`` of its table and is
written with dynamic partition overwrite, so a batch that is retried after a failure
replaces exactly its own earlier attempt.  State read while processing batch ``n``
comes only from partitions ``< n`` (pruned at the scan), so a retry sees the same
state as the first attempt.  Together with the stream checkpoint this gives
exactly-once results across stops and restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from timeslice.sources.tables import materialize
from timeslice.streaming.compaction import newest_snapshots

BATCH = "batch_id"
STATE = "state"
# After this many batches the newest states are folded into one table.
FOLD_EVERY = 8


class BatchStore:
    """Named tables under one folder, each partitioned by ``batch_id``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Replace batch ``batch_id`` of table ``name`` with ``df``.

        Rows are also partitioned by their ``kind`` column when they have one, so readers
        of one kind (state, processed ids) skip the files of the others.
        """
        parts = [BATCH] + (["kind"] if "kind" in df.columns else [])
        (
            df.withColumn(BATCH, F.lit(batch_id).cast("int"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.path(name))
        )

    def exists(self, name: str) -> bool:
        """Whether the table has been written at least once (a restart finds it)."""
        try:
            self.spark.read.parquet(self.path(name))
            return True
        except AnalysisException:
            return False

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table so that reads before the first batch succeed."""
        self.write(self.spark.createDataFrame([], schema), name, -1)

    def read(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        fields = [f for f in schema.fields if f.name != "kind"]
        parts = [StructField(BATCH, IntegerType())]
        if "kind" in schema.names:
            parts.append(schema["kind"])
        df = self.spark.read.schema(StructType(fields + parts)).parquet(self.path(name))
        df = df.select(*schema.names, BATCH)
        if before is not None:
            df = df.where(F.col(BATCH) < before)
        return df

    def states(self, name: str, schema: StructType, key: str, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The newest row of kind ``state`` of each key, of ``keys`` only if given.

        With ``before``, states of that batch and later ones are ignored, and those folded
        before it are not read batch by batch.
        """
        rows = self.read(name, schema, before).where(F.col("kind") == STATE)
        folded = -1 if before is None else before // FOLD_EVERY * FOLD_EVERY - 1
        if folded >= 0:
            older = self.spark.read.schema(rows.schema).parquet(self._fold(name, folded))
            rows = older.unionByName(rows.where(F.col(BATCH) > folded))
        return newest_snapshots(rows if keys is None else rows.join(keys, key, "left_semi"), key)

    def fold(self, name: str, schema: StructType, key: str, batch_id: int) -> None:
        """Store the newest states after ``batch_id`` if enough batches have passed; a retry replaces them."""
        if (batch_id + 1) % FOLD_EVERY == 0:
            newest = self.states(name, schema, key, before=batch_id).unionByName(self.read(name, schema).where((F.col("kind") == STATE) & (F.col(BATCH) == batch_id)))
            newest_snapshots(newest, key).write.mode("overwrite").parquet(self._fold(name, batch_id))

    def _fold(self, name: str, batch_id: int) -> str:
        return f"{self.path(name)}-folded/{batch_id}"

    def run(self, changes: DataFrame, id_column: str, handler) -> None:
        """Send every distinct change that is available through ``handler`` and stop; restartable.

        Batches are stored before they are handled, so that Spark's keyed state of known ids
        is read once for each.
        """
        query = (
            changes.dropDuplicates([id_column])
            .writeStream.foreachBatch(lambda batch, batch_id: handler(materialize(batch, "changes"), batch_id))
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
