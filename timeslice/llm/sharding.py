"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size.  The
shards take turns, each claiming the first free slot in its order, until the table is full.
So all shards own nearly the same number of slots, and when a shard is added or removed,
few slots change hands.  A document hashes to a slot, and the slot names its shard.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537  # prime


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the position of the shard that owns it.  Depends on names, not on their order."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while free:
        for i in turns[:free]:
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            table[at[i]] = i
            free -= 1
    return table


def lookup(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``slot``, ``shard``: the filled table, of ``slots`` rows whatever the data's size."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.lit("\n".join(shards))
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select("slot", F.split(names, "\n")[F.col("owner").cast("int")].alias("shard"))


def assign_shards(docs: DataFrame, shards: list[str], id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard`` added.

    Equal ids go to the same shard.  Documents with a NULL id are placed by their text.
    Columns of ``docs`` that are named ``slot`` or ``shard`` are replaced.  No row is
    shuffled: the table of ``slots`` rows is sent to every task.
    """
    key = F.coalesce(F.when(F.col(id_column).isNotNull(), F.xxhash64(id_column)), F.xxhash64(text_column))
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(lookup(docs.sparkSession, shards, slots)), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")
