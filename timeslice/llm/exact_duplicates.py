"""Exact duplicates by merging sorted runs of text digests in rounds.

Every text is reduced to its SHA-256 digest and byte length once; only these small rows
are shuffled.  They are dealt over runs by document id.  A run is sorted by digest and has
one entry per text: the document that stays and the number of copies.  It is cut into
slices at fixed digests, each small enough for one array.  In each round eight neighbouring
runs are merged into one, slice by slice: the merge walks the eight sorted arrays side by
side and joins entries of equal digest and length.  After the last round a single run is
left.  A text that makes up a third of all documents is one entry per run from the start.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import merge
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeslice.sources.tables import materialize

RUNS, FAN_IN = 512, 8
# Documents for each slice of the digests; a merge holds no more entries than that, give or take.
SLICE_ROWS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _merge_runs(stays: Callable) -> Callable[[pa.Table], pa.Table]:
    """Merge the sorted arrays ``entries`` of one slice; equal texts become one entry."""
    text = itemgetter("digest", "bytes")

    def merged(runs: pa.Table) -> pa.Table:
        entries: list[dict] = []
        for entry in merge(*runs["entries"].to_pylist(), key=text):
            if entries and text(entries[-1]) == text(entry):
                same = entries[-1]
                same["keep_id"] = stays(same["keep_id"], entry["keep_id"])
                same["copies"] += entry["copies"]
            else:
                entries.append(entry)
        return runs.slice(0, 1).set_column(2, runs.schema.field("entries"), pa.array([entries], runs.schema.field("entries").type))

    return merged


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """Per row: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; NULL counts as empty.
    ``keep`` says which id of a group stays, ``smallest`` or ``largest``.  Rows that repeat
    an id are counted as copies.  Rows with a NULL id are left out.  Other columns are not
    read.  An empty table gives an empty result.
    """
    least_or_most, stays = {"smallest": (F.min, min), "largest": (F.max, max)}[keep]
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), UPPER, LOWER)
    digests = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), text.alias("text"))
    digests = materialize(digests.select("id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("bytes")), "digests")

    # Slices follow the order of the digests, by their first four bytes.
    slices = digests.count() // SLICE_ROWS + 1
    place = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint")
    rows = digests.withColumns({"run": F.pmod(F.xxhash64("id"), F.lit(RUNS)), "slice": F.shiftright(place * slices, 32)})
    first = rows.repartition("run", "slice").groupBy("run", "slice", "digest", "bytes").agg(least_or_most("id").alias("keep_id"), F.count("*").alias("copies"))
    runs = first.groupBy("run", "slice").agg(F.array_sort(F.collect_list(F.struct("digest", "bytes", "keep_id", "copies"))).alias("entries"))
    left = RUNS
    while left > 1:
        runs, left = runs.withColumn("run", F.floor(F.col("run") / FAN_IN)).groupBy("run", "slice").applyInArrow(_merge_runs(stays), runs.schema), -(-left // FAN_IN)

    # The answer goes back as it came: to each run's entry, then to the run's rows.
    whole = runs.select(F.inline("entries")).withColumnRenamed("copies", "group_size")
    answers = first.select("run", "slice", "digest", "bytes").join(whole, ["digest", "bytes"])
    return rows.join(answers, ["run", "slice", "digest", "bytes"]).select(
        "id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
