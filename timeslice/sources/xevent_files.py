"""Event logs read from XML files of any size.

A file is read as text that is cut after each ``</event>``, so Spark splits large files
between tasks and no task holds more than one event's text.  Each piece is completed to a
small document of its own and parsed like an exported log.  A file counts only if its first
piece opens the root, its last one closes it, and every piece is well-formed: a fault near
the end also discards the events before it.  Comments and CDATA sections that hold event
tags or the root's tags make a file count as faulty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.operators.joins import sized_broadcast
from timeslice.sources.tables import materialize
from timeslice.sources.xevents import OPENS_ROOT, ROOT, malformed, parse_logs, shred

CLOSED_AT_ONCE = rf"{OPENS_ROOT}[^<>]*/>"
CLOSES_ROOT = rf"(?s)</{ROOT}\s*>(?:\s|<\?.*?\?>|<!--.*?-->)*\z"


def read_event_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(events, faulty files) of all files under ``path``.

    Events have ``file_path``, ``event_name``, ``event_ts``, ``data`` and ``action``; those of
    a file are in no order.  Faulty files have ``file_path`` and ``reason``.
    """
    pieces = spark.read.option("lineSep", "</event>").option("recursiveFileLookup", True).text(path)
    text = F.regexp_replace("value", "^﻿", "")
    alone, opens = text.rlike(CLOSED_AT_ONCE), text.rlike(OPENS_ROOT)
    pieces = pieces.select(
        F.col("_metadata.file_path").alias("file_path"), text.alias("text"), opens.alias("opens"), (alone | text.rlike(CLOSES_ROOT)).alias("closes"),
        (F.regexp_count(text, F.lit(rf"</?{ROOT}[\s/>]")) + alone.cast("int")).alias("root_tags"),
    )
    whole = F.concat(F.when(F.col("opens"), "").otherwise(f"<{ROOT}>"), "text", F.when(F.col("closes"), "").otherwise(f"</event></{ROOT}>"))
    parsed = parse_logs(pieces.withColumn("text", whole), "text")
    sound = ~malformed(parsed) & (F.col("root_tags") == F.col("opens").cast("int") + F.col("closes").cast("int"))
    stored = materialize(parsed.select("file_path", "opens", "closes", sound.alias("sound"), "__events"), "event-files")

    files = stored.groupBy("file_path").agg(*(F.sum(F.col(c).cast("int")).alias(c) for c in ("opens", "closes")), F.min("sound").alias("sound"))
    faulty = files.where(~F.col("sound") | (F.col("opens") != 1) | (F.col("closes") != 1))
    reason = F.when(F.col("opens") == 0, f"no {ROOT} root").otherwise("not well-formed XML")
    faulty = materialize(faulty.select("file_path", reason.alias("reason")), "faulty-files")
    events = shred(stored.join(sized_broadcast(faulty), "file_path", "left_anti"), ["file_path"])
    return events.drop("event_seq"), faulty
