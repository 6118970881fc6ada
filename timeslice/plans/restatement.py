"""Reports as they were published, set against what is known today.

Updates reach the production line late.  A report of a past hour was made from the updates
that had arrived by then; made again today, it also counts those that came afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeslice.functions.scalars import counter_to_long
from timeslice.plans.production import VERSIONS_CTE
from timeslice.sources.tables import read_table
from timeslice.spec import ntz

# Reports are made at each full hour, from the first to the last hour after this midnight.
REPORT_DAY, FIRST_HOUR, LAST_HOUR = "2025-10-05", 1, 31 * 24


def _hour_after(t: Column) -> Column:
    """The number of the first full hour later than ``t``."""
    return F.datediff(t, F.lit(REPORT_DAY).cast("date")) * 24 + F.hour(t) + 1


def restated_station_load(spark: SparkSession, folder: str) -> DataFrame:
    """Items in process per station at each full hour, as known then and as known today.

    An update counts from the first report that it could be part of: by today's knowledge
    the first one at or after its own time, by the knowledge of the hour also after its
    arrival.  Only the latest update of each item and report is kept before rows are dealt
    by item, so an item has no more rows than there are reports, however often it changes.
    """
    due = lambda t: _hour_after(t - F.expr("interval 1 microsecond"))
    state = lambda t, seq, change_id, value: F.struct(t.alias("t"), seq.alias("seq"), change_id.alias("change_id"), F.col(value).alias("value"))
    none = F.lit(None).cast("bigint")

    line = read_table(spark, folder, "production_line").withColumn("status", counter_to_long("production_status_id"))
    loaded = line.select(
        "production_id",
        F.lit(True).alias("loaded"),
        F.array(due(F.col("valid_from")), due(F.col("valid_from"))).alias("hours"),
        state(F.col("valid_from"), none, none, "status").alias("status"),
        state(F.col("valid_from"), none, none, "production_station_id").alias("station"),
    )
    changes = read_table(spark, folder, "production_changes").withColumn("status", counter_to_long("production_status_id"))
    order = [F.col(c) for c in ("change_ts", "seq", "change_id")]
    updates = changes.select(
        "production_id",
        F.lit(False).alias("loaded"),
        F.array(F.greatest(due(F.col("change_ts")), _hour_after(F.col("ingested_at"))), due(F.col("change_ts"))).alias("hours"),
        state(*order, "status").alias("status"),
        F.when(F.col("production_station_id").isNotNull(), state(*order, "production_station_id")).alias("station"),
    )
    reports = loaded.unionByName(updates).select("production_id", "loaded", "status", "station", F.posexplode("hours").alias("today", "hour"))
    latest = [F.max(c).alias(c) for c in ("loaded", "status", "station")]
    hourly = reports.where(F.col("hour") <= LAST_HOUR).groupBy("production_id", "today", F.greatest("hour", F.lit(FIRST_HOUR)).alias("hour")).agg(*latest)

    # Updates older than the loaded row never win against it; items that were not loaded yet don't count.
    item = Window.partitionBy("production_id", "today").orderBy("hour")
    known = hourly.select("today", "hour", F.lead("hour").over(item).alias("until"), *[F.max(c).over(item).alias(c) for c in ("loaded", "status", "station")])
    busy = known.where(F.col("loaded") & (F.col("status.value") > 0)).withColumn("production_station_id", F.col("station.value"))
    moves = F.array(F.struct("hour", F.lit(1).alias("n")), F.struct(F.col("until").alias("hour"), F.lit(-1).alias("n")))
    moved = busy.select("production_station_id", "today", F.inline(moves)).where("hour is not null").groupBy("production_station_id", "hour")
    load = lambda today: F.sum(F.when(F.col("today") == today, F.col("n")).otherwise(0))
    names = ["published_items", "restated_items"]
    moved = moved.agg(*[load(today).alias(name) for today, name in enumerate(names)])

    station = Window.partitionBy("production_station_id").orderBy("hour")
    loads = moved.select("production_station_id", "hour", F.lead("hour", 1, LAST_HOUR + 1).over(station).alias("until"), *[F.sum(name).over(station).alias(name) for name in names])
    each = loads.where("published_items > 0 or restated_items > 0").withColumn("hour", F.explode(F.sequence("hour", F.col("until") - 1)))
    return each.select((ntz(f"{REPORT_DAY} 00:00:00") + F.make_dt_interval(hours="hour")).alias("as_of"), "production_station_id", *names)


# ------------------------------------------------------------------ reference SQL
RESTATED_STATION_LOAD_SQL = VERSIONS_CTE + f""",
hours AS (SELECT TIMESTAMP '{REPORT_DAY}' + h * INTERVAL 1 HOUR AS m FROM range({FIRST_HOUR}, {LAST_HOUR} + 1) r(h)),
known AS (
  SELECT m, production_id, arg_max(status, (t, kind, seq, change_id)) AS status,
    arg_max(station, (t, kind, seq, change_id)) FILTER (station IS NOT NULL) AS station
  FROM hours JOIN (
    SELECT production_id, t, kind, coalesce(ev.seq, 0) AS seq, coalesce(ev.change_id, 0) AS change_id, status, station, c.ingested_at
    FROM ev LEFT JOIN ch c USING (production_id, change_id)) e ON t <= m AND (kind = 0 OR ingested_at < m)
  GROUP BY m, production_id),
both_ AS (
  SELECT m, station, 1 AS published, 0 AS restated FROM known WHERE status > 0
  UNION ALL SELECT m, production_station_id, 0, 1 FROM hours JOIN versions ON valid_from <= m AND m < valid_to WHERE production_status_id > 0)
SELECT m AS as_of, station AS production_station_id, sum(published)::BIGINT AS published_items, sum(restated)::BIGINT AS restated_items
FROM both_ GROUP BY m, station"""
