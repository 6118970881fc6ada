"""Jobs on the production line: materialising it, versioning its status updates, reports.

The production line is a keyed table whose status counter advances through a high
volume of small updates (``production_changes``).  ``production_versions`` turns the
whole update log into versions in one batch; reports over many instants read those
versions, and reports at one instant read ``production_state_at`` instead, which needs
only the updates up to that instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeslice.functions.scalars import counter_to_long, long_to_counter
from timeslice.operators.changes import apply_updates, snapshot_updates_at
from timeslice.operators.scan import Parts, partition_count
from timeslice.operators.schema import enable
from timeslice.operators.writes import update
from timeslice.plans.common import distinct_changes as _distinct_changes
from timeslice.sources.pairs import load_pair, save_pair, save_table
from timeslice.sources.tables import materialize, new_run_folder, read_table
from timeslice.spec import PRODUCTION, PRODUCTION_COLUMNS, ntz, open_end
from timeslice.table import VersionedTable

LOAD_TIME = "2025-10-05 00:00:00"
ADVANCES = ("2025-10-05 00:00:02", "2025-10-05 00:00:04")
STATION_INSTANT = "2025-10-20 12:00:00"
DIFF_FROM, DIFF_TO = "2025-10-10 00:00:00", "2025-10-20 00:00:00"
SERIES_DAYS = ("2025-10-06", "2025-11-05")
SAMPLE_SEED = 42

def update_values() -> dict:
    """How an update changes an item: the status always, the station only when given."""
    return {
        "production_status_id": (counter_to_long("production_status_id"), False),
        "production_station_id": (F.col("production_station_id"), True),
    }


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


def production_line_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """One production item per order, stored as a table: station, employee, zero status."""
    orders = read_table(spark, folder, "orders")
    line = orders.select(
        F.col("o_orderkey").alias("production_id"),
        F.to_date("o_orderdate").alias("production_date"),
        (F.col("o_custkey") % 350).alias("production_station_id"),
        F.col("o_custkey").alias("production_employee_id"),
        F.lit(bytearray(b"\x00")).alias("production_status_id"),
        ntz(LOAD_TIME).alias("valid_from"),
        open_end().alias("valid_to"),
    )
    run = new_run_folder(spark, "production_line")
    save_table(line, run)
    return spark.read.schema(line.schema).parquet(run)


def start_line_versioning(spark: SparkSession, folder: str) -> DataFrame:
    """Put the line built from orders under versioning with a new history and advance it twice.

    Each advance raises an item's status by one and moves it on by the parity of its new
    status.  Refused if an item's id is missing or repeated.  Returns every stored row.
    """
    line = production_line_materialize(spark, folder).withColumn("production_status_id", counter_to_long("production_status_id"))
    vt = enable(spark, line, None, PRODUCTION, LOAD_TIME)
    status = F.col("production_status_id") + 1
    for at in ADVANCES:
        vt = update(vt, {"production_status_id": status, "production_station_id": F.col("production_station_id") + status % 2}, None, at)
    run = new_run_folder(spark, "start_line_versioning")
    save_pair(vt, run)
    return load_pair(spark, run, line.schema, PRODUCTION).audit_trail()


def station_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """The most items in process at once at each station, and when that peak began and ended.

    Entries and exits are summed up per station and instant, then per day: a running sum
    over days gives each day's opening load, and each day of a station is scanned alone.
    """
    busy = production_versions(spark, folder)[0].where("production_status_id > 0 and valid_from < valid_to")
    moves = F.explode(F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("change")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("change"))))
    instants = busy.select("production_station_id", moves.alias("m")).groupBy("production_station_id", "m.at").agg(F.sum("m.change").alias("change"))
    instants = materialize(instants.where("change <> 0").withColumn("day", F.to_date("at")), "station_instants")

    station = F.struct("production_station_id")  # so that a missing station joins like any other
    days = instants.groupBy(station.alias("station"), "day").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("station", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("opening"))
    within = Window.partitionBy("station", "day").orderBy("at")
    loads = instants.withColumn("station", station).join(opening, ["station", "day"])
    loads = materialize(loads.select("station", "at", (F.col("opening") + F.sum("change").over(within)).alias("load")), "station_loads")

    peaks = loads.groupBy("station").agg(F.min(F.struct((-F.col("load")).alias("load"), "at")).alias("peak"))
    ends = loads.join(peaks, "station").groupBy("station", "peak").agg(F.min(F.when(F.col("at") > F.col("peak.at"), F.col("at"))).alias("peak_to"))
    return ends.select("station.production_station_id", (-F.col("peak.load")).alias("peak_items"), F.col("peak.at").alias("peak_from"), F.coalesce("peak_to", open_end()).alias("peak_to"))


def production_line(spark: SparkSession, folder: str) -> VersionedTable:
    """The stored production line with its counter decoded, as a pair with empty history."""
    line = read_table(spark, folder, "production_line").withColumn(
        "production_status_id", counter_to_long("production_status_id")
    )
    return VersionedTable(line.select(*PRODUCTION_COLUMNS), line.where(F.lit(False)), PRODUCTION)


def production_versions(spark: SparkSession, folder: str, materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Every version of every item after applying all status updates in one batch.

    Redelivered changes count once.  Returns (versions, rejected changes with reason).  A
    caller that reads the versions once need not have them stored (``materialize``).
    """
    vt = production_line(spark, folder)
    changes = read_table(spark, folder, "production_changes")
    versions, rejected = apply_updates(vt, changes, "change_ts", ["seq", "change_id"], update_values(), materialize=materialize, copies=True)
    return versions.select(*VERSION_COLUMNS), rejected


def production_change_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every status update in one batch; rejected updates are stored with a reason."""
    versions, rejected = production_versions(spark, folder)
    run = new_run_folder(spark, "production_change_apply")
    save_table(rejected, f"{run}/rejects")
    save_table(versions, f"{run}/versions", partition_by=["origin"])
    return spark.read.schema(versions.schema).parquet(f"{run}/versions").select(*VERSION_COLUMNS)


def production_state_at(spark: SparkSession, folder: str, t: str) -> DataFrame:
    """Each item's state at ``t``: its latest accepted update up to ``t`` (no full versioning)."""
    vt = production_line(spark, folder)
    changes = _distinct_changes(spark, folder, "production_changes")
    return snapshot_updates_at(vt, changes, "change_ts", ["seq", "change_id"], update_values(), t)


def station_load_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Items and average status per station as the line stood at one past instant."""
    return (
        production_state_at(spark, folder, STATION_INSTANT)
        .groupBy("production_station_id")
        .agg(F.count(F.lit(1)).alias("items"), F.avg("production_status_id").cast("double").alias("avg_status"))
    )


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Items that changed, appeared or vanished between two instants, with both states."""
    cols = ["production_id", "production_status_id", "production_station_id"]
    before = production_state_at(spark, folder, DIFF_FROM).select(*cols).toDF("production_id", "status_before", "station_before")
    after = production_state_at(spark, folder, DIFF_TO).select(*cols).toDF("production_id", "status_after", "station_after")
    j = before.join(after, "production_id", "full")
    change = (
        F.when(F.col("status_before").isNull(), F.lit("added"))
        .when(F.col("status_after").isNull(), F.lit("removed"))
        .when(
            ~F.col("status_before").eqNullSafe(F.col("status_after"))
            | ~F.col("station_before").eqNullSafe(F.col("station_after")),
            F.lit("changed"),
        )
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "production_id", "change", "status_before", "station_before", "status_after", "station_after"
    )


def field_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of status or station, with old and new value and when it happened.

    Version n is joined to version n-1 on (item, number): an equi-join on both columns,
    so an item with very many versions spreads over many partitions.
    """
    versions, _ = production_versions(spark, folder)
    cur = versions.select(
        "production_id", "version_no", "valid_from",
        F.col("production_status_id").alias("new_status"), F.col("production_station_id").alias("new_station"),
    )
    prev = versions.select(
        "production_id", (F.col("version_no") + 1).alias("version_no"),
        F.col("production_status_id").alias("old_status"), F.col("production_station_id").alias("old_station"),
    )
    keys = ["production_id", "version_no"]
    parts = Parts(count=partition_count(spark, versions.count()))
    if parts.count is not None:
        cur, prev = parts.deal(cur, keys), parts.deal(prev, keys)
    j = cur.join(prev, keys, "inner")
    fields = F.array(
        F.struct(F.lit("production_status_id").alias("column_name"), F.col("old_status").alias("old_value"), F.col("new_status").alias("new_value")),
        F.struct(F.lit("production_station_id").alias("column_name"), F.col("old_station").alias("old_value"), F.col("new_station").alias("new_value")),
    )
    return (
        j.select("production_id", "version_no", F.col("valid_from").alias("changed_at"), F.explode(fields).alias("f"))
        .where(~F.col("f.old_value").eqNullSafe(F.col("f.new_value")))
        .select("production_id", "version_no", "f.column_name", "changed_at", "f.old_value", "f.new_value")
    )


def daily_in_process_series(spark: SparkSession, folder: str) -> DataFrame:
    """Items in process (status above 0) at each midnight of the production month.

    Each in-process version is expanded to the midnights it covers inside the range, so
    the work is proportional to versions that span a midnight; days with none show 0.
    """
    versions, _ = production_versions(spark, folder)
    first, last = SERIES_DAYS
    d0, d1 = F.lit(first).cast("date"), F.lit(last).cast("date")
    start_day = F.to_date("valid_from")
    first_midnight = F.when(F.col("valid_from") == start_day.cast("timestamp_ntz"), start_day).otherwise(
        F.date_add(start_day, 1)
    )
    end_day = F.to_date("valid_to")
    last_midnight = F.when(F.col("valid_to") == end_day.cast("timestamp_ntz"), F.date_sub(end_day, 1)).otherwise(end_day)
    lo = F.greatest(first_midnight, d0)
    hi = F.least(last_midnight, d1)
    days = (
        versions.where(F.col("production_status_id") > 0)
        .select(lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
        .select(F.explode(F.sequence("lo", "hi")).alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("items_in_process"))
    )
    calendar = spark.range(1).select(F.explode(F.sequence(d0, d1)).alias("day"))
    return calendar.join(days, "day", "left").select(
        "day", F.coalesce(F.col("items_in_process"), F.lit(0).cast("long")).alias("items_in_process")
    )


def approx_changed_items_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct items changed per day, from a mergeable HyperLogLog++ sketch.

    Each task builds partial sketches, so the job is one small shuffle of sketches
    whatever the size of the log or the skew of an item.
    """
    changes = read_table(spark, folder, "production_changes")
    return changes.groupBy(F.to_date("change_ts").alias("day")).agg(
        F.approx_count_distinct("production_id", rsd=0.005).cast("double").alias("changed_items")
    )


def version_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """50th, 90th and 99th percentile of closed version durations, in seconds, per station."""
    versions, _ = production_versions(spark, folder)
    closed = versions.where((F.col("origin") == "history") & (F.col("valid_to") > F.col("valid_from")))
    seconds = F.timestamp_diff("SECOND", F.col("valid_from"), F.col("valid_to"))
    return duration_quantiles(closed.select("production_station_id", seconds.alias("seconds")))


def duration_quantiles(durations: DataFrame) -> DataFrame:
    """Number of ``seconds`` per station, and the smallest that 50, 90 and 99 % of them don't exceed.

    Equal durations are counted first.  A running sum over day-long ranges of durations gives
    the number of shorter ones before each range, and each range of a station, which has at
    most 86,400 different durations, is scanned alone.
    """
    counts = materialize(durations.groupBy("production_station_id", "seconds").agg(F.count(F.lit(1)).alias("n")), "duration_counts")
    station = F.struct("production_station_id")  # so that a missing station joins like any other
    counts = counts.select(station.alias("station"), F.expr("seconds div 86400").alias("days"), "seconds", "n")

    ranges = counts.groupBy("station", "days").agg(F.sum("n").alias("n"))
    of_station = Window.partitionBy("station")
    earlier = of_station.orderBy("days").rowsBetween(Window.unboundedPreceding, -1)
    opening = ranges.select("station", "days", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("opening"), F.sum("n").over(of_station).alias("versions"))

    keys = ["station", "days"]
    within = Window.partitionBy(*keys).orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dealt = Parts(count=partition_count(durations.sparkSession, counts.count())).deal(counts, keys)
    # A merge join keeps the counts where they were dealt to; they are never broadcast.
    ranked = dealt.withColumn("upto", F.sum("n").over(within)).join(opening.hint("merge"), keys)

    def quantile(share: float):
        reached = F.col("opening") + F.col("upto") >= F.ceil(F.lit(share) * F.col("versions"))
        return F.min(F.when(reached, F.col("seconds"))).cast("double")

    found = ranked.groupBy("station", "versions").agg(quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99"))
    return found.select("station.production_station_id", "versions", "p50", "p90", "p99")


def random_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable sample of 1000 items ranked by MD5 of '42:<id>' (a top-k, no full sort)."""
    line = read_table(spark, folder, "production_line")
    rank = F.md5(F.concat(F.lit(f"{SAMPLE_SEED}:"), F.col("production_id").cast("string")))
    return line.orderBy(rank, "production_id").limit(1000)


def top_n(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 items with the smallest ids, numbered; the numbering runs on those 1000 only."""
    line = read_table(spark, folder, "production_line")
    first = line.orderBy("production_id").limit(1000)
    return first.select(F.row_number().over(Window.orderBy("production_id")).cast("int").alias("pos"), *line.columns)


def top_k_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items with the most distinct status changes, ranked."""
    changes = _distinct_changes(spark, folder, "production_changes")
    counts = changes.groupBy("production_id").agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.desc("changes"), "production_id").limit(10)
    return top.select(
        "production_id",
        "changes",
        F.row_number().over(Window.orderBy(F.desc("changes"), "production_id")).cast("int").alias("rank"),
    )


def distinct_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The production change log without redelivered copies."""
    return read_table(spark, folder, "production_changes").distinct()


def fn_numeric_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Counters decoded to integers and re-encoded as 4 bytes; station remainder and quotient."""
    ch = _distinct_changes(spark, folder, "production_changes")
    status = counter_to_long("production_status_id")
    return ch.select(
        "change_id",
        status.alias("status"),
        long_to_counter(status, 4).alias("status_bin4"),
        (F.col("production_station_id") % 2).alias("station_parity"),
        F.expr("production_station_id div 7").alias("station_div"),
    )


# ------------------------------------------------------------------ reference SQL
_STATUS = "('0x' || hex(production_status_id))::BIGINT"

PRODUCTION_LINE_MATERIALIZE_SQL = f"""
SELECT o_orderkey AS production_id, CAST(o_orderdate AS DATE) AS production_date,
  o_custkey % 350 AS production_station_id, o_custkey AS production_employee_id,
  '\\x00'::BLOB AS production_status_id, TIMESTAMP '{LOAD_TIME}' AS valid_from,
  TIMESTAMP '9999-12-31 23:59:59' AS valid_to
FROM orders"""

VERSIONS_CTE = f"""
WITH line AS (SELECT * REPLACE ({_STATUS} AS production_status_id) FROM production_line),
ch AS (SELECT DISTINCT * FROM production_changes),
acc AS (SELECT c.* FROM ch c JOIN line l USING (production_id) WHERE c.change_ts >= l.valid_from),
ev AS (
  SELECT production_id, valid_from AS t, 0 AS kind, NULL::BIGINT AS seq, NULL::BIGINT AS change_id,
    production_status_id AS status, production_station_id AS station FROM line
  UNION ALL SELECT production_id, change_ts, 1, seq, change_id, {_STATUS}, production_station_id FROM acc),
w AS (
  SELECT ev.*, row_number() OVER win - 1 AS version_no,
    last_value(station IGNORE NULLS) OVER (win ROWS UNBOUNDED PRECEDING) AS st,
    lead(t) OVER win AS nxt
  FROM ev WINDOW win AS (PARTITION BY production_id ORDER BY t, kind, seq, change_id)),
versions AS (
  SELECT w.production_id, version_no, CASE WHEN nxt IS NULL THEN 'current' ELSE 'history' END AS origin,
    l.production_date, st AS production_station_id, l.production_employee_id, w.status AS production_status_id,
    t AS valid_from, coalesce(nxt, TIMESTAMP '9999-12-31 23:59:59') AS valid_to
  FROM w JOIN line l USING (production_id))"""

START_LINE_VERSIONING_SQL = f"""
WITH line AS ({PRODUCTION_LINE_MATERIALIZE_SQL}),
steps(n, origin, moved, valid_from, valid_to) AS (VALUES
  (0, 'history', 0, TIMESTAMP '{LOAD_TIME}', TIMESTAMP '{ADVANCES[0]}'),
  (1, 'history', 1, TIMESTAMP '{ADVANCES[0]}', TIMESTAMP '{ADVANCES[1]}'),
  (2, 'current', 1, TIMESTAMP '{ADVANCES[1]}', TIMESTAMP '9999-12-31 23:59:59'))
SELECT s.origin, production_id, production_date, production_station_id + moved AS production_station_id,
  production_employee_id, n AS production_status_id, s.valid_from, s.valid_to
FROM line, steps s"""

STATION_PEAK_LOAD_SQL = VERSIONS_CTE + """,
busy AS (SELECT * FROM versions WHERE production_status_id > 0 AND valid_from < valid_to),
m AS (SELECT production_station_id AS s, valid_from AS t, 1 AS d FROM busy UNION ALL SELECT production_station_id, valid_to, -1 FROM busy),
n AS (SELECT s, t, sum(d) AS d FROM m GROUP BY s, t HAVING sum(d) <> 0),
l AS (SELECT s, t, sum(d) OVER (PARTITION BY s ORDER BY t) AS load, lead(t) OVER (PARTITION BY s ORDER BY t) AS nxt FROM n)
SELECT s AS production_station_id, load::BIGINT AS peak_items, t AS peak_from, coalesce(nxt, TIMESTAMP '9999-12-31 23:59:59') AS peak_to
FROM l QUALIFY row_number() OVER (PARTITION BY s ORDER BY load DESC, t) = 1"""

PRODUCTION_CHANGE_APPLY_SQL = VERSIONS_CTE + "\nSELECT * FROM versions"

STATION_LOAD_AS_OF_SQL = VERSIONS_CTE + f"""
SELECT production_station_id, count(*) AS items, avg(production_status_id)::DOUBLE AS avg_status FROM versions
WHERE valid_from <= TIMESTAMP '{STATION_INSTANT}' AND valid_to > TIMESTAMP '{STATION_INSTANT}'
GROUP BY production_station_id"""

SNAPSHOT_DIFF_SQL = VERSIONS_CTE + f""",
b AS (SELECT production_id, production_status_id AS s, production_station_id AS st FROM versions
      WHERE valid_from <= TIMESTAMP '{DIFF_FROM}' AND valid_to > TIMESTAMP '{DIFF_FROM}'),
a AS (SELECT production_id, production_status_id AS s, production_station_id AS st FROM versions
      WHERE valid_from <= TIMESTAMP '{DIFF_TO}' AND valid_to > TIMESTAMP '{DIFF_TO}'),
j AS (
  SELECT coalesce(b.production_id, a.production_id) AS production_id,
    CASE WHEN b.production_id IS NULL THEN 'added' WHEN a.production_id IS NULL THEN 'removed'
         WHEN b.s IS DISTINCT FROM a.s OR b.st IS DISTINCT FROM a.st THEN 'changed' END AS change,
    b.s AS status_before, b.st AS station_before, a.s AS status_after, a.st AS station_after
  FROM b FULL JOIN a USING (production_id))
SELECT * FROM j WHERE change IS NOT NULL"""

FIELD_LEVEL_CHANGES_SQL = VERSIONS_CTE + """,
p AS (SELECT v.production_id, v.version_no, v.valid_from, v.production_status_id AS ns, v.production_station_id AS nst,
        o.production_status_id AS os, o.production_station_id AS ost
      FROM versions v JOIN versions o ON o.production_id = v.production_id AND o.version_no = v.version_no - 1)
SELECT production_id, version_no, 'production_status_id' AS column_name, valid_from AS changed_at, os AS old_value, ns AS new_value
FROM p WHERE os IS DISTINCT FROM ns
UNION ALL SELECT production_id, version_no, 'production_station_id', valid_from, ost, nst FROM p WHERE ost IS DISTINCT FROM nst"""

DAILY_IN_PROCESS_SERIES_SQL = VERSIONS_CTE + f""",
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '{SERIES_DAYS[0]}', DATE '{SERIES_DAYS[1]}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d))
SELECT day, (SELECT count(*) FROM versions v WHERE v.production_status_id > 0
  AND v.valid_from <= CAST(day AS TIMESTAMP) AND v.valid_to > CAST(day AS TIMESTAMP)) AS items_in_process
FROM days"""

VERSION_DURATION_QUANTILES_SQL = VERSIONS_CTE + """,
d AS (SELECT production_station_id, datesub('second', valid_from, valid_to)::DOUBLE AS s FROM versions
  WHERE origin = 'history' AND valid_to > valid_from),
r AS (SELECT *, row_number() OVER (PARTITION BY production_station_id ORDER BY s) AS pos,
  count(*) OVER (PARTITION BY production_station_id) AS n FROM d)
SELECT production_station_id, n AS versions, min(s) FILTER (pos >= 0.5 * n) AS p50,
  min(s) FILTER (pos >= 0.9 * n) AS p90, min(s) FILTER (pos >= 0.99 * n) AS p99
FROM r GROUP BY production_station_id, n"""

RANDOM_SAMPLE_SQL = """
SELECT * FROM production_line ORDER BY md5('42:' || CAST(production_id AS VARCHAR)), production_id LIMIT 1000"""

TOP_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY production_id) AS INTEGER) AS pos, *
FROM (SELECT * FROM production_line ORDER BY production_id LIMIT 1000)"""

TOP_K_BY_COUNT_SQL = """
SELECT production_id, count(DISTINCT change_id) AS changes,
  CAST(row_number() OVER (ORDER BY count(DISTINCT change_id) DESC, production_id) AS INTEGER) AS rank
FROM production_changes GROUP BY production_id ORDER BY changes DESC, production_id LIMIT 10"""

DISTINCT_CHANGES_SQL = "SELECT DISTINCT * FROM production_changes"

FN_NUMERIC_CAST_SQL = f"""
SELECT DISTINCT change_id, {_STATUS} AS status, unhex(lpad(hex({_STATUS}), 8, '0')) AS status_bin4,
  production_station_id % 2 AS station_parity, production_station_id // 7 AS station_div
FROM production_changes"""
