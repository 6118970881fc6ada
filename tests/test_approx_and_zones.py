"""Approximate reports stay within their error bounds; zone conversion matches zoneinfo."""

import datetime
import math
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from timeslice.plans import customer_reads, production


def test_changed_items_per_day_within_two_percent(spark, sf001):
    got = {r.day: r.changed_items for r in production.approx_changed_items_daily(spark, sf001).collect()}
    exact = {
        r.day: r.n
        for r in spark.read.parquet(f"{sf001}/production_changes.parquet")
        .groupBy(F.to_date("change_ts").alias("day"))
        .agg(F.countDistinct("production_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n, (day, got[day], n)


def test_duration_quantiles_within_five_percent(spark, sf001):
    versions, _ = production.production_versions(spark, sf001)
    closed = versions.where("origin = 'history' AND valid_to > valid_from").select(
        "production_station_id",
        F.timestamp_diff("SECOND", F.col("valid_from"), F.col("valid_to")).alias("d"),
    )
    exact = {}
    for r in closed.groupBy("production_station_id").agg(F.sort_array(F.collect_list("d")).alias("ds")).collect():
        ds = r.ds
        exact[r.production_station_id] = (len(ds), [ds[max(0, math.ceil(q * len(ds)) - 1)] for q in (0.5, 0.9, 0.99)])
    got = production.version_duration_quantiles(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, qs = exact[r.production_station_id]
        assert r.versions == n
        for have, want in zip((r.p50, r.p90, r.p99), qs):
            assert abs(have - want) <= 0.05 * abs(want), (r.production_station_id, have, want)


def test_warsaw_local_time_and_offsets(spark, sf001):
    rows = customer_reads.fn_timezone(spark, sf001).collect()
    raw = {r.change_id: r.change_ts for r in spark.read.parquet(f"{sf001}/cust_changes.parquet").collect()}
    warsaw, utc = ZoneInfo("Europe/Warsaw"), datetime.timezone.utc
    for r in rows:
        ts = raw[r.change_id]
        local = ts.replace(tzinfo=utc).astimezone(warsaw)
        assert r.local_ts == local.replace(tzinfo=None)
        assert r.offset_minutes == int(local.utcoffset().total_seconds() // 60)
        # Wall time read in Warsaw; in the repeated hour the earlier instant (fold=0).
        back = ts.replace(tzinfo=warsaw, fold=0).astimezone(utc).replace(tzinfo=None)
        assert r.utc_from_local == back


def test_duration_quantiles_are_exact_over_day_long_ranges(spark):
    day = 86_400
    durations = {
        1: [60] * 500 + [7 * i for i in range(1, 60_000)] + [3 * day] * 40,
        2: [0, day - 1, day, day + 1, 40 * day],
        None: [5, 5, 9],
    }
    rows = [(station, s) for station, values in durations.items() for s in values]
    got = production.duration_quantiles(spark.createDataFrame(rows, "production_station_id long, seconds long")).collect()
    assert len(got) == len(durations)
    for r in got:
        ds = sorted(durations[r.production_station_id])
        assert r.versions == len(ds)
        assert [r.p50, r.p90, r.p99] == [ds[math.ceil(q * len(ds)) - 1] for q in (0.5, 0.9, 0.99)]
