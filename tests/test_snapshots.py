"""Point-in-time snapshots over change logs equal the as-of read of the full versions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import norm
from timeslice.operators import scan
from timeslice.operators.changes import snapshot_from_changes
from timeslice.plans import production
from timeslice.plans.shared_tables import user_versions

INSTANTS = ["2024-01-01 00:00:00", "2024-01-10 12:00:00", "2024-01-15 00:00:00", "2024-02-01 00:00:00"]


def rows(df, cols):
    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("t", INSTANTS)
def test_user_snapshot_equals_as_of(spark, sf001, t):
    events = spark.read.parquet(f"{sf001}/events.parquet")
    snap = snapshot_from_changes(
        events, "user_id", "ts", ["event_id"], F.col("event_type") == "error",
        {"amount": F.col("value").cast("decimal(19,4)")}, t,
    )
    full = user_versions(spark, sf001).as_of(t)
    assert rows(snap, ["user_id", "amount"]) == rows(full, ["user_id", "amount"])


@pytest.mark.parametrize("t", ["2025-10-05 00:00:00", "2025-10-12 06:30:00", "2025-11-01 00:00:00"])
def test_production_state_equals_as_of(spark, sf001, t):
    cols = ["production_id", "production_station_id", "production_status_id", "valid_from"]
    versions, _ = production.production_versions(spark, sf001)
    at = versions.where((F.col("valid_from") <= t) & (F.col("valid_to") > t))
    assert rows(production.production_state_at(spark, sf001, t), cols) == rows(at, cols)


def test_field_changes_of_a_larger_log_come_from_more_tasks(spark, sf001, monkeypatch):
    want = production.field_level_changes(spark, sf001).count()
    monkeypatch.setattr(scan, "ROWS_PER_PARTITION", 500)
    sizes = [r["count"] for r in production.field_level_changes(spark, sf001).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == want and len(sizes) > 20
