"""Library calls not covered by the jobs: create, sampled reads, views, table function."""

import datetime

from pyspark.sql import functions as F

from timeslice.operators.load import create
from timeslice.plans.common import customer_pair
from timeslice.spec import VersionSpec


def test_create_loads_with_defaults_and_casts(spark):
    spec = VersionSpec(key=("id",), valid_from="vf", valid_to="vto")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    vt = create(df, spec, "2024-01-01 00:00:00", {"id": "bigint", "name": "string", "note": "string"})
    rows = vt.current.orderBy("id").collect()
    assert [r.id for r in rows] == [1, 2] and rows[0].note is None
    assert rows[0].vf == datetime.datetime(2024, 1, 1) and rows[0].vto == datetime.datetime(9999, 12, 31, 23, 59, 59)
    assert vt.history.count() == 0 and vt.history.columns == vt.current.columns
    assert dict(vt.current.dtypes)["id"] == "bigint"


def test_sampled_timelines_in_every_form(spark, sf001):
    pair = customer_pair(spark, sf001)
    building = F.col("c_mktsegment") == "BUILDING"
    everything = pair.sample_timelines(100, building)
    at = pair.sample_timelines(100, building, form="as_of", at="2025-01-01 00:00:00")
    rng = ("2024-01-01 00:00:00", "2024-07-01 00:00:00")
    inside = pair.sample_timelines(100, building, form="contained_in", between=rng)
    assert at.subtract(everything).isEmpty() and inside.subtract(everything).isEmpty()
    assert at.count() <= everything.select("c_custkey").distinct().count() + 50


def test_views_and_table_function(spark, sf001):
    pair = customer_pair(spark, sf001)
    pair.create_temp_views("cust")
    assert spark.sql("SELECT count(*) FROM cust_versions").first()[0] == pair.all_versions().count()
    pair.register_lookup(spark, "cust_at")
    one = pair.current.select("c_custkey").orderBy("c_custkey").first()[0]
    got = spark.sql(f"SELECT * FROM cust_at({one}, TIMESTAMP_NTZ'2025-06-01 00:00:00')")
    assert got.count() == pair.lookup(one, "2025-06-01 00:00:00").count() >= 1
