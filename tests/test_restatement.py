"""Published and restated reports differ only where updates came late."""

from pyspark.sql import functions as F

from timeslice.plans.restatement import restated_station_load
from timeslice.sources.tables import new_run_folder, read_table, table_path

DIFFER = "published_items <> restated_items"


def test_reports_need_no_restating_when_updates_arrive_at_once(spark, sf001):
    assert restated_station_load(spark, sf001).where(DIFFER).count() > 0
    folder = new_run_folder(spark, "prompt")
    read_table(spark, sf001, "production_line").write.parquet(table_path(folder, "production_line"))
    prompt = read_table(spark, sf001, "production_changes").withColumn("ingested_at", F.col("change_ts") - F.expr("interval 1 microsecond"))
    prompt.write.parquet(table_path(folder, "production_changes"))
    loads = restated_station_load(spark, folder)
    assert loads.count() > 0 and loads.where(DIFFER).count() == 0
