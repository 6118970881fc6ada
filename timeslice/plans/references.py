"""The production line and its employees' customer rows, both versioned, read together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timeslice.operators.overlap import overlap_join, reference_gaps
from timeslice.plans.production import start_line_versioning
from timeslice.plans.shared_tables import scripted_customer_writes

# The five writes on customers happen while the line starts up.
WRITE_TIMES = tuple(f"2025-10-05 00:00:0{second}" for second in (0, 1, 2, 3, 5))
ITEM_PERIOD, EMPLOYEE_PERIOD = ("valid_from", "valid_to"), ("employee_from", "employee_to")


def _employees(spark: SparkSession, folder: str) -> DataFrame:
    rows = scripted_customer_writes(spark, folder, WRITE_TIMES).select("c_custkey", "c_mktsegment", "c_acctbal", *ITEM_PERIOD)
    return rows.withColumnsRenamed(dict(zip(ITEM_PERIOD, EMPLOYEE_PERIOD)))


def item_employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each version of a production item with the versions of its employee's customer row valid meanwhile."""
    joined = overlap_join(start_line_versioning(spark, folder), _employees(spark, folder), ("production_employee_id", "c_custkey"), ITEM_PERIOD, EMPLOYEE_PERIOD)
    return joined.select("production_id", "production_status_id", "production_station_id", "c_custkey", "c_mktsegment", "c_acctbal", "overlap_from", "overlap_to")


def employee_reference_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """When a production item named an employee who had no customer row."""
    items = start_line_versioning(spark, folder)
    return reference_gaps(items, ["production_id", "production_employee_id"], "production_employee_id", ITEM_PERIOD, _employees(spark, folder), "c_custkey", EMPLOYEE_PERIOD)
