"""Loading the stored customer pair and production line as versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.sources.tables import read_table
from timeslice.spec import CUSTOMER_COLUMNS, CUSTOMERS, VersionSpec
from timeslice.table import VersionedTable


def customer_current(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cust_current").select(*CUSTOMER_COLUMNS)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cust_history").select(*CUSTOMER_COLUMNS)


def customer_pair(spark: SparkSession, folder: str, spec: VersionSpec = CUSTOMERS) -> VersionedTable:
    """The stored customer pair exactly as read: repeated and dirty rows included."""
    return VersionedTable(customer_current(spark, folder), customer_history(spark, folder), spec)


def distinct_changes(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A change log with redelivered copies removed (copies repeat ``change_id``)."""
    return read_table(spark, folder, table).dropDuplicates(["change_id"])


def normalized_op(col: str = "op"):
    """Change kind trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(F.col(col)))
