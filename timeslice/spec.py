"""Table descriptions shared by every operator.

A versioned table is described by a :class:`VersionSpec`: its key columns, the two
period columns, the declared character widths of its text columns, the columns that
may not be NULL and the names of its two stored tables.  Operators read names from
the spec instead of hard-coding them, so the same code serves customers, production
items or any other keyed table.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of the period of a row that is still current.
OPEN_END_TEXT = "9999-12-31 23:59:59"
OPEN_END = datetime(9999, 12, 31, 23, 59, 59)


def ntz(value: str | datetime | Column) -> Column:
    """A zone-less timestamp literal (``timestamp_ntz``).

    Python ``datetime`` literals become zoned timestamps in Spark; comparing them with
    the zone-less period columns would shift them by the session zone, so every time
    constant goes through here.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def open_end() -> Column:
    return ntz(OPEN_END_TEXT)


@dataclass(frozen=True)
class VersionSpec:
    """Names and rules of one versioned table."""

    key: tuple[str, ...]
    valid_from: str
    valid_to: str
    name: str = "current"
    history_name: str = "history"
    widths: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    hidden_period: bool = False
    role: str | None = None  # column with the role that may see a row, if viewers are told apart

    @property
    def period(self) -> tuple[str, str]:
        return (self.valid_from, self.valid_to)

    def with_(self, **changes) -> "VersionSpec":
        return replace(self, **changes)


# Declared widths of the customer text columns, in characters (CHAR/VARCHAR lengths of
# the customer table definition).
CUSTOMER_WIDTHS = {
    "c_mktsegment": 10,
    "c_name": 25,
    "c_address": 40,
    "c_phone": 15,
    "c_email": 255,
    "c_comment": 118,
}

CUSTOMER_COLUMNS = (
    "c_custkey",
    "c_mktsegment",
    "c_nationkey",
    "c_name",
    "c_address",
    "c_phone",
    "c_email",
    "c_acctbal",
    "c_comment",
    "db_role",
    "c_valid_from",
    "c_valid_to",
)

CUSTOMER_PAYLOAD = CUSTOMER_COLUMNS[1:-2]

CUSTOMER_TEXT_COLUMNS = (
    "c_mktsegment",
    "c_name",
    "c_address",
    "c_phone",
    "c_email",
    "c_comment",
    "db_role",
)

CUSTOMERS = VersionSpec(
    key=("c_custkey",),
    valid_from="c_valid_from",
    valid_to="c_valid_to",
    name="cust_current",
    history_name="cust_history",
    widths=CUSTOMER_WIDTHS,
    required=("c_custkey", "c_nationkey", "c_valid_from", "c_valid_to"),
)

PRODUCTION_COLUMNS = (
    "production_id",
    "production_date",
    "production_station_id",
    "production_employee_id",
    "production_status_id",
    "valid_from",
    "valid_to",
)

PRODUCTION = VersionSpec(
    key=("production_id",),
    valid_from="valid_from",
    valid_to="valid_to",
    name="production_line",
    history_name="production_line_history",
    required=PRODUCTION_COLUMNS,
)
