"""Arrow schemas matching Spark schemas, for functions that build Arrow tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)


def arrow_type(t):
    if isinstance(t, StringType):
        return pa.string()
    if isinstance(t, LongType):
        return pa.int64()
    if isinstance(t, IntegerType):
        return pa.int32()
    if isinstance(t, BooleanType):
        return pa.bool_()
    if isinstance(t, DoubleType):
        return pa.float64()
    if isinstance(t, DecimalType):
        return pa.decimal128(t.precision, t.scale)
    if isinstance(t, TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(t, DateType):
        return pa.date32()
    if isinstance(t, BinaryType):
        return pa.binary()
    raise TypeError(f"no Arrow mapping for {t}")


def arrow_schema(schema: StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, arrow_type(f.dataType)) for f in schema.fields])


_SIMPLE = {
    "string": StringType,
    "bigint": LongType,
    "int": IntegerType,
    "boolean": BooleanType,
    "double": DoubleType,
    "timestamp_ntz": TimestampNTZType,
    "date": DateType,
    "binary": BinaryType,
}


def flat_schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, ..."`` text, usable before any session exists."""
    from pyspark.sql.types import StructField

    fields = []
    for part in [p.strip() for p in ddl.replace("decimal(19,4)", "decimal(19|4)").split(",")]:
        name, type_ = part.split()
        if type_.startswith("decimal("):
            p, s = type_[len("decimal("):-1].split("|")
            dt = DecimalType(int(p), int(s))
        else:
            dt = _SIMPLE[type_]()
        fields.append(StructField(name, dt))
    return StructType(fields)
