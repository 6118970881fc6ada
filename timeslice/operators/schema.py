"""Schema changes that apply to the current table and its history together.

A versioned pair must keep identical columns on both sides, so every change here is
applied to both and checked against both; none of them creates a version.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from timeslice.operators.repair import validate_history
from timeslice.spec import VersionSpec, ntz
from timeslice.table import Instant, VersionedTable, VersioningError


def add_column(
    vt: VersionedTable,
    name: str,
    data_type: str | DataType,
    nullable: bool = True,
    default=None,
    max_len: int | None = None,
    check_empty: bool = True,
) -> VersionedTable:
    """Add a column to both sides.

    A nullable column reads NULL in every existing version.  A required column needs a
    ``default``, which fills current and past rows alike; without one it is refused
    unless the pair holds no rows (checked with one cheap ``isEmpty`` job).
    """
    if name in vt.columns:
        raise VersioningError(f"column {name!r} already exists")
    if not nullable and default is None:
        if check_empty and (not vt.current.isEmpty() or not vt.history.isEmpty()):
            raise VersioningError(f"required column {name!r} needs a default on a non-empty table")
    if default is not None and max_len is not None and len(str(default)) > max_len:
        raise VersioningError(f"default of {name!r} is longer than {max_len}")
    value = F.lit(default).cast(data_type)
    widths = dict(vt.spec.widths)
    if max_len is not None:
        widths[name] = max_len
    required = vt.spec.required + ((name,) if not nullable else ())
    return vt.with_(
        current=vt.current.withColumn(name, value),
        history=vt.history.withColumn(name, value),
        spec=vt.spec.with_(widths=widths, required=required),
    )


def drop_column(vt: VersionedTable, name: str, if_exists: bool = False) -> VersionedTable:
    """Drop a column from both sides; key and period columns cannot be dropped."""
    if name in vt.spec.key or name in vt.spec.period:
        raise VersioningError(f"key and period columns cannot be dropped: {name!r}")
    if name == vt.spec.role:
        raise VersioningError(f"the column that decides who sees a row cannot be dropped: {name!r}")
    if name not in vt.columns:
        if if_exists:
            return vt
        raise VersioningError(f"no column {name!r}")
    widths = {k: v for k, v in vt.spec.widths.items() if k != name}
    return vt.with_(
        current=vt.current.drop(name),
        history=vt.history.drop(name),
        masks={k: v for k, v in vt.masks.items() if k != name},
        spec=vt.spec.with_(widths=widths, required=tuple(c for c in vt.spec.required if c != name)),
    )


def rename_column(vt: VersionedTable, old: str, new: str, side: str = "both") -> VersionedTable:
    """Rename a column on both sides, keeping its position.  One side alone is refused."""
    if side != "both":
        raise VersioningError("a column of a versioned pair is renamed on both sides together")
    if old not in vt.columns:
        raise VersioningError(f"no column {old!r}")
    if new != old and new in vt.columns:
        raise VersioningError(f"column {new!r} exists already")

    def ren(names):
        return tuple(new if c == old else c for c in names)

    spec = vt.spec.with_(
        key=ren(vt.spec.key),
        valid_from=new if vt.spec.valid_from == old else vt.spec.valid_from,
        valid_to=new if vt.spec.valid_to == old else vt.spec.valid_to,
        widths={(new if k == old else k): v for k, v in vt.spec.widths.items()},
        required=ren(vt.spec.required),
        role=new if vt.spec.role == old else vt.spec.role,
    )
    return vt.with_(
        current=vt.current.withColumnRenamed(old, new),
        history=vt.history.withColumnRenamed(old, new),
        masks={(new if k == old else k): v for k, v in vt.masks.items()},
        spec=spec,
    )


def rename_tables(vt: VersionedTable, name: str | None = None, history_name: str | None = None) -> VersionedTable:
    """Rename either stored table; the pair stays linked."""
    return vt.with_(
        spec=vt.spec.with_(name=name or vt.spec.name, history_name=history_name or vt.spec.history_name)
    )


def alter_violations(
    vt: VersionedTable,
    name: str,
    max_len: int | None = None,
    nullable: bool = True,
    data_type: str | None = None,
) -> DataFrame:
    """Stored rows of either side that would not fit the new definition of ``name``.

    Zero-length history rows are checked too: every stored row must fit, as it is stored,
    whatever masks and row filters show of it.
    """
    vf, vto = vt.spec.period
    (key,) = vt.spec.key
    bad = F.lit(False)
    if max_len is not None:
        bad = bad | F.coalesce(F.char_length(F.col(name)) > max_len, F.lit(False))
    if not nullable:
        bad = bad | F.col(name).isNull()
    if data_type is not None:
        bad = bad | (F.col(name).isNotNull() & F.col(name).try_cast(data_type).isNull())
    stored = vt.with_(masks={}, row_filter=None, viewer=None)
    return stored.audit_trail(include_hidden=True).where(bad).select(
        "origin", key, vf, vto, name, F.char_length(F.col(name)).cast("int").alias("chars")
    )


def alter_column(
    vt: VersionedTable,
    name: str,
    max_len: int | None = None,
    nullable: bool = True,
    data_type: str | None = None,
    on_overflow: str = "fail",
) -> VersionedTable:
    """Change a column's width, nullability or type on both sides.

    Refused while any stored row would not fit.  ``on_overflow="truncate"`` first cuts
    longer values to ``max_len`` on both sides (a history edit, so done with versioning
    switched off and on again), then applies the change.
    """
    if on_overflow == "truncate" and max_len is not None:
        cut = {name: F.when(F.char_length(F.col(name)) > max_len, F.substring(F.col(name), 1, max_len)).otherwise(F.col(name))}
        was_on = vt.versioning
        vt = vt.with_(versioning=False)
        vt = vt.with_(current=vt.current.withColumns(cut), history=vt.history.withColumns(cut))
        vt = vt.with_(versioning=was_on)
    if not alter_violations(vt, name, max_len, nullable, data_type).isEmpty():
        raise VersioningError(f"stored rows do not fit the new definition of {name!r}")
    if data_type is not None:
        vt = vt.with_(
            current=vt.current.withColumn(name, F.col(name).cast(data_type)),
            history=vt.history.withColumn(name, F.col(name).cast(data_type)),
        )
    widths = dict(vt.spec.widths)
    if max_len is not None:
        widths[name] = max_len
    required = vt.spec.required + ((name,) if not nullable and name not in vt.spec.required else ())
    return vt.with_(spec=vt.spec.with_(widths=widths, required=required))


def disable(vt: VersionedTable) -> VersionedTable:
    """Switch versioning off: two plain tables; writes no longer create history."""
    return vt.with_(versioning=False)


def drop_period(vt: VersionedTable) -> tuple[DataFrame, DataFrame]:
    """The two plain tables without their period columns (versioning must be off)."""
    if vt.versioning:
        raise VersioningError("switch versioning off before dropping the period")
    return vt.current.drop(*vt.spec.period), vt.history.drop(*vt.spec.period)


def add_period(df: DataFrame, start: Instant, names: tuple[str, str], end: Instant | None = None) -> DataFrame:
    """Give a plain table period columns: ``start`` for existing rows, open end."""
    from timeslice.spec import open_end

    return df.withColumns({names[0]: ntz(start), names[1]: ntz(end) if end is not None else open_end()})


def schema_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """A table's columns as rows: name, 1-based position and simple type string."""
    fields = StructType(
        [
            StructField("column_name", StringType()),
            StructField("position", IntegerType()),
            StructField("type", StringType()),
        ]
    )
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, fields)


def schema_diff(spark: SparkSession, left: StructType, right: StructType) -> DataFrame:
    """Columns differing in position or type, or present on one side only, both ways."""
    lf = schema_frame(spark, left).toDF("column_name", "left_position", "left_type")
    rf = schema_frame(spark, right).toDF("column_name", "right_position", "right_type")
    same = (F.col("left_position") == F.col("right_position")) & (F.col("left_type") == F.col("right_type"))
    return (
        lf.join(rf, "column_name", "full")
        .where(~F.coalesce(same, F.lit(False)))
        .select("column_name", "left_position", "right_position", "left_type", "right_type")
    )


@dataclass(frozen=True)
class Declaration:
    """What a table declares about its columns beyond their types."""

    lengths: dict[str, int] = field(default_factory=dict)
    hidden: frozenset[str] = frozenset()
    masked: frozenset[str] = frozenset()


def declared_columns(schema: StructType, declaration: Declaration) -> dict[str, dict[str, str | None]]:
    """The properties of each column as text."""
    return {
        f.name: {
            "position": str(i),
            "type": f.dataType.simpleString(),
            "length": str(declaration.lengths[f.name]) if f.name in declaration.lengths else None,
            "hidden": str(f.name in declaration.hidden).lower(),
            "masked": str(f.name in declaration.masked).lower(),
        }
        for i, f in enumerate(schema.fields, 1)
    }


def column_diff(spark: SparkSession, current: StructType, history: StructType, current_says: Declaration, history_says: Declaration) -> DataFrame:
    """One row for each column and property in which two tables differ.

    A column that only one of them has gives a single row, property ``missing``.
    """
    left, right = declared_columns(current, current_says), declared_columns(history, history_says)
    rows = [(name, "missing", "present" if name in left else None, "present" if name in right else None) for name in sorted(left.keys() ^ right.keys())]
    rows += [(name, what, value, right[name][what]) for name in left if name in right for what, value in left[name].items() if value != right[name][what]]
    return spark.createDataFrame(rows, "column_name string, property string, current_value string, history_value string")


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL or held by several rows, with row and distinct-row counts."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(null_key | (F.col("rows") > 1))
    )


def enable_checks(
    spark: SparkSession,
    current: DataFrame,
    history: DataFrame,
    spec: VersionSpec,
    now: Instant,
) -> DataFrame:
    """Preconditions for pairing ``current`` with ``history``: one row per check.

    ``key``: key violations of current; ``schema``: column differences between the
    sides; ``history``: rows of :func:`validate_history`.  ``enabled`` is true on every
    row exactly when all counts are 0.  Three count jobs, each a single aggregation.
    """
    counts = [
        ("key", key_violations(current, list(spec.key)).count()),
        ("schema", schema_diff(spark, current.schema, history.schema).count()),
        ("history", validate_history(current, history, spec, now).count()),
    ]
    enabled = all(n == 0 for _, n in counts)
    return spark.createDataFrame(
        [(name, int(n), enabled) for name, n in counts], "check_name string, violations bigint, enabled boolean"
    )


def enable(
    spark: SparkSession,
    current: DataFrame,
    history: DataFrame | None,
    spec: VersionSpec,
    now: Instant,
) -> VersionedTable:
    """Pair ``current`` with ``history`` as a versioned table, refusing when a check fails.

    Without a ``history`` a new, empty one with the same columns is created.
    """
    if history is None:
        history = spark.createDataFrame([], current.schema)
    checks = enable_checks(spark, current, history, spec, now)
    failed = [r.check_name for r in checks.where("violations > 0").collect()]
    if failed:
        raise VersioningError(f"versioning cannot be enabled; failed checks: {failed}")
    return VersionedTable(current, history.select(*current.columns), spec)


def rekey(
    vt: VersionedTable,
    new_key: str,
    expr: Column,
    restart_at: Instant,
) -> VersionedTable:
    """Move to a new key column: add and fill it, drop the old key, check, restart.

    The new key must be unique and never NULL.  Versioning restarts at ``restart_at``
    with empty history: every current row starts then and keeps its end.
    """
    (old,) = vt.spec.key
    vf, vto = vt.spec.period
    cols = [new_key if c == old else c for c in vt.columns]
    cur = vt.current.withColumn(new_key, expr).select(*cols)
    bad = cur.groupBy(new_key).count().where(F.col(new_key).isNull() | (F.col("count") > 1))
    if not bad.isEmpty():
        raise VersioningError(f"new key {new_key!r} is NULL or repeated")
    cur = cur.withColumn(vf, ntz(restart_at))
    spec = vt.spec.with_(
        key=(new_key,), required=tuple(new_key if c == old else c for c in vt.spec.required)
    )
    return VersionedTable(cur, cur.where(F.lit(False)), spec)
