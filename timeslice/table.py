"""The versioned table: a current table and its history, kept as one immutable value.

``VersionedTable`` holds two DataFrames with the same columns.  The current side has
one row per key whose period is open (it ends at ``OPEN_END``); the history side holds
every closed version.  A version is valid on the half-open period ``[from, to)``.

Reads follow the system-versioning rules:

* ``current_rows`` and ``history_rows`` return what is stored, nothing filtered.
* ``all_versions``, ``as_of``, ``from_to`` and ``contained_in`` read both sides and hide
  zero-length (and inverted) history rows, which only record that a row changed twice
  at one instant.
* ``audit_trail`` returns every stored row tagged with its side.

Policies apply in a fixed order: the row filter on each side, the union, the time
filter, the column masks and, last, the hidden period columns.  Writes (see
:mod:`timeslice.operators.writes`) always work on the unmasked, unfiltered rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeslice.functions.scalars import mask_partial
from timeslice.spec import VersionSpec, ntz

Instant = str | datetime | Column
RowPredicate = Callable[[], Column]


class HistoryAccessDenied(PermissionError):
    """Raised when a viewer without history rights asks for a history-wide read."""


class VersioningError(ValueError):
    """Raised when a write or schema change breaks the rules of a versioned table."""


@dataclass(frozen=True)
class Viewer:
    """A principal reading the table: its role buckets and rights."""

    name: str
    roles: tuple[str, ...] = ()
    is_owner: bool = False
    can_unmask: bool = False
    history_access: bool = True


@dataclass(frozen=True)
class Mask:
    """Partial mask: keep ``prefix`` leading and ``suffix`` trailing characters around ``pad``."""

    prefix: int
    pad: str
    suffix: int


@dataclass(frozen=True)
class VersionedTable:
    current: DataFrame
    history: DataFrame
    spec: VersionSpec
    versioning: bool = True
    row_filter: RowPredicate | None = None
    filter_scope: str = "both"
    masks: dict[str, Mask] = field(default_factory=dict)
    viewer: Viewer | None = None

    # ------------------------------------------------------------------ construction
    @staticmethod
    def pair(current: DataFrame, history: DataFrame, spec: VersionSpec) -> "VersionedTable":
        """Pair a current table with an existing history without checks (see ``enable``)."""
        return VersionedTable(current, history.select(*current.columns), spec)

    def with_(self, **changes) -> "VersionedTable":
        return replace(self, **changes)

    @property
    def columns(self) -> list[str]:
        return list(self.current.columns)

    # ------------------------------------------------------------------ policies
    def with_row_filter(
        self,
        predicate: RowPredicate | Column,
        scope: str = "both",
    ) -> "VersionedTable":
        """Keep only rows for which ``predicate`` holds.

        ``scope="both"`` judges every stored row, current or past, by its own values.
        ``scope="current"`` filters the current side only, which leaves past versions
        readable: the behaviour of a filter attached to the current table alone.
        """
        if scope not in ("both", "current"):
            raise ValueError("scope must be 'both' or 'current'")
        fn = predicate if callable(predicate) else (lambda: predicate)
        return self.with_(row_filter=fn, filter_scope=scope)

    def with_role_filter(self, column: str, scope: str = "both") -> "VersionedTable":
        """Let every read follow the viewer's roles.

        Owners see every row; other viewers see the versions whose own value of ``column`` is
        one of their roles, so a version without a role is visible to owners only.  ``scope``
        is that of :meth:`with_row_filter`; a row filter applies as well.
        """
        if column not in self.columns:
            raise VersioningError(f"no column {column!r}")
        return self.with_(spec=self.spec.with_(role=column), filter_scope=scope)

    def with_mask(self, column: str, prefix: int, pad: str, suffix: int) -> "VersionedTable":
        masks = dict(self.masks)
        masks[column] = Mask(prefix, pad, suffix)
        return self.with_(masks=masks)

    def drop_mask(self, column: str) -> "VersionedTable":
        return self.with_(masks={k: v for k, v in self.masks.items() if k != column})

    def hide_period(self, hidden: bool = True) -> "VersionedTable":
        return self.with_(spec=self.spec.with_(hidden_period=hidden))

    def view_as(self, viewer: Viewer) -> "VersionedTable":
        """The table as ``viewer`` reads it: with its roles, masks and history rights."""
        return self.with_(viewer=viewer)

    def _require_history_access(self) -> None:
        if self.viewer is not None and not self.viewer.history_access:
            raise HistoryAccessDenied(
                f"viewer {self.viewer.name!r} has no history access; use lookup()"
            )

    def _filtered(self, df: DataFrame, side: str) -> DataFrame:
        if side == "history" and self.filter_scope == "current":
            return df
        if self.viewer is not None and self.spec.role and not self.viewer.is_owner:
            df = df.where(F.col(self.spec.role).isin(*self.viewer.roles))
        if self.row_filter is None:
            return df
        return df.where(F.coalesce(self.row_filter(), F.lit(False)))

    def _finish(self, df: DataFrame, include_hidden: bool = False) -> DataFrame:
        unmask = self.viewer is not None and self.viewer.can_unmask
        if self.masks and not unmask:
            df = df.withColumns(
                {c: mask_partial(F.col(c), m.prefix, m.pad, m.suffix) for c, m in self.masks.items()}
            )
        if self.spec.hidden_period and not include_hidden:
            df = df.drop(*self.spec.period)
        return df

    # ------------------------------------------------------------------ stored rows
    def _current_side(self) -> DataFrame:
        return self._filtered(self.current, "current")

    def _history_side(self) -> DataFrame:
        return self._filtered(self.history, "history")

    def current_rows(self, include_hidden: bool = False) -> DataFrame:
        """Present rows only, whatever their period values."""
        self._require_history_access()
        return self._finish(self._current_side(), include_hidden)

    def history_rows(self, include_hidden: bool = False) -> DataFrame:
        """Stored history, zero-length and inverted periods included."""
        self._require_history_access()
        return self._finish(self._history_side(), include_hidden)

    def audit_trail(self, where: Column | None = None, include_hidden: bool = True) -> DataFrame:
        """Every stored row of both sides with ``origin`` = 'current' or 'history'."""
        self._require_history_access()
        cur = self._current_side().select(F.lit("current").alias("origin"), "*")
        his = self._history_side().select(F.lit("history").alias("origin"), "*")
        out = cur.unionByName(his)
        if where is not None:
            out = out.where(where)
        return self._finish(out, include_hidden)

    # ------------------------------------------------------------------ time travel
    def _versions(self, cond: Column | None) -> DataFrame:
        vf, vto = F.col(self.spec.valid_from), F.col(self.spec.valid_to)
        live = vf < vto
        if cond is not None:
            live = live & cond
        return self._current_side().where(live).unionByName(self._history_side().where(live))

    def all_versions(self, include_hidden: bool = False) -> DataFrame:
        """``FOR SYSTEM_TIME ALL``: every version, zero-length rows hidden."""
        self._require_history_access()
        return self._finish(self._versions(None), include_hidden)

    def as_of(self, t: Instant, include_hidden: bool = False) -> DataFrame:
        """``AS OF t``: versions with ``from <= t < to``."""
        self._require_history_access()
        return self._finish(self._versions(self._as_of_cond(t)), include_hidden)

    def _as_of_cond(self, t: Instant) -> Column:
        tt = ntz(t)
        return (F.col(self.spec.valid_from) <= tt) & (F.col(self.spec.valid_to) > tt)

    def from_to(self, a: Instant, b: Instant, include_hidden: bool = False) -> DataFrame:
        """``FROM a TO b``: versions valid at some moment inside ``(a, b)``."""
        self._require_history_access()
        cond = (F.col(self.spec.valid_from) < ntz(b)) & (F.col(self.spec.valid_to) > ntz(a))
        return self._finish(self._versions(cond), include_hidden)

    def contained_in(self, a: Instant, b: Instant, include_hidden: bool = False) -> DataFrame:
        """``CONTAINED IN (a, b)``: versions opened and closed within ``[a, b]``."""
        self._require_history_access()
        cond = (F.col(self.spec.valid_from) >= ntz(a)) & (F.col(self.spec.valid_to) <= ntz(b))
        return self._finish(self._versions(cond), include_hidden)

    # ------------------------------------------------------------------ timelines
    def most_changed(self, k: int = 1, include_hidden: bool = False) -> DataFrame:
        """All versions of the ``k`` keys with the most stored history rows.

        Ties go to the smaller key.  The ranking is a top-k over per-key counts, so only
        ``k`` keys reach the final join, which Spark broadcasts.
        """
        self._require_history_access()
        keys = list(self.spec.key)
        top = (
            self.history.groupBy(*keys)
            .count()
            .orderBy(F.desc("count"), *[F.asc(c) for c in keys])
            .limit(k)
            .select(*keys)
        )
        return self._finish(
            self._versions(None).join(F.broadcast(top), keys, "left_semi"), include_hidden
        )

    def sample_timelines(
        self,
        n: int,
        where: Column | None = None,
        seed: int = 42,
        include_hidden: bool = False,
        form: str = "all",
        at: Instant | None = None,
        between: tuple[Instant, Instant] | None = None,
    ) -> DataFrame:
        """Versions of a repeatable sample of ``n`` current keys meeting ``where``.

        Keys are ranked by the MD5 of ``'<seed>:<key>'``: a repeatable pseudo-random
        order that any engine can reproduce.  Only the ``n`` chosen keys are broadcast.
        ``form`` picks the read: ``"all"`` versions, ``"as_of"`` (with ``at``),
        ``"from_to"`` or ``"contained_in"`` (with ``between``).
        """
        self._require_history_access()
        (key,) = self.spec.key
        cand = self.current if where is None else self.current.where(where)
        picked = (
            cand.select(key)
            .distinct()
            .withColumn("__rank", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))))
            .orderBy("__rank", key)
            .limit(n)
            .select(key)
        )
        if form == "all":
            cond = None
        elif form == "as_of":
            cond = self._as_of_cond(at)
        elif form == "from_to":
            cond = (F.col(self.spec.valid_from) < ntz(between[1])) & (F.col(self.spec.valid_to) > ntz(between[0]))
        elif form == "contained_in":
            cond = (F.col(self.spec.valid_from) >= ntz(between[0])) & (F.col(self.spec.valid_to) <= ntz(between[1]))
        else:
            raise ValueError(f"unknown form {form!r}")
        return self._finish(
            self._versions(cond).join(F.broadcast(picked), [key], "left_semi"), include_hidden
        )

    # ------------------------------------------------------------------ views
    def create_temp_views(self, name: str) -> None:
        """Register ``<name>_current``, ``<name>_history`` and ``<name>_versions`` for SQL.

        The views carry the table's policies (row filter, masks, hidden period), so SQL
        users read the same rows as the DataFrame reads.
        """
        self.current_rows().createOrReplaceTempView(f"{name}_current")
        self.history_rows().createOrReplaceTempView(f"{name}_history")
        self.all_versions().createOrReplaceTempView(f"{name}_versions")

    # ------------------------------------------------------------------ lookups
    def lookup(self, key_value, t: Instant) -> DataFrame:
        """Inline table function: rows as of ``t`` for one key, or all keys when ``None``.

        Returns no period columns.  Allowed for viewers without history access.
        """
        vf, vto = self.spec.period
        cond = self._as_of_cond(t)
        if key_value is not None:
            (key,) = self.spec.key
            cond = cond & (F.col(key) == F.lit(key_value))
        out = self._versions(cond)
        return self._finish(out, include_hidden=True).drop(vf, vto)

    def register_lookup(self, spark: SparkSession, name: str) -> None:
        """Register ``name(id, t)`` as a SQL table function over this table.

        ``SELECT * FROM name(42, TIMESTAMP_NTZ'2025-01-01 00:00:00')``; a NULL id reads
        every key.  The function reads temporary views of both sides, so it sees the
        same rows as :meth:`lookup` (row filter and masks applied to the views).
        """
        (key,) = self.spec.key
        vf, vto = self.spec.period
        cur_view, his_view = f"{name}__current", f"{name}__history"
        cur = self._current_side()
        his = self._history_side()
        unmask = self.viewer is not None and self.viewer.can_unmask
        if self.masks and not unmask:
            masked = {
                c: mask_partial(F.col(c), m.prefix, m.pad, m.suffix) for c, m in self.masks.items()
            }
            cur, his = cur.withColumns(masked), his.withColumns(masked)
        cur.createOrReplaceTempView(cur_view)
        his.createOrReplaceTempView(his_view)
        fields = [f for f in cur.schema.fields if f.name not in (vf, vto)]
        key_type = cur.schema[key].dataType.simpleString()
        ret = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        cols = ", ".join(f"`{f.name}`" for f in fields)
        body = " UNION ALL ".join(
            f"SELECT {cols} FROM {v} WHERE `{vf}` < `{vto}` AND `{vf}` <= t AND `{vto}` > t "
            f"AND (id IS NULL OR `{key}` = id)"
            for v in (cur_view, his_view)
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(id {key_type}, t TIMESTAMP_NTZ) "
            f"RETURNS TABLE ({ret}) RETURN {body}"
        )

    def as_of_join(
        self,
        probes: DataFrame,
        probe_key: str,
        probe_ts: str,
        columns: list[str] | None = None,
        bucketing: str | int | None = "adaptive",
    ) -> DataFrame:
        """For each probe row, every version of its key valid at the probe's time.

        See :func:`timeslice.operators.asof.as_of_join`.
        """
        from timeslice.operators.asof import as_of_join

        self._require_history_access()
        return as_of_join(
            self._versions(None), self.spec, probes, probe_key, probe_ts, columns, bucketing
        )

    # ------------------------------------------------------------------ catalog
    def summary(self) -> DataFrame:
        """Name, role and row count of each stored table (one aggregate per side)."""
        cur = self.current.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(self.spec.name).alias("table_name"), F.lit("current").alias("role"), "row_count"
        )
        his = self.history.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(self.spec.history_name).alias("table_name"),
            F.lit("history").alias("role"),
            "row_count",
        )
        return cur.unionByName(his)
