"""Schema changes, history edits and reads that must be refused, and what succeeds instead."""

import pytest
from pyspark.sql import functions as F

from timeslice.operators import schema, writes
from timeslice.plans.common import customer_pair
from timeslice.table import HistoryAccessDenied, VersioningError, Viewer


@pytest.fixture(scope="module")
def pair(spark, sf001):
    return customer_pair(spark, sf001)


def test_required_column_without_default_is_refused(pair):
    with pytest.raises(VersioningError):
        schema.add_column(pair, "c_pager", "string", nullable=False)


def test_required_column_with_default_fills_history(pair):
    out = schema.add_column(pair, "c_mobile", "string", nullable=False, default="not given", max_len=20)
    assert out.history.where(F.col("c_mobile") != "not given").count() == 0
    assert out.history.count() == pair.history.count()


def test_key_and_period_cannot_be_dropped(pair):
    for name in ("c_custkey", "c_valid_from", "c_valid_to"):
        with pytest.raises(VersioningError):
            schema.drop_column(pair, name)


def test_rename_on_one_side_is_refused(pair):
    with pytest.raises(VersioningError):
        schema.rename_column(pair, "c_phone", "c_phone_number", side="history")


def test_narrowing_is_refused_until_values_are_cut(pair):
    assert not schema.alter_violations(pair, "c_address", max_len=30).isEmpty()
    with pytest.raises(VersioningError):
        schema.alter_column(pair, "c_address", max_len=30)
    cut = schema.alter_column(pair, "c_address", max_len=30, on_overflow="truncate")
    assert schema.alter_violations(cut, "c_address", max_len=30).isEmpty()
    assert cut.spec.widths["c_address"] == 30


def test_history_edits_need_versioning_off(pair):
    with pytest.raises(VersioningError):
        writes.delete_history(pair, F.col("c_valid_to") < F.col("c_valid_from"))
    off = schema.disable(pair)
    assert writes.delete_history(off, F.col("c_valid_to") < F.col("c_valid_from")).history.count() < pair.history.count()


def test_backfill_needs_versioning_off(pair):
    with pytest.raises(VersioningError):
        writes.backfill(pair, {"db_role": F.lit("A-H")}, None)


def test_period_columns_cannot_be_assigned(pair):
    with pytest.raises(VersioningError):
        writes.update(pair, {"c_valid_from": F.lit(None)}, None, "2025-11-06 00:00:00")


def test_key_change_into_a_taken_key_is_refused(pair):
    first, second = [r.c_custkey for r in pair.current.select("c_custkey").distinct().orderBy("c_custkey").limit(2).collect()]
    with pytest.raises(VersioningError):
        writes.update_key(pair, F.lit(second).cast("bigint"), F.col("c_custkey") == first, "2025-11-06 00:00:00")


def test_enable_refuses_dirty_history(spark, pair):
    with pytest.raises(VersioningError):
        schema.enable(spark, pair.current, pair.history, pair.spec, "2025-11-05 00:00:00")


def test_rekey_refuses_repeated_keys(pair):
    with pytest.raises(VersioningError):
        schema.rekey(pair, "customer_id", F.col("c_custkey"), "2025-11-06 00:00:00")


def test_viewer_without_history_rights_gets_lookups_only(pair):
    restricted = pair.view_as(Viewer("viewer_02", ("I-P",), history_access=False))
    for read in (
        restricted.current_rows,
        restricted.history_rows,
        restricted.all_versions,
        restricted.audit_trail,
        lambda: restricted.as_of("2025-01-01 00:00:00"),
        lambda: restricted.from_to("2024-01-01 00:00:00", "2024-02-01 00:00:00"),
        lambda: restricted.contained_in("2024-01-01 00:00:00", "2024-02-01 00:00:00"),
    ):
        with pytest.raises(HistoryAccessDenied):
            read()
    assert restricted.lookup(None, "2025-01-01 00:00:00").count() == pair.as_of("2025-01-01 00:00:00").count()
