"""Masks act on read and keep stored values; row filters judge each version by its own role."""

import datetime

import pytest
from pyspark.sql import functions as F

from timeslice.operators import schema
from timeslice.sources.pairs import load_pair, save_pair
from timeslice.spec import OPEN_END, VersionSpec
from timeslice.table import VersioningError, VersionedTable, Viewer

SPEC = VersionSpec(key=("k",), valid_from="vf", valid_to="vto")
T = datetime.datetime(2024, 1, 1)


def test_partial_mask_examples(spark):
    df = spark.createDataFrame([("0123-4567890",), ("1234567",), ("12345678",), (None,), ("",)], "p string")
    pair = VersionedTable(
        df.select(F.lit(1).cast("bigint").alias("k"), "p", F.lit(T).cast("timestamp_ntz").alias("vf"),
                  F.lit(OPEN_END).cast("timestamp_ntz").alias("vto")),
        spark.createDataFrame([], "k bigint, p string, vf timestamp_ntz, vto timestamp_ntz"),
        SPEC,
    ).with_mask("p", 2, "xxx", 5)
    got = [r.p for r in pair.current_rows().collect()]
    assert got == ["01xxx67890", "xxx", "12xxx45678", None, "xxx"]
    assert [r.p for r in pair.drop_mask("p").current_rows().collect()] == ["0123-4567890", "1234567", "12345678", None, ""]
    assert [r.p for r in pair.view_as(Viewer("boss", can_unmask=True)).current_rows().collect()][0] == "0123-4567890"


def test_row_filter_on_current_only_leaks_history(spark):
    # One key whose role moved A-H -> I-P -> Q-Z; a viewer of A-H reads it.
    schema = "k bigint, role string, vf timestamp_ntz, vto timestamp_ntz"
    day = datetime.timedelta(days=1)
    hist = spark.createDataFrame([(1, "A-H", T, T + day), (1, "I-P", T + day, T + 2 * day)], schema)
    cur = spark.createDataFrame([(1, "Q-Z", T + 2 * day, OPEN_END)], schema)
    pair = VersionedTable(cur, hist, SPEC)
    viewer_roles = ["A-H"]

    def predicate():
        return F.col("role").isin(*viewer_roles)

    leaky = pair.with_row_filter(predicate, scope="current").all_versions()
    strict = pair.with_row_filter(predicate, scope="both").all_versions()
    assert sorted(r.role for r in leaky.collect()) == ["A-H", "I-P"]
    assert [r.role for r in strict.collect()] == ["A-H"]


def _masked_pair(spark):
    cols = "k bigint, p string, vf timestamp_ntz, vto timestamp_ntz"
    cur = spark.createDataFrame([(1, "0123-4567890", T, OPEN_END), (2, None, T, OPEN_END)], cols)
    return VersionedTable(cur, cur.where("false"), SPEC).with_mask("p", 2, "xxx", 5)


def test_masks_follow_schema_changes(spark):
    pair = _masked_pair(spark)
    renamed = schema.rename_column(pair, "p", "phone")
    assert [r.phone for r in renamed.current_rows().orderBy("k").collect()] == ["01xxx67890", None]
    assert schema.drop_column(pair, "p").current_rows().count() == 2
    with pytest.raises(VersioningError):
        schema.rename_column(pair, "p", "k")


def test_column_changes_are_checked_on_stored_values(spark):
    pair = _masked_pair(spark).with_row_filter(F.lit(False))
    assert [r.chars for r in schema.alter_violations(pair, "p", max_len=11).collect()] == [12]
    with pytest.raises(VersioningError):  # cutting long values doesn't fill missing ones
        schema.alter_column(pair, "p", max_len=11, nullable=False, on_overflow="truncate")


def test_an_empty_history_is_stored_with_its_columns(spark, tmp_path):
    pair = _masked_pair(spark)
    save_pair(pair, f"{tmp_path}/pair")
    stored = spark.read.parquet(f"{tmp_path}/pair/origin=history")
    assert stored.count() == 0 and stored.columns[:4] == ["k", "p", "vf", "vto"]
    assert load_pair(spark, f"{tmp_path}/pair", pair.current.schema, SPEC).current.count() == 2


def test_viewers_see_rows_of_their_roles_only(spark):
    columns = "k bigint, role string, vf timestamp_ntz, vto timestamp_ntz"
    day = datetime.timedelta(days=1)
    history = spark.createDataFrame([(1, "A-H", T, T + day), (2, "I-P", T, T + day), (3, None, T, T + day)], columns)
    current = spark.createDataFrame([(1, "I-P", T + day, OPEN_END), (2, "I-P", T + day, OPEN_END), (3, "Q-Z", T + day, OPEN_END)], columns)
    pair = VersionedTable(current, history, SPEC).with_role_filter("role")
    seen = lambda frame: sorted((r.k, r.role) for r in frame.collect())
    ana, owner, nobody = (pair.view_as(v) for v in (Viewer("ana", ("A-H", "Q-Z")), Viewer("boss", is_owner=True), Viewer("none")))
    assert seen(ana.all_versions()) == seen(ana.audit_trail()) == [(1, "A-H"), (3, "Q-Z")]
    assert seen(ana.lookup(None, T)) == seen(ana.history_rows()) == [(1, "A-H")]
    assert seen(ana.current_rows()) == [(3, "Q-Z")]
    assert seen(pair.with_role_filter("role", scope="current").view_as(ana.viewer).history_rows().where("k < 3")) == [(1, "A-H"), (2, "I-P")]
    assert owner.all_versions().count() == 6 and nobody.all_versions().count() == 0
    assert seen(schema.rename_column(ana, "role", "bucket").current_rows().withColumnRenamed("bucket", "role")) == [(3, "Q-Z")]
    with pytest.raises(VersioningError):
        schema.drop_column(pair, "role")
