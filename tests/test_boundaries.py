"""Hand-worked boundary cases of the four time-travel forms and of late writes.

One key; times are seconds after 2024-01-01.  History holds A [10,20), Z [20,20) and
B [20,30); the current row is C [30, open end).
"""

import datetime

import pytest
from pyspark.sql import functions as F

from timeslice.operators import writes
from timeslice.spec import OPEN_END, VersionSpec
from timeslice.table import VersionedTable, VersioningError

T0 = datetime.datetime(2024, 1, 1)
SPEC = VersionSpec(key=("k",), valid_from="vf", valid_to="vto")


def at(s):
    return T0 + datetime.timedelta(seconds=s)


@pytest.fixture(scope="module")
def vt(spark):
    schema = "k bigint, name string, vf timestamp_ntz, vto timestamp_ntz"
    hist = spark.createDataFrame([(1, "A", at(10), at(20)), (1, "Z", at(20), at(20)), (1, "B", at(20), at(30))], schema)
    cur = spark.createDataFrame([(1, "C", at(30), OPEN_END)], schema)
    return VersionedTable(cur, hist, SPEC)


def names(df):
    return sorted(r.name for r in df.collect())


def test_history_scan_keeps_zero_length(vt):
    assert names(vt.history_rows()) == ["A", "B", "Z"]


def test_all_versions_hide_zero_length(vt):
    assert names(vt.all_versions()) == ["A", "B", "C"]


@pytest.mark.parametrize("t,want", [(9, []), (10, ["A"]), (20, ["B"]), (30, ["C"])])
def test_as_of(vt, t, want):
    assert names(vt.as_of(at(t))) == want


def test_from_to(vt):
    assert names(vt.from_to(at(20), at(30))) == ["B"]
    assert names(vt.from_to(at(19), at(31))) == ["A", "B", "C"]


def test_contained_in(vt):
    assert names(vt.contained_in(at(10), at(30))) == ["A", "B"]
    assert names(vt.contained_in(at(11), at(29))) == []


def test_update_before_row_start_is_refused(vt):
    with pytest.raises(VersioningError):
        writes.update(vt, {"name": F.lit("D")}, None, at(29), check_time=True)


def test_update_at_row_start_leaves_zero_length_history(vt):
    out = writes.update(vt, {"name": F.lit("D")}, None, at(30), check_time=True)
    hist = {(r.name, r.vf, r.vto) for r in out.history_rows().collect()}
    assert ("C", at(30), at(30)) in hist
    assert names(out.current_rows()) == ["D"]
    assert names(out.all_versions()) == ["A", "B", "D"]


def test_delete_then_reinsert_leaves_a_gap(vt):
    gone = writes.delete(vt, None, at(40))
    back = writes.insert(gone, gone.history.where("name = 'C'").select("k", "name"), at(50))
    assert names(back.as_of(at(45))) == []
    assert names(back.as_of(at(50))) == ["C"]


def test_transaction_update_then_delete(vt):
    out = writes.transaction(
        vt,
        at(40),
        [lambda t, a: writes.update(t, {"name": F.lit("E")}, None, a), lambda t, a: writes.delete(t, None, a)],
    )
    hist = {(r.name, r.vf, r.vto) for r in out.history_rows().collect()}
    assert {("C", at(30), at(40)), ("E", at(40), at(40))} <= hist
    assert out.current_rows().count() == 0
    assert names(out.all_versions()) == ["A", "B", "C"]
