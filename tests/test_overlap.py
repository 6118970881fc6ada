import random
from datetime import datetime, timedelta

import duckdb
import pytest

from timeslice.operators.overlap import overlap_join, reference_gaps
from timeslice.plans.references import EMPLOYEE_PERIOD, _employees, employee_reference_gaps, item_employee_history
from timeslice.plans.production import start_line_versioning

# Every pair of versions that share a key and time, and each instant at which something changes.
JOIN = """SELECT a.*, b.*, greatest(a_from, b_from), least(a_to, b_to) FROM a JOIN b ON a.k = b.j
WHERE greatest(a_from, b_from) < least(a_to, b_to)"""
GAPS = """
WITH life AS (SELECT id, k, min(a_from) AS s, max(a_to) AS e FROM a WHERE k IS NOT NULL GROUP BY id, k),
cut AS (SELECT id, k, e, s AS t FROM life UNION SELECT id, k, e, greatest(s, least(e, x)) FROM life JOIN (SELECT j, b_from AS x FROM b UNION SELECT j, b_to FROM b) ON k = j),
piece AS (SELECT id, k, t, coalesce(lead(t) OVER (PARTITION BY id, k ORDER BY t), e) AS u FROM cut),
open AS (SELECT * FROM piece p WHERE t < u AND NOT EXISTS (SELECT 1 FROM b WHERE j = p.k AND b_from <= p.t AND p.t < b_to)),
grouped AS (SELECT *, sum(CASE WHEN before = t THEN 0 ELSE 1 END) OVER (PARTITION BY id, k ORDER BY t) AS g
  FROM (SELECT *, lag(u) OVER (PARTITION BY id, k ORDER BY t) AS before FROM open))
SELECT id, k, min(t), max(u) FROM grouped GROUP BY id, k, g"""


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def expected(sql, **tables):
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table.toArrow())
    return sorted(con.execute(sql).fetchall(), key=repr)


@pytest.fixture(scope="module")
def versions(spark):
    """Made-up versions: one key holds most of them, many begin at the same instant, some are inverted."""
    rng = random.Random(4)
    start = datetime(2025, 1, 1)

    def side(n, same):
        for i in range(n):
            begin = start + timedelta(hours=0 if rng.random() < same else rng.randint(0, 300))
            yield rng.randint(0, 40), rng.choice([1, 1, 1, 1, 2, 3, 4, None]), begin, begin + timedelta(hours=rng.choice([-1, 0, 1, 2, 5, 200]))

    left = spark.createDataFrame(list(side(500, 0.6)), "id int, k int, a_from timestamp_ntz, a_to timestamp_ntz")
    right = spark.createDataFrame([r[1:] for r in side(60, 0.1)], "j int, b_from timestamp_ntz, b_to timestamp_ntz").where("j is null or j < 4")
    return left, right


PERIODS = ("a_from", "a_to"), ("b_from", "b_to")


@pytest.mark.parametrize("rows_per_block", [50_000, 40, 3])
def test_join_equals_every_pair(spark, versions, rows_per_block):
    left, right = versions
    assert rows_of(overlap_join(left, right, ("k", "j"), *PERIODS, rows_per_block)) == expected(JOIN, a=left, b=right) != []


@pytest.mark.parametrize("rows_per_block", [50_000, 5])
def test_gaps_equal_those_between_all_instants(spark, versions, rows_per_block):
    left, right = versions
    left = left.where("a_from < a_to")
    got = reference_gaps(left, ["id", "k"], "k", PERIODS[0], right.where("b_from < b_to"), "j", PERIODS[1], rows_per_block)
    assert rows_of(got) == expected(GAPS, a=left, b=right.where("b_from < b_to")) != []


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_items_and_employees(spark, request, scale):
    folder = request.getfixturevalue(scale)
    items = start_line_versioning(spark, folder).selectExpr("production_id as id", "production_employee_id as k", "valid_from as a_from", "valid_to as a_to", "production_status_id as status", "production_station_id as station")
    employees = _employees(spark, folder).withColumnsRenamed({"c_custkey": "j", **dict(zip(EMPLOYEE_PERIOD, PERIODS[1]))})
    columns = "a.id, status, station, j, c_mktsegment, c_acctbal, greatest(a_from, b_from), least(a_to, b_to)"
    assert rows_of(item_employee_history(spark, folder)) == expected(JOIN.replace("a.*, b.*, greatest(a_from, b_from), least(a_to, b_to)", columns), a=items, b=employees)
    assert rows_of(employee_reference_gaps(spark, folder)) == expected(GAPS, a=items, b=employees)
