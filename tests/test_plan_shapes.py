"""Plans keep filters in the scans and avoid cross products and Python UDFs."""

import contextlib
import io

from pyspark.sql import functions as F

from timeslice.operators import writes
from timeslice.plans import customer_reads, customer_writes, governance, production
from timeslice.plans.common import customer_pair


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_time_filters_reach_both_parquet_scans(spark, sf001):
    text = plan_text(customer_reads.as_of(spark, sf001))
    assert text.count("PushedFilters: [IsNotNull(c_valid_from), IsNotNull(c_valid_to), LessThanOrEqual(c_valid_from") == 2


def test_projection_prunes_columns(spark, sf001):
    text = plan_text(customer_reads.union_distinct(spark, sf001))
    assert "ReadSchema: struct<c_custkey:bigint,c_name:string>" in text


def test_no_cartesian_or_nested_loop_joins(spark, sf001):
    for df in (
        governance.publish_governed_history(spark, sf001),
        governance.row_filter_history(spark, sf001),
        governance.restricted_snapshot(spark, sf001),
        customer_reads.as_of_join(spark, sf001),
        production.snapshot_diff(spark, sf001),
    ):
        text = plan_text(df)
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text


def test_batch_jobs_run_no_python(spark, sf001):
    for df in (
        customer_writes.customer_change_apply(spark, sf001),
        production.production_change_apply(spark, sf001),
        customer_reads.as_of_join(spark, sf001),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_chained_updates_read_the_current_side_once_each(spark, sf001):
    pair, scans = customer_pair(spark, sf001), []
    for i in range(1, 5):
        pair = writes.update(pair, {"c_acctbal": F.col("c_acctbal") + 1}, F.col("c_custkey") % 10 == i, f"2025-11-0{i} 12:00:00")
        scans.append(plan_text(pair.audit_trail()).split("\n\n")[0].count("Scan parquet"))
    assert len({b - a for a, b in zip(scans, scans[1:])}) == 1


def test_duration_quantiles_keep_no_summary_per_station_in_memory(spark, sf001):
    """Such summaries can't be spilled, and a task may hold very many stations."""
    text = plan_text(production.version_duration_quantiles(spark, sf001))
    assert "ObjectHashAggregate" not in text
    assert "BroadcastExchange" not in text
