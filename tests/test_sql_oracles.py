"""Each job that has reference SQL beside it equals that SQL run by DuckDB."""

import importlib

import pytest

from tests.oracle import assert_same

MODULES = [
    "timeslice.plans.customer_audit",
    "timeslice.plans.customer_feeds",
    "timeslice.plans.customer_reads",
    "timeslice.plans.customer_writes",
    "timeslice.plans.customer_schema",
    "timeslice.plans.customer_repair",
    "timeslice.plans.governance",
    "timeslice.plans.production",
    "timeslice.plans.restatement",
    "timeslice.plans.shared_tables",
    "timeslice.streaming.compaction",
]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{name.rsplit('.', 1)[1]}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder)
