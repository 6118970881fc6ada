"""A stored pair reloads unchanged, and month-pruned time travel equals the full reads."""

import contextlib
import io
import os
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.oracle import norm
from timeslice.plans.common import customer_pair
from timeslice.sources.pairs import StoredPair, load_pair, save_pair
from timeslice.spec import CUSTOMERS


@pytest.fixture(scope="module")
def stored(spark, sf001):
    pair = customer_pair(spark, sf001)
    folder = os.path.join(tempfile.mkdtemp(prefix="pair-"), "pair")
    save_pair(pair, folder)
    return pair, StoredPair(spark, folder, pair.current.schema, CUSTOMERS), folder


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_reload_is_identical(spark, stored):
    pair, _, folder = stored
    back = load_pair(spark, folder, pair.current.schema, CUSTOMERS)
    assert rows(back.audit_trail()) == rows(pair.audit_trail())


@pytest.mark.parametrize(
    "read",
    [
        lambda p: p.as_of("2025-01-01 00:00:00"),
        lambda p: p.as_of("2023-03-15 12:00:00"),
        lambda p: p.as_of("2024-6-1"),
        lambda p: p.as_of(datetime(2024, 6, 1)),
        lambda p: p.as_of(F.lit("2024-06-01")),
        lambda p: p.from_to("2024-06-01 00:00:00", "2024-07-01 00:00:00"),
        lambda p: p.contained_in("2024-01-01 00:00:00", "2024-07-01 00:00:00"),
        lambda p: p.contained_in("2024-01-01 00:00:00", "9999-12-31 23:59:59"),
    ],
)
def test_pruned_reads_equal_full_reads(stored, read):
    pair, sp, _ = stored
    assert rows(read(sp)) == rows(read(pair))


def test_as_of_prunes_history_months(stored):
    _, sp, _ = stored
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        sp.as_of("2025-01-01 00:00:00").explain("formatted")
    import re

    assert re.search(r"PartitionFilters: \[.*\(end_month#\d+ >= 2025-01\)", buf.getvalue())
