import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from timeslice.sources.time_blocks import LEVELS, TimeBlocks
from timeslice.spec import OPEN_END, VersionSpec

SPEC = VersionSpec(key=("k",), valid_from="a", valid_to="b")
INSTANTS = ["2020-01-01 00:00:00", "2023-12-31 23:59:59", "2024-01-01 00:00:00", "2024-02-29 12:00:00", "9999-01-01 00:00:00"]


@pytest.fixture(scope="module")
def versions(spark):
    """Made-up versions from seconds to centuries, many of them around midnight."""
    rng = random.Random(8)
    rows = []
    for key in range(3000):
        start = datetime(2019, 1, 1) + timedelta(days=rng.randint(0, 2200), seconds=rng.choice([0, 0, 1, 43200, 86399]))
        end = start + timedelta(seconds=rng.choice([-5, 0, 1, 86399, 86400, 10**6, 10**8]))
        rows.append((key % 700, start, OPEN_END if rng.random() < 0.1 else end))
    return spark.createDataFrame(rows, "k int, a timestamp_ntz, b timestamp_ntz")


def test_reads_equal_the_whole_table(spark, versions, tmp_path):
    stored = TimeBlocks.save(versions, str(tmp_path / "blocks"), SPEC)
    whole = versions.collect()
    for t in INSTANTS:
        at = datetime.fromisoformat(t)
        want = sorted((at, *r) for r in whole if r.a <= at < r.b)
        assert sorted(map(tuple, stored.as_of([t]).collect())) == want
    together = sorted((datetime.fromisoformat(t), *r) for t in INSTANTS for r in whole if r.a <= datetime.fromisoformat(t) < r.b)
    assert sorted(map(tuple, stored.as_of(INSTANTS).collect())) == together


def test_a_read_opens_one_block_of_each_level(spark, versions, tmp_path):
    stored = TimeBlocks.save(versions, str(tmp_path / "blocks"), SPEC)
    folder = F.regexp_extract("_metadata.file_path", "time_level=.*/", 0)
    blocks = stored.near(["2022-05-05 00:00:00"]).select(folder).distinct().count()
    every = spark.read.parquet(str(tmp_path / "blocks")).select(folder).distinct().count()
    assert blocks <= LEVELS < every / 4
