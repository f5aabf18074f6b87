"""The distributed running total agrees with a plain cumulative sum, across partitions."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from hearthlens.operators.running import running_total
from hearthlens.sources.keyed_table import write_keyed_table


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_running_total_matches_cumulative_sum(spark, partitions):
    rng = random.Random(7)
    rows = [(k, rng.randint(0, 5)) for k in rng.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "k long, w long")
    got = {r["k"]: r["total"] for r in running_total(df, ["k"], "w", "total", partitions).collect()}
    total = 0
    for k, w in sorted(rows):
        total += w
        assert got[k] == total
    assert len(got) == len(rows)


def test_keyed_table_files_cover_disjoint_sorted_ranges(spark, tmp_path):
    rng = random.Random(3)
    ids = rng.sample(range(1_000_000), 2_000)
    df = spark.createDataFrame([(i, i % 7) for i in ids], "Id long, v long")
    write_keyed_table(df, str(tmp_path), "Id", partitions=4)
    files = sorted(p for p in tmp_path.iterdir() if p.name.startswith("part-"))
    ranges = []
    for f in files:
        keys = pq.read_table(f, columns=["Id"]).column(0).to_pylist()
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert sum(pq.read_table(f).num_rows for f in files) == len(ids)
