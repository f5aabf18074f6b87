"""Folding neighborhood spellings, against a plain Python fold (trim spaces, NFC, casefold)."""

from __future__ import annotations

import unicodedata

import pyarrow.parquet as pq
import pytest

from hearthlens import jobs
from hearthlens.plans.profiles import neighborhood_name_variants


def fold(name):
    return None if name is None else unicodedata.normalize("NFC", name.strip(" ")).casefold()


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_matches_python_fold(spark, data_root, scale):
    names = pq.read_table(data_root / scale / "house_sales.parquet", columns=["Neighborhood"]).column(0).to_pylist()
    per_spelling: dict = {}
    for name in names:
        per_spelling[name] = per_spelling.get(name, 0) + 1
    groups: dict = {}
    for name, rows in per_spelling.items():
        groups.setdefault(fold(name), []).append((name, rows))
    expected = []
    for members in groups.values():
        top = min(members, key=lambda m: (-m[1], (m[0] is not None, m[0] or "")))
        total = sum(r for _, r in members)
        expected.append((top[0], len(members), total, total - top[1]))
    result = [tuple(r) for r in jobs.neighborhood_name_variants(spark, str(data_root / scale)).collect()]
    assert sorted(result, key=repr) == sorted(expected, key=repr)
    assert sum(r[2] for r in result) == len(names)


def test_small_variants(spark):
    # Made-up spellings: case, spaces and a decomposed accent fold together.
    rows = [("Vallée",), ("Vallée",), ("VALLÉE",), (" Vallée ",), ("Oak",), (None,)]
    df = spark.createDataFrame(rows, "Neighborhood string")
    assert [tuple(r) for r in neighborhood_name_variants(df).collect()] == [
        ("Vallée", 3, 4, 2), (None, 1, 1, 0), ("Oak", 1, 1, 0)
    ]
