"""The price index equals ordinary least squares over all variables at once. All sales are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from hearthlens.plans.price_index import house_price_index

SCHEMA = (
    "Id long, Neighborhood string, YrSold int, MoSold int, SalePrice int, LotArea int, GrLivArea int, "
    "OverallCond int, YearBuilt int, GarageCars int, ingested_at timestamp_ntz"
)


def _sales(count):
    rng = random.Random(8)
    return [
        (i, rng.choice(["Elm", "Oak", "Fir"]), 2006 + i % 2, rng.randint(1, 3), rng.randint(50_000, 300_000), rng.randint(2000, 9000),
         rng.randint(500, 3000), rng.randint(1, 9), rng.randint(1900, 2005), rng.randint(0, 3), dt.datetime(2008, 1, 1))
        for i in range(count)
    ]


def _index(spark, rows):
    return {(r.YrSold, r.MoSold): (r.sales, r.price_index) for r in house_price_index(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_index_equals_least_squares(spark):
    rows = _sales(200)
    months, places = sorted({r[2:4] for r in rows}), ["Elm", "Oak", "Fir"]
    x = [
        [r[1] == p for p in places] + [r[2:4] == m for m in months[1:]] + [math.log(r[5]), math.log(r[6]), *r[7:10]] for r in rows
    ]
    effects = np.linalg.lstsq(np.array(x, float), np.log([r[4] for r in rows]), rcond=None)[0]
    expected = [100.0, *(100 * np.exp(effects[3 : 2 + len(months)]))]
    found = _index(spark, rows)
    assert [found[m][1] for m in months] == pytest.approx(expected, rel=1e-8)
    assert sum(n for n, _ in found.values()) == 200


def test_month_without_a_link_to_others_has_no_index(spark):
    rows = _sales(120)
    apart = [(1000 + i, "Far", 2007, 9, *r[4:]) for i, r in enumerate(rows[:8])]
    broken = [(2000, "Elm", 2007, 10, 0, *rows[0][5:]), (2001, None, 2007, 11, *rows[0][4:])]
    found = _index(spark, rows + apart + broken)
    assert found[2007, 9] == (8, None) and (2007, 10) not in found and (2007, 11) not in found
    assert all(index is not None for when, (_, index) in found.items() if when != (2007, 9))
    assert _index(spark, broken) == {}
