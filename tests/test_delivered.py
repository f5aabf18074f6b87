"""Counts up to a time agree with comparing every request with every row, however time is sliced."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from hearthlens.plans.delivered import PLACE_GROUPS, _best_of_group, _dealt, delivered_best, delivered_counts


@pytest.mark.parametrize("slice_rows", [40, 1000])
def test_counts_equal_brute_force(spark, slice_rows):
    rng = random.Random(5)
    start = dt.datetime(2008, 1, 1)

    def some(first):
        return first, rng.randint(1, 4), rng.randint(0, 3), rng.randint(1, 9), start + dt.timedelta(days=rng.choice([0, 0, rng.randint(1, 30)]))

    rows = [some(rng.choice(["Elm", "Elm", "Oak", "", None])) for _ in range(300)]
    requests = [some(i) for i in range(60)]
    terms = "beds long, cars long, price long, time timestamp_ntz"
    sales = spark.createDataFrame(rows, f"place string, {terms}")
    asked = spark.createDataFrame(requests, f"request_id long, {terms}")
    expected = Counter(
        (i, place)
        for i, beds, cars, price, time in requests
        for place, x, y, p, t in rows
        if x >= beds and y >= cars and p <= price and t <= time
    )
    found = delivered_counts(sales, asked, slice_rows).collect()
    assert len(found) == len(expected) and {(r.request_id, r.place): r["count"] for r in found} == expected
    assert delivered_counts(sales.limit(0), asked, slice_rows).count() == 0


@pytest.mark.parametrize("slice_rows", [150, 10_000])
def test_best_places_equal_brute_force_without_a_row_per_place(spark, slice_rows):
    rng = random.Random(6)
    start, month = dt.datetime(2008, 1, 1), dt.timedelta(days=30)

    def some(first):
        return first, rng.randint(1, 3), rng.randint(0, 2), rng.randint(1, 9), start + dt.timedelta(days=rng.randint(0, 90))

    names = [None, "", *(f"Elm {i}" for i in range(60))]
    rows, requests = [some(rng.choice(names)) for _ in range(600)], [some(i) for i in range(40)]
    expected = {}
    for i, beds, cars, price, time in requests:
        fit = [(place, t) for place, x, y, p, t in rows if x >= beds and y >= cars and p <= price and t <= time + month]
        before, later = Counter(place for place, t in fit if t <= time), Counter(place for place, t in fit if t > time)
        if before and later:
            best = min(before, key=lambda place: (-before[place], place is not None, place or ""))
            expected[i] = (best, before[best], later[best], max(later.values()))
    terms = "beds long, cars long, price long, time timestamp_ntz"
    sales, asked = spark.createDataFrame(rows, f"place string, {terms}"), spark.createDataFrame(requests, f"request_id long, {terms}")
    found = delivered_best(sales, asked, month, slice_rows).where("before > 0 AND best_later > 0").collect()
    assert len(found) == len(expected) and {r[0]: tuple(r[1:]) for r in found} == expected

    dealt = _dealt(sales, asked, [dt.timedelta(0), month], slice_rows)
    passed_on = dealt.mapInArrow(_best_of_group, "request_id long, place string, before long, later long, best_later long")
    assert passed_on.groupBy("request_id").count().agg({"count": "max"}).first()[0] <= PLACE_GROUPS
