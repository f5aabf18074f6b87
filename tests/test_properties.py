"""Laws that hold for any sales table, checked on generated made-up rows."""

from __future__ import annotations

from dataclasses import replace

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hearthlens.plans import reports
from hearthlens.settings import DEFAULT_PARAMS, Household

from fixtures import SALES_SCHEMA

NAMES = st.sampled_from(["Alder", "alder", " Alder", "Birch", "Vallée", None])
ROW = st.tuples(
    st.integers(1, 40),
    NAMES,
    st.one_of(st.none(), st.integers(0, 400).map(lambda v: v * 1000)),
    st.sampled_from(["Single", "Duplex"]),
    st.sampled_from(["OneStory", "TwoStory"]),
    st.one_of(st.none(), st.integers(1, 10)),
    st.integers(1900, 2010),
    st.one_of(st.none(), st.integers(0, 6)),
    st.one_of(st.none(), st.integers(0, 1500)),
    st.just(0),
    st.sampled_from(["NA", "60", "0", " 70", "48 ft", None]),
    st.sampled_from(["Interior", "Corner", None]),
    st.one_of(st.none(), st.integers(0, 20000)),
    st.sampled_from(["Regular", "Irregular"]),
    st.integers(2006, 2010),
    st.one_of(st.none(), st.integers(0, 4)),
)
TABLES = st.lists(ROW, min_size=0, max_size=30)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=TABLES)
def test_distribution_sums_to_rows_and_bounds_recommendation(spark, rows):
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    dist = {r[0]: r[1] for r in reports.neighborhood_distribution(df).collect()}
    assert sum(dist.values()) == len(rows)
    for name, count in reports.neighborhood_recommendation(df).collect():
        assert 1 <= count <= dist[name]


@SETTINGS
@given(rows=TABLES, budget=st.integers(0, 400_000), extra=st.integers(0, 200_000))
def test_recommendation_never_falls_as_budget_rises(spark, rows, budget, extra):
    df = spark.createDataFrame(rows, SALES_SCHEMA)

    def counts(b):
        params = replace(DEFAULT_PARAMS, household=Household(budget=b))
        return dict(map(tuple, reports.neighborhood_recommendation(df, params=params).collect()))

    low, high = counts(budget), counts(budget + extra)
    assert all(high.get(name, 0) >= n for name, n in low.items())


@SETTINGS
@given(rows=TABLES)
def test_share_is_null_or_a_fraction(spark, rows):
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    [(value,)] = reports.big_garage_share(df).collect()
    assert value is None or 0.0 <= float(value) <= 1.0


@SETTINGS
@given(rows=TABLES, parts=st.integers(1, 7))
def test_top_k_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    shuffled = df.repartition(parts)
    for report in (reports.most_expensive_houses, reports.least_expensive_houses):
        assert report(df).collect() == report(shuffled).collect()
