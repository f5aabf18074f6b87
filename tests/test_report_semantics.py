"""The eight reports on hand-built rows, compared in order with hand-worked results."""

from __future__ import annotations

from dataclasses import replace

import pytest

from hearthlens.plans import reports
from hearthlens.settings import DEFAULT_PARAMS, Household, SalesColumns

from fixtures import EDGE_ROWS, SALES_SCHEMA, TOPK_ROWS, TOPK_SCHEMA


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SALES_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_k_case(spark):
    df = spark.createDataFrame(TOPK_ROWS, TOPK_SCHEMA)
    cols = SalesColumns(sale_price="salePrice")
    params = replace(DEFAULT_PARAMS, kept_columns=("salePrice", "a", "c"), most_expensive_k=3, least_expensive_k=2)
    assert rows(reports.most_expensive_houses(df, cols, params)) == [(4000, "bcd", 4), (3000, "stu", 3), (2000, "jkl", 2)]
    assert rows(reports.least_expensive_houses(df, cols, params)) == [(1000, "abc", 1), (2000, "jkl", 2)]


def test_distribution_null_group_and_ties(edge):
    assert rows(reports.neighborhood_distribution(edge)) == [
        ("Birch", 3), ("Cedar", 3), ("Alder", 2), (None, 1), ("Dune", 1)
    ]


def test_avg_price_numeric_order_and_half_even(edge):
    assert rows(reports.neighborhood_avg_price(edge)) == [
        ("Dune", "1,100,000"), ("Cedar", "500,000"), ("Alder", "187,000"), (None, "120,000"), ("Birch", "95,000")
    ]


def test_most_and_least_expensive(edge):
    params = replace(DEFAULT_PARAMS, kept_columns=("SalePrice", "YearBuilt"), most_expensive_k=3, least_expensive_k=5)
    assert rows(reports.most_expensive_houses(edge, params=params)) == [(1200000, 2005), (1100000, 2006), (187001, 1991)]
    assert rows(reports.least_expensive_houses(edge, params=params)) == [
        (None, 1960), (90000, 1950), (100000, 1955), (120000, 1980), (150000, 1970)
    ]


def test_empty_kept_columns_is_an_error(edge):
    with pytest.raises(ValueError):
        reports.most_expensive_houses(edge, params=replace(DEFAULT_PARAMS, kept_columns=()))


def test_big_garage_share_is_a_fraction(edge):
    # Rating 8 and garage 1000 both miss; the NULL garage stays in the denominator: 1/8.
    assert rows(reports.big_garage_share(edge)) == [("0.12",)]


def test_big_garage_share_empty_population(edge):
    assert rows(reports.big_garage_share(edge.where("OverallCond < 3"))) == [(None,)]


def test_imputed_frontage_only_estimated_rows(edge):
    result = reports.imputed_frontage(edge)
    assert result.columns == edge.columns
    assert result.schema["LotFrontage"].dataType.simpleString() == "double"
    assert sorted((r["Id"], r["LotFrontage"]) for r in result.collect()) == [(3, 60.0), (8, None)]


def test_imputed_frontage_without_marker_is_empty(edge):
    assert reports.imputed_frontage(edge.where("LotFrontage IS NULL OR LotFrontage <> 'NA'")).count() == 0


def test_price_per_area_trend(edge):
    assert rows(reports.price_per_area_trend(edge)) == [
        (None, 2007, "20"), ("Alder", 2008, "28"), ("Birch", 2009, "12"), ("Birch", 2008, "10"),
        ("Cedar", 2010, "45"), ("Cedar", 2009, None), ("Dune", 2007, "100"),
    ]


def test_recommendation_boundaries(edge):
    assert rows(reports.neighborhood_recommendation(edge)) == [("Birch", 2), (None, 1), ("Alder", 1)]


@pytest.mark.parametrize(
    "household, expected_bedrooms, expected_ceiling",
    [
        (Household(family_size=1), 1, 187000),
        (Household(family_size=2), 1, 187000),
        (Household(budget=99_999), 4, 109_998),
        (Household(budget=20_000_000), 4, 22_000_000),
    ],
)
def test_household_parameters(spark, household, expected_bedrooms, expected_ceiling):
    # One made-up house just inside every limit and one just outside each.
    base = (1, "Elm", expected_ceiling, "1Fam", "1Story", 5, 1990, expected_bedrooms, 0, 0, "60", "Inside", 1, "Reg", 2008, household.cars)
    over_price = base[:2] + (expected_ceiling + 1,) + base[3:]
    few_rooms = base[:7] + (expected_bedrooms - 1,) + base[8:]
    df = spark.createDataFrame([base, over_price, few_rooms], SALES_SCHEMA)
    params = replace(DEFAULT_PARAMS, household=household)
    assert rows(reports.neighborhood_recommendation(df, params=params)) == [("Elm", 1)]
