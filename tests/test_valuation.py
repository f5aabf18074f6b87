"""Learned house prices: accuracy on the year held out, and what predictions may depend on."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from hearthlens.operators.latest import latest_per_key
from hearthlens.plans.valuation import comparable_sales_valuation, sale_price_model

from test_plans import plan


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.001" / "house_sales.parquet"))


def test_predictions_beat_the_neighborhood_median(sales):
    latest = latest_per_key(sales, "Id", "ingested_at").where("YrSold IS NOT NULL").collect()
    year = max(r.YrSold for r in latest)
    prices: dict = {}
    for r in latest:
        if r.YrSold < year and (r.SalePrice or 0) > 0:
            prices.setdefault(r.Neighborhood, []).append(r.SalePrice)
    overall = median(p for group in prices.values() for p in group)
    predicted = {r.Id: r.predicted_price for r in sale_price_model(sales).collect()}
    asked = [r for r in latest if r.YrSold == year]
    assert predicted.keys() == {r.Id for r in asked} and all(p > 0 for p in predicted.values())
    priced = [r for r in asked if (r.SalePrice or 0) > 0]
    error = mean(abs(math.log(predicted[r.Id] / r.SalePrice)) for r in priced)
    baseline = mean(abs(math.log(median(prices.get(r.Neighborhood, [overall])) / r.SalePrice)) for r in priced)
    assert error <= 0.9 * baseline


def test_prices_of_the_latest_year_change_no_prediction(sales):
    year = sales.select(F.max("YrSold")).first()[0]
    changed = sales.withColumn("SalePrice", F.when(F.col("YrSold") == year, F.lit(1)).otherwise(F.col("SalePrice")))
    before, after = ({r.Id: r.predicted_price for r in sale_price_model(s).collect()} for s in (sales, changed))
    assert before.keys() == after.keys()
    assert all(math.isclose(before[i], after[i], rel_tol=1e-9) for i in before)


def test_nothing_to_learn_from(sales):
    assert sale_price_model(sales.where("YrSold = 2007")).count() == 0
    assert sale_price_model(sales.where("false")).count() == 0
    assert comparable_sales_valuation(sales.where("false")).count() == 0


@pytest.mark.parametrize(("months", "areas"), [(12, 40), (5, 40), (12, 2)])
def test_comparables_equal_those_of_all_pairs(spark, months, areas):
    rng = random.Random(4)
    # Made-up sales of one place over three years.
    made = [(i, dt.datetime(2010, 1, 1), rng.randint(1, 900), "Elm", "Single", rng.randint(2006, 2008), rng.randint(1, 12), rng.randint(1, areas)) for i in range(150)]
    schema = "Id long, ingested_at timestamp_ntz, SalePrice int, Neighborhood string, BldgType string, YrSold int, MoSold int, GrLivArea int"
    valued = comparable_sales_valuation(spark.createDataFrame(made, schema), k=3, months=months)
    month = {r[0]: 12 * r[5] + r[6] for r in made}
    expected = {}
    for r in made:
        near = sorted((abs(o[7] - r[7]), -month[o[0]], o[0], o[2]) for o in made if 1 <= month[r[0]] - month[o[0]] <= months)[:3]
        expected[r[0]] = (len(near), median(o[3] for o in near) if near else None)
    assert {r.Id: (r.comparables, r.estimate) for r in valued.collect()} == expected
    # Offers are copied for each month after they are dealt, not before.
    text = plan(valued)
    assert text.index("Generate explode(CASE WHEN asked") < text.index("Exchange hashpartitioning(place")
    # The copies are sorted once, by area within each month, and not gathered into arrays before that.
    copied = text[: text.index("Generate explode(CASE WHEN asked")]
    assert "collect_list" not in copied and copied.count("Sort [place") == 1


def test_sales_with_missing_values_offer_and_ask_nothing(spark):
    # Made-up sales of one place, in two months; id 1 was delivered twice.
    made = [
        (1, 1, 100, "Elm", "Single", 2008, 1, 50),
        (1, 1, 100, "Elm", "Single", 2008, 1, 50),
        (2, 1, None, "Elm", "Single", 2008, 1, 50),
        (3, 1, 300, "Elm", "Single", 2008, 1, None),
        (4, 1, 400, None, "Single", 2008, 1, 50),
        (5, 1, 500, "Elm", "Single", 2008, 2, 60),
        (6, 1, 600, "Elm", "Single", None, 2, 60),
        (7, 1, 700, None, "Single", 2008, 2, 60),
        (8, 1, None, "Elm", "Single", 2008, 2, 60),
    ]
    sales = spark.createDataFrame(made, "Id long, ingested_at int, SalePrice int, Neighborhood string, BldgType string, YrSold int, MoSold int, GrLivArea int")
    valued = {r.Id: (r.SalePrice, r.comparables, r.estimate, r.price_ratio) for r in comparable_sales_valuation(sales).collect()}
    nothing = {i: (price, 0, None, None) for i, price in ((1, 100), (2, None), (3, 300), (4, 400), (6, 600), (7, 700))}
    assert valued == nothing | {5: (500, 1, 100.0, 5.0), 8: (None, 1, 100.0, None)}
