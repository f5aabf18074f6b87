"""Curated sales: spellings, impossible values and what running it twice changes. All names are made up."""

from __future__ import annotations

import datetime as dt

from hearthlens.plans.curation import curated_sales, neighborhood_distribution_folded
from hearthlens.plans.history import neighborhood_price_history_as_known

COMPOSED, DECOMPOSED = "Vallée", "Vallée"
SCHEMA = "Id long, Neighborhood string, SalePrice int, LotArea int, YearBuilt int, YrSold int, ingested_at timestamp_ntz"
T = dt.datetime(2008, 1, 31, 23, 59)


def test_spellings_fold_and_null_stays_apart(spark):
    names = [COMPOSED, COMPOSED, DECOMPOSED, "VALLÉE ", "Oak", "oak", "Oak  Hill", "", "  ", None]
    rows = neighborhood_distribution_folded(spark.createDataFrame([(n,) for n in names], "Neighborhood string")).collect()
    assert [tuple(r) for r in rows] == [(COMPOSED, 4), ("", 2), ("Oak", 2), (None, 1), ("Oak  Hill", 1)]


def test_curated_rows_name_their_problems_and_stay_as_they_are(spark):
    rows = [
        (1, "Oak", 100, 10, 2000, 2005, T),
        (1, "Oak", 0, 0, 2006, 2005, T + dt.timedelta(minutes=1)),
        (2, "Oak", None, None, None, None, T),
        (3, " oak", 5, -1, 2005, 2005, T),
        (4, None, 5, 5, 2005, 2005, T),
    ]
    once = curated_sales(spark.createDataFrame(rows, SCHEMA))
    got = {r.Id: (r.Neighborhood, r.problems) for r in once.collect()}
    assert got == {1: ("Oak", ["LotArea", "SalePrice", "YearBuilt"]), 2: ("Oak", []), 3: ("Oak", ["LotArea"]), 4: (None, [])}
    twice = curated_sales(once.drop("problems"))
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))
    assert curated_sales(spark.createDataFrame([], SCHEMA)).count() == 0


def test_history_moves_a_corrected_sale_and_fills_quiet_months(spark):
    rows = [(1, "Oak", 100, 1, 1, 1, T), (1, "Oak", 100, 1, 1, 1, T), (2, "Oak", None, 1, 1, 1, T), (1, "Elm", 300, 1, 1, 1, dt.datetime(2008, 3, 1))]
    got = [tuple(r) for r in neighborhood_price_history_as_known(spark.createDataFrame(rows, SCHEMA)).collect()]
    jan, feb, mar = dt.date(2008, 1, 31), dt.date(2008, 2, 29), dt.date(2008, 3, 31)
    assert got == [(jan, "Oak", 2, 100.0), (feb, "Oak", 2, 100.0), (mar, "Elm", 1, 300.0), (mar, "Oak", 1, None)]
    assert neighborhood_price_history_as_known(spark.createDataFrame([], SCHEMA)).count() == 0
