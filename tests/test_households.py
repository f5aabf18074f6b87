"""Household queries: the row-copy path for many threshold classes, and hand-checked cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hearthlens.plans import households
from hearthlens.settings import DEFAULT_COLUMNS

from compare import assert_same_rows, duckdb_rows, expected_sql
from fixtures import SALES_SCHEMA

REQUEST_SCHEMA = "request_id long, requested_at timestamp_ntz, family_size int, nb_cars int, budget long, budget_margin_percent int"


def test_requests_beyond_every_house_match_nothing(spark, data_root):
    """Thresholds at the 32-bit maximum change no other answer."""
    sales = spark.read.parquet(str(data_root / "sf0.001/house_sales.parquet"))
    requests = spark.read.parquet(str(data_root / "sf0.001/household_requests.parquet"))
    most = 2**31 - 1
    extreme = requests.limit(3).withColumn("request_id", -F.col("request_id") - 1)
    beyond = extreme.withColumn("family_size", F.lit(most)).unionByName(
        extreme.withColumn("request_id", F.col("request_id") - 1000).withColumn("nb_cars", F.lit(most))
    )
    for answer in (households.household_recommendations, households.household_recommendations_as_of):
        assert sorted(answer(sales, requests.unionByName(beyond)).collect(), key=str) == sorted(answer(sales, requests).collect(), key=str)


def test_as_of_counts_rows_delivered_at_the_request_instant(spark):
    # Made-up sales and requests: one house delivered exactly when the first request
    # is made, one a day later; a request with a NULL budget suits nothing.
    base = (1, "Elm", 100000, "1Fam", "1Story", 5, 1990, 4, 0, 0, "60", "Inside", 1, "Reg", 2008, 2)
    sales = spark.createDataFrame([base, (2,) + base[1:]], SALES_SCHEMA)
    sales = sales.withColumn(
        "ingested_at",
        F.when(F.col("Id") == 1, F.lit(dt.datetime(2008, 1, 1))).otherwise(F.lit(dt.datetime(2008, 1, 2))).cast("timestamp_ntz"),
    )
    requests = spark.createDataFrame(
        [
            (10, dt.datetime(2008, 1, 1), 5, 2, 170000, 10),
            (11, dt.datetime(2008, 1, 3), 5, 2, 170000, 10),
            (12, dt.datetime(2008, 1, 3), 5, 2, None, 10),
        ],
        REQUEST_SCHEMA,
    )
    result = sorted(tuple(r) for r in households.household_recommendations_as_of(sales, requests).collect())
    assert result == [(10, "Elm", 1), (11, "Elm", 2)]
    plain = sorted(tuple(r) for r in households.household_recommendations(sales, requests).collect())
    assert plain == [(10, "Elm", 2), (11, "Elm", 2)]


def test_many_signatures_are_dealt_to_more_tasks(spark, monkeypatch):
    # Made-up sales and requests: every request meets every neighborhood.
    sales = spark.range(200).selectExpr(
        "id AS Id", "concat('N', id % 20) AS Neighborhood", "int(id) AS SalePrice", "3 AS BedroomAbvGr", "1 AS GarageCars", "timestamp_ntz'2008-01-01' AS ingested_at"
    )
    requests = spark.range(50).selectExpr("id AS request_id", "timestamp_ntz'2009-01-01' AS requested_at", "2 AS family_size", "1 AS nb_cars", "150 + id AS budget", "0 AS budget_margin_percent")
    monkeypatch.setattr(households, "SWEPT_ROWS", 100)
    rows, terms, bounds = households._prepare(sales, requests, DEFAULT_COLUMNS)
    counts = households.signature_counts(rows, bounds.clamp(terms), bounds)
    # 200 prices, and 50 requests in each of 20 neighborhoods.
    assert counts.rdd.getNumPartitions() == 12
    found = {(r["__p"], r["__n"]): r["count"] for r in counts.collect()}
    assert found == {(150 + i, f"N{n}"): len(range(n, 151 + i, 20)) for i in range(50) for n in range(20)}
