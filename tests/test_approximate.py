"""Approximate statistics stay within their stated error on the stored tables."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from hearthlens import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_median_rank_and_distinct_ids_within_bounds(spark, data_root, scale):
    data_dir = data_root / scale
    table = pq.read_table(data_dir / "house_sales.parquet", columns=["Neighborhood", "SalePrice", "Id"]).to_pylist()
    prices: dict[object, list[int]] = {}
    ids: dict[object, set[int]] = {}
    rows: dict[object, int] = {}
    for r in table:
        rows[r["Neighborhood"]] = rows.get(r["Neighborhood"], 0) + 1
        ids.setdefault(r["Neighborhood"], set()).add(r["Id"])
        if r["SalePrice"] is not None:
            prices.setdefault(r["Neighborhood"], []).append(r["SalePrice"])

    medians = jobs.approx_median_price_by_neighborhood(spark, str(data_dir)).collect()
    assert {r["Neighborhood"] for r in medians} == set(prices)
    for r in medians:
        values = sorted(prices[r["Neighborhood"]])
        n = len(values)
        assert r["priced"] == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["approx_median"]]
        assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n

    distinct = jobs.approx_distinct_sales_by_neighborhood(spark, str(data_dir)).collect()
    assert {r["Neighborhood"] for r in distinct} == set(rows)
    for r in distinct:
        exact = len(ids[r["Neighborhood"]])
        assert r["rows"] == rows[r["Neighborhood"]]
        assert abs(r["distinct_ids"] - exact) <= 0.05 * exact
        assert r["distinct_ids"] <= 1.05 * r["rows"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delivery_lag_profile(spark, data_root, scale):
    from compare import duckdb_rows

    data_dir = data_root / scale
    _, exact = duckdb_rows(
        data_dir,
        """
        WITH l AS (
            SELECT YrSold, MoSold,
                   CASE WHEN MoSold BETWEEN 1 AND 12 AND YrSold IS NOT NULL
                        THEN date_diff('day', make_date(YrSold, MoSold, 1), CAST(ingested_at AS DATE)) END AS lag
            FROM house_sales
        )
        SELECT YrSold, MoSold, COUNT(*), COUNT(lag), list_sort(list(lag) FILTER (WHERE lag IS NOT NULL)),
               COUNT(*) FILTER (WHERE lag >= 200)
        FROM l GROUP BY 1, 2
        """,
    )
    expected = {(r[0], r[1]): r for r in exact}
    result = jobs.delivery_lag_profile(spark, str(data_dir)).collect()
    assert len(result) == len(expected)
    for r in result:
        e = expected[(r["YrSold"], r["MoSold"])]
        assert (r["rows"], r["with_lag"], r["late_rows"]) == (e[2], e[3], e[5])
        lags = e[4] or []
        if not lags:
            assert r["median_lag_days"] is None
            continue
        target = math.ceil(len(lags) / 2)
        ranks = [i + 1 for i, v in enumerate(lags) if v == r["median_lag_days"]]
        assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * len(lags)
