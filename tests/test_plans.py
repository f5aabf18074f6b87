"""Physical plans: filters and columns reach the scan, top-k never sorts the table,
aggregates combine before the shuffle, and nothing is evaluated in Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from hearthlens import jobs
from hearthlens.operators import latest as latest_module
from hearthlens.operators.latest import latest_per_key


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        jobs.neighborhood_distribution,
        jobs.neighborhood_avg_price,
        jobs.most_expensive_houses,
        jobs.big_garage_share,
        jobs.imputed_frontage,
        jobs.price_per_area_trend,
        jobs.neighborhood_recommendation,
        jobs.household_recommendations,
        jobs.household_cheapest_matches,
        jobs.frontage_imputation_backtest,
        jobs.csv_file_validation,
    ],
)
def test_no_python_evaluation(spark, data_dir, job):
    text = plan(job(spark, data_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_is_take_ordered(spark, data_dir):
    for job in (jobs.most_expensive_houses, jobs.least_expensive_houses):
        text = plan(job(spark, data_dir))
        assert "TakeOrderedAndProject" in text
        assert "Exchange rangepartitioning" not in text


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_dir):
    text = plan(jobs.neighborhood_recommendation(spark, data_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<Neighborhood:string,SalePrice:int,BedroomAbvGr:int,GarageCars:int>" in scan
    assert "PushedFilters: [IsNotNull(BedroomAbvGr), IsNotNull(GarageCars), IsNotNull(SalePrice)" in scan


def test_aggregates_combine_before_shuffle(spark, data_dir):
    for job in (jobs.neighborhood_distribution, jobs.sales_latest_version_rows, jobs.approx_median_price_by_neighborhood):
        text = plan(job(spark, data_dir))
        assert "partial_" in text


def test_per_group_top_k_limits_before_shuffle(spark, data_dir):
    text = plan(jobs.most_expensive_per_neighborhood(spark, data_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_marker_rows_are_not_shuffled(spark, data_dir):
    for job in (jobs.imputed_frontage, jobs.frontage_completed_sales, jobs.frontage_imputation_with_fallback):
        text = plan(job(spark, data_dir))
        assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


def test_latest_version_is_shuffled_once(spark, data_dir):
    text = plan(jobs.sales_latest_version_rows(spark, data_dir).sortWithinPartitions("Id"))
    assert text.count("Exchange ") == 1


def test_latest_version_is_sorted_once(spark, data_dir):
    text = plan(jobs.sales_latest_version_rows(spark, data_dir).sortWithinPartitions("Id"))
    assert text.count("- Sort [") == 1


def test_latest_version_of_frequent_keys(spark):
    rows = [(1, 5, "b"), (1, 3, "a"), (1, 5, "b"), (2, 1, "c"), (None, 2, "e"), (None, 1, "d")]
    df = spark.createDataFrame(rows, "id long, at long, text string")
    for frequent_rows in (2, 100, None):
        latest = latest_per_key(df, "id", "at", frequent_rows).collect()
        assert sorted(map(tuple, latest), key=str) == [(1, 5, "b"), (2, 1, "c"), (None, 2, "e")]


def test_latest_version_of_a_large_table_is_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(latest_module, "TASK_ROWS", 2)
    df = spark.range(60).selectExpr("id % 30 AS id", "id AS at", "string(id) AS text")
    latest = latest_per_key(df, "id", "at")
    assert latest.rdd.getNumPartitions() == 30
    assert sorted(map(tuple, latest.collect())) == [(i, i + 30, str(i + 30)) for i in range(30)]
