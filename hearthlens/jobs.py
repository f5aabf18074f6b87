"""Ready-to-run jobs: each reads the stored tables under ``data_dir`` and returns its result.

``data_dir`` holds one Parquet table per name (``house_sales.parquet``, ...). Every
job reads whole tables; nothing is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.plans import curation, frontage, history, households, price_index, profiles, reports, valuation
from hearthlens.plans.suite import run_report_suite, run_reports_by_need
from hearthlens.settings import DEFAULT_COLUMNS
from hearthlens.sources.csv_files import read_delimited, require_columns, write_delimited
from hearthlens.operators.latest import latest_per_key
from hearthlens.session import new_run_dir
from hearthlens.sources.deliveries import delivery_faults, parse_deliveries, write_deliveries
from hearthlens.sources.upsert import UpsertTable
from hearthlens.sources.tables import CSV_LINES, REQUESTS, SALES, read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES)


def neighborhood_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.neighborhood_distribution(_sales(spark, data_dir))


def neighborhood_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.neighborhood_avg_price(_sales(spark, data_dir))


def most_expensive_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_expensive_houses(_sales(spark, data_dir))


def least_expensive_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.least_expensive_houses(_sales(spark, data_dir))


def big_garage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.big_garage_share(_sales(spark, data_dir))


def imputed_frontage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.imputed_frontage(_sales(spark, data_dir))


def price_per_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_per_area_trend(_sales(spark, data_dir))


def neighborhood_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.neighborhood_recommendation(_sales(spark, data_dir))


def neighborhood_year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.neighborhood_year_distribution(_sales(spark, data_dir))


def neighborhood_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.neighborhood_price_summary(_sales(spark, data_dir))


def big_garage_share_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.big_garage_share_by_neighborhood(_sales(spark, data_dir))


def most_expensive_per_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.most_expensive_per_neighborhood(_sales(spark, data_dir))


def price_per_area_trend_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.price_per_area_trend_yoy(_sales(spark, data_dir))


def recommendation_budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.recommendation_budget_curve(_sales(spark, data_dir))


def approx_median_price_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_median_price_by_neighborhood(_sales(spark, data_dir))


def approx_distinct_sales_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_distinct_sales_by_neighborhood(_sales(spark, data_dir))


def frontage_donor_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return frontage.frontage_donor_ratios(_sales(spark, data_dir))


def frontage_completed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return frontage.frontage_completed_sales(_sales(spark, data_dir))


def frontage_imputation_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return frontage.frontage_imputation_with_fallback(_sales(spark, data_dir))


def frontage_imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return frontage.frontage_imputation_backtest(_sales(spark, data_dir))


def sales_latest_version_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered row of every sale id, without writing it anywhere."""
    return latest_per_key(_sales(spark, data_dir), "Id", "ingested_at")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: accepted or not, missing required columns, data and malformed lines."""
    return parse_deliveries(_lines(spark, data_dir)).files


def house_csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered file, write typed rows, quarantine and file report under the
    session's shared folder, and return the typed table as written."""
    out = new_run_dir(spark, "house_csv_typed_load")
    paths = write_deliveries(_lines(spark, data_dir), out)
    return spark.read.parquet(paths["typed"])


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table projected to the 15 report columns, or an error naming each missing one."""
    required = list(DEFAULT_COLUMNS.required())
    return require_columns(_sales(spark, data_dir), required).select(*required)


def delimited_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean-price report as ';'-separated text with a header and read it back."""
    path = f"{new_run_dir(spark, 'delimited_sink')}/neighborhoodAvgPrice"
    write_delimited(reports.neighborhood_avg_price(_sales(spark, data_dir)), path, single_file=True)
    return read_delimited(spark, path)


def latest_sales_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight reports over the deduplicated feed (latest row per sale id), each written out."""
    latest = latest_per_key(_sales(spark, data_dir), "Id", "ingested_at")
    return run_report_suite(spark, latest, new_run_dir(spark, "latest_sales_report_suite"))


def csv_delivery_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end over delivered files: parse and validate them, write the typed rows, then
    compute and write the eight reports over the accepted, well-formed lines."""
    out = new_run_dir(spark, "csv_delivery_report_suite")
    paths = write_deliveries(_lines(spark, data_dir), f"{out}/load")
    typed = spark.read.parquet(paths["typed"]).drop("file_name", "line_no")
    return run_report_suite(spark, typed, f"{out}/reports")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)


def household_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.household_recommendations(_sales(spark, data_dir), _requests(spark, data_dir))


def household_top_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.household_top_neighborhood(_sales(spark, data_dir), _requests(spark, data_dir))


def household_cheapest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.household_cheapest_matches(_sales(spark, data_dir), _requests(spark, data_dir))


def sales_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest row per sale id, write it as a table keyed by id
    under the session's shared folder, and return the table as written."""
    path = new_run_dir(spark, "sales_latest_version")
    # Grouping by id has already dealt the rows by id and sorted them: they are written as they are.
    sales_latest_version_rows(spark, data_dir).sortWithinPartitions("Id").write.parquet(path)
    return spark.read.parquet(path)


def sales_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every delivered file to a table keyed by sale id, in order of arrival and 1000 at a time,
    or a twentieth of a longer backlog, with a ledger from which a stopped run resumes; returns the table."""
    sales = _sales(spark, data_dir)
    table = UpsertTable(spark, new_run_dir(spark, "sales_upsert_merge"), sales.schema, DEFAULT_COLUMNS.sale_id, DEFAULT_COLUMNS.ingested_at)
    table.apply_deliveries(sales, DEFAULT_COLUMNS.source_file, at_once=1000, merges=20)
    return table.read()


def household_recommendations_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.household_recommendations_as_of(_sales(spark, data_dir), _requests(spark, data_dir))


def neighborhood_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.neighborhood_name_variants(_sales(spark, data_dir))


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.delivery_lag_profile(_sales(spark, data_dir))


def sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.sales_corrections(_sales(spark, data_dir))


def neighborhood_distribution_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.neighborhood_distribution_folded(_sales(spark, data_dir))


def curated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean sales table and the quarantine table, and return the rows of both as written."""
    paths = curation.write_curated_sales(_sales(spark, data_dir))
    quarantine = spark.read.parquet(paths["quarantine"])
    clean = spark.read.parquet(paths["clean"]).withColumn("problems", F.array().cast(quarantine.schema["problems"].dataType))
    return clean.unionByName(quarantine)


def neighborhood_price_history_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.neighborhood_price_history_as_known(_sales(spark, data_dir))


def comparable_sales_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.comparable_sales_valuation(_sales(spark, data_dir))


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.sale_price_model(_sales(spark, data_dir))


def delivery_reports_by_need(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_reports_by_need(spark, _lines(spark, data_dir), new_run_dir(spark, "delivery_reports_by_need"))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.recommendation_backtest(_sales(spark, data_dir), _requests(spark, data_dir))


def neighborhood_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.neighborhood_demand(_sales(spark, data_dir), _requests(spark, data_dir))


def curated_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.curated_sales_reconciliation(_sales(spark, data_dir))


def csv_delivery_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_faults(_lines(spark, data_dir))


def house_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_index.house_price_index(_sales(spark, data_dir))
