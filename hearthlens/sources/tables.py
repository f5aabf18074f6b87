"""Reading the stored Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES = "house_sales"
CSV_LINES = "house_csv_lines"
REQUESTS = "household_requests"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
