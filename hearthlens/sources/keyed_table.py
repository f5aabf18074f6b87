"""Parquet tables keyed by a column.

A keyed table is range-partitioned on its key and sorted within each file, so
files cover disjoint key ranges and their min/max statistics let readers skip
files when looking up or merging keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_keyed_table(df: DataFrame, path: str, key: str, partitions: int | None = None) -> None:
    """Write ``df`` to ``path`` as a Parquet table keyed by ``key``, replacing what it held."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
