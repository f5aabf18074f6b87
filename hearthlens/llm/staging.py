"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlens.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps then read the stored rows instead of computing them again, a lost executor
    costs no recomputation, and Spark knows the size of the table when it plans a join.
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_sum(df: DataFrame, order: list, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to this one in ``order``.

    ``order`` should be unique per row. The rows are dealt to tasks by ranges of the order and
    stored with their range number; each range adds the total of the ranges before it, so no
    task sees more than one range. The table of range totals has one row per task.
    """
    ranged = staged(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumn(out, F.sum(value).over(within))
        .join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col(out) + F.col("_before"))
        .drop("_range", "_before")
    )
