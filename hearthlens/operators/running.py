"""Running totals over a global order, without pulling the data into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: Sequence[str], weight: str, out: str, partitions: int) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows up to and including this one in
    ascending ``order`` (which should be unique per row).

    A window with no partitioning would sort everything in one task. Instead the rows
    are range-partitioned on the order (balanced by sampling), summed within each
    partition, and shifted by the totals of all earlier partitions; that offset table
    has one row per partition, so broadcasting it is bounded by ``partitions``.
    """
    order = list(order)
    ranged = df.repartitionByRange(partitions, *order).withColumn("__pid", F.spark_partition_id())
    within = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__local", F.sum(weight).over(within))
    totals = ranged.groupBy("__pid").agg(F.sum(weight).alias("__total"))
    earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    return (
        local.join(F.broadcast(offsets), "__pid")
        .withColumn(out, F.col("__offset") + F.col("__local"))
        .drop("__pid", "__local", "__offset")
    )
