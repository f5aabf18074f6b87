"""Publishing a streaming result as one snapshot folder per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_snapshots(
    result: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run an aggregating stream in complete mode and write ``finish(result)`` of every
    micro-batch to ``<out_dir>/epoch=<batch id>``.

    Snapshots are small (one row per group) and keep the report's order in a single
    file. The aggregation state and the input progress live in ``checkpoint_dir``; a batch
    re-run after a failure rewrites its own folder, so published snapshots never
    double-count.
    """

    def publish(batch: DataFrame, epoch: int) -> None:
        # A snapshot has one row per group, so one ordered file suffices. Merged after it is ordered, it
        # would need room for the sorted rows of every shuffle partition in one task.
        finish(batch.repartition(1)).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The snapshot of the highest published epoch."""
    epochs = spark.read.parquet(out_dir).select("epoch").distinct()
    last = epochs.agg(F.max("epoch")).first()[0]
    return spark.read.parquet(f"{out_dir}/epoch={last}")
