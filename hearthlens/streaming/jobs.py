"""Streaming jobs run to completion over what has landed (``availableNow``).

Each job keeps its checkpoint under ``work_dir``; running it again with the same
``work_dir`` resumes after the last committed micro-batch instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthlens.operators.latest import FREQUENT_ROWS
from hearthlens.settings import DEFAULT_COLUMNS, SalesColumns
from hearthlens.sources.deliveries import write_deliveries
from hearthlens.sources.upsert import UpsertTable
from hearthlens.streaming.publish import latest_snapshot, start_snapshots
from hearthlens.streaming.reports import STREAMING_REPORTS
from hearthlens.streaming.sources import delivered_lines_stream, number_lines, sales_stream


def run_streaming_report(
    spark: SparkSession,
    report: str,
    landing_dir: str,
    schema: StructType,
    work_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Keep ``report`` current over sales files landing in ``landing_dir``; return the
    snapshot published after the last micro-batch."""
    stream = sales_stream(spark, landing_dir, schema, files_per_trigger)
    state, finish = STREAMING_REPORTS[report](stream)
    query = start_snapshots(state, f"{work_dir}/published", f"{work_dir}/checkpoint", finish)
    query.awaitTermination()
    return latest_snapshot(spark, f"{work_dir}/published")


def run_latest_version(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    work_dir: str,
    files_per_trigger: int = 1,
    columns: SalesColumns = DEFAULT_COLUMNS,
    compact_every: int = 50,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert every micro-batch of sales files into a table keyed by sale id (newest
    delivery wins) and return the table after the last one.

    Every ``compact_every`` epochs the change log is folded into a base snapshot, so
    reading the table stays proportional to the number of ids, not to the history.
    A new table gets ``buckets`` buckets; see :class:`UpsertTable`.
    """
    table = UpsertTable(spark, f"{work_dir}/table", schema, columns.sale_id, columns.ingested_at, buckets)
    stream = sales_stream(spark, landing_dir, schema, files_per_trigger)

    def upsert(batch: DataFrame, epoch: int) -> None:
        table.merge(batch, epoch, FREQUENT_ROWS)
        if (epoch + 1) % compact_every == 0:
            table.compact(epoch)

    query = (
        stream.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()


def run_csv_load(
    spark: SparkSession, landing_dir: str, work_dir: str, files_per_trigger: int = 1, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Parse delivered CSV files as they land, each once: typed rows, quarantined lines and
    the file report go to ``<work_dir>/{typed,quarantine,files}/epoch=<n>``; returns all typed rows.

    A micro-batch takes ``files_per_trigger`` files, or those of ``bytes_per_trigger`` if given."""

    def load(lines: DataFrame, epoch: int) -> None:
        write_deliveries(number_lines(lines), work_dir, f"epoch={epoch}")

    query = (
        delivered_lines_stream(spark, landing_dir, files_per_trigger, bytes_per_trigger)
        .writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work_dir}/typed").drop("epoch")
