"""Streaming inputs: sales rows and delivered CSV files landing in a folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlens.session import stored
from hearthlens.sources.csv_files import file_path


def sales_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files of sales rows, picked up once each in arrival order."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def delivered_lines_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1, bytes_per_trigger: int | None = None) -> DataFrame:
    """The lines of delivered CSV files as a stream of ``(file_name, block, line)``.

    ``file_name`` is the file's path relative to ``landing_dir``, whose subfolders are searched too.
    Large files are read in blocks by several tasks; ``block`` is where the line's block begins in the file, and
    :func:`number_lines` turns it into line numbers. ``bytes_per_trigger`` measures a micro-batch
    by size instead of files: each has a fixed cost, which many small files should share.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "", landing_dir).rstrip("/")
    relative = F.regexp_replace(file_path(), "^.*?" + re.escape(root) + "/", "")
    return (
        spark.readStream.option(*limit)
        .option("recursiveFileLookup", True)
        .text(landing_dir, lineSep="\n")
        .select(relative.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` for a micro-batch of :func:`delivered_lines_stream`.

    A task reads the lines of a block one after another, so a line's place in its block, plus the
    lines of the earlier blocks of the file, is its number. Only the counts per block are shuffled.
    The lines are stored first, so that later steps don't open very many small files again.
    """
    placed = stored(lines.withColumn("place", F.monotonically_increasing_id()), "landed_lines")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    begins = blocks.select("file_name", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(begins, ["file_name", "block"]).select("file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")
