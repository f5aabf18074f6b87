"""Rows of a wide table by id, without shuffling the rows that don't matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 4 MB, whatever the number of ids.
FILTER_BITS = 1 << 25


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among the doc_ids of ``ids``."""
    return _marked(docs, ids, "left_semi").join(ids.select("doc_id"), "doc_id", "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't among the doc_ids of ``ids``; a NULL doc_id always stays."""
    unsure = _marked(docs, ids, "left_semi").join(ids.select("doc_id"), "doc_id", "left_anti")
    return _marked(docs, ids, "left_anti").unionByName(unsure.select(docs.columns))


def repeated_ids(rows: DataFrame) -> DataFrame:
    """The doc_ids that more than one of ``rows`` has; NULL isn't among them."""
    return rows.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id")


def _marked(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows whose doc_id has its bit set in a bitmap of ``ids`` (or not): all that match, and few others.

    Only the bitmap, of fixed size, is broadcast, so the rows of ``docs`` stay where they are. Many
    more ids than bits make it less selective, not wrong.
    """
    bits = ids.select(_bit("doc_id").alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
    filters = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")).alias("filters")
    own = _bit("docs.doc_id")
    position = F.bitmap_bit_position(own).cast("int")
    byte = F.conv(F.hex(F.substring("filters.bitmap", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, position % 8) == 1
    return docs.alias("docs").join(F.broadcast(filters), (F.bitmap_bucket_number(own) == F.col("filters.bucket")) & is_set, how)


def _bit(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))
