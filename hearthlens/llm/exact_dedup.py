"""Exact deduplication of texts that splits off the very frequent ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlens.llm.id_filter import repeated_ids, with_ids, without_ids
from hearthlens.llm.staging import staged

#: A text is treated as a heavy hitter if it may make up more than this share of all rows.
HEAVY_SHARE = 0.001


def find_copies(docs: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) that says which copy of its text stays.

    Returns doc_id, keep_id (the largest doc_id with the same text), group_size, kept and
    text_sha256. Texts are equal when identical; NULL counts as the empty text.

    Misra-Gries counting (Spark's ``freqItems``) names every digest that makes up more than
    ``heavy_share`` of the rows, at most ``1 / heavy_share`` of them. Their exact counts and
    winners are aggregated with map-side combining and broadcast, so copies of a very frequent
    text never meet in one task. Only the remaining digests, each below that share, are shuffled.

    Rows that repeat a doc_id with the same text share one answer; a NULL doc_id never wins
    over another id. An empty table gives an empty result. Other columns are ignored.
    """
    digests = staged(
        docs.select("doc_id", _digest("text").alias("text_sha256")), "digests"
    )
    likely = digests.stat.freqItems(["text_sha256"], heavy_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    heavy = staged(
        digests.join(F.broadcast(likely), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "heavy",
    )
    same = Window.partitionBy("text_sha256")
    rest = digests.join(F.broadcast(heavy), "text_sha256", "left_anti").select(
        "doc_id",
        "text_sha256",
        F.max("doc_id").over(same).alias("keep_id"),
        F.count(F.lit(1)).over(same).alias("group_size"),
    )
    found = digests.join(F.broadcast(heavy), "text_sha256").unionByName(rest)
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """``docs`` with exactly one row of every distinct text, all columns unchanged.

    That also holds if a row is stored twice, or if a doc_id has several texts. NULL counts as the
    empty text; rows without doc_id always stay. An empty table gives an empty result.
    """
    found = staged(find_copies(docs, heavy_share), "copies")
    repeated = staged(repeated_ids(found), "repeated")
    usual = without_ids(docs, found.filter("NOT kept").select("doc_id").unionByName(repeated))
    # Rows that share a doc_id are told apart by their text.
    kept = found.filter("kept").select("doc_id", "text_sha256").join(repeated, "doc_id", "left_semi")
    rows = with_ids(docs, repeated).alias("docs").select(F.struct("docs.*").alias("row"), "doc_id", _digest("text").alias("text_sha256"))
    others = rows.join(kept, ["doc_id", "text_sha256"], "left_semi").dropDuplicates(["text_sha256"])
    return usual.unionByName(others.select("row.*"))


def _digest(text: str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
