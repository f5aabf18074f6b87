"""From raw documents to token ids: filter, deduplicate, mix and tokenize a training corpus.

Every stage is a function of (spark, docs, data_dir) that returns a DataFrame; all but the last
return the columns of documents. :func:`run` stores the result of each stage in the shared folder, and
the next stage reads it from there, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthlens.llm.exact_dedup import drop_copies
from hearthlens.llm.jobs import labels, tokenizer_path
from hearthlens.llm.mixing import draw_mix
from hearthlens.llm.near_dedup import drop_near_copies
from hearthlens.llm.pieces import encode_pieces
from hearthlens.llm.quality import fit_quality, keep_good
from hearthlens.llm.staging import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, fit_quality(docs, labels(spark, data_dir)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_copies(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return draw_mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document of the mix, with the next best segmentations."""
    return encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_similar_documents),
    ("source mix", mix_by_source),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
