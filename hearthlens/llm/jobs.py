"""The operators of this package over a folder of stored tables, each a function of (spark, data_dir).

Tables: documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality, toxic) and
embeddings (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm.exact_dedup import find_copies
from hearthlens.llm.filter_audit import audit_filters, failed_filters
from hearthlens.llm.language import fit_languages, identify_languages
from hearthlens.llm.licenses import find_licenses
from hearthlens.llm.mixing import mix_sources
from hearthlens.llm.near_dedup import find_near_copies
from hearthlens.llm.packing import pack_documents
from hearthlens.llm.pieces import encode_pieces
from hearthlens.llm.quality import fit_quality, score_quality
from hearthlens.llm.token_files import read_token_files, write_token_files
from hearthlens.llm.toxicity import fit_lexicon, score_toxicity
from hearthlens.llm.vector_search import top_inner_products
from hearthlens.session import new_run_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(count: int) -> Column:
    """A fold from 0 to ``count`` - 1 that depends on doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products for every twentieth embedding, in steps of 1/64 per component."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    number = "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')"
    whole = vectors.filter(f"embedding IS NOT NULL AND forall(embedding, x -> {number})").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")
    )
    return top_inner_products(whole, F.col("vec_id") % 20 == 0, k=20)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and index them as read back."""
    path = f"{new_run_dir(spark, 'llm')}/tokens"
    docs = documents(spark, data_dir)
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good, learned from the quality labels."""
    stored = documents(spark, data_dir)
    model = fit_quality(stored, labels(spark, data_dir))
    return score_quality(stored, model).withColumn("kept", F.col("score") >= 0.5)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    stored = documents(spark, data_dir)
    model = fit_languages(stored.filter(_remainder(5) != 0))
    found = identify_languages(stored, model)
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of each document into SentencePiece pieces."""
    return encode_pieces(documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model"), n_best=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document goes into a mix of the sources by weights 5, 2, 1."""
    return mix_sources(documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each distinct text stays."""
    return find_copies(documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return find_near_copies(documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    found = find_licenses(documents(spark, data_dir))
    return found.withColumnsRenamed(
        {"n_names": "n_base", "first_name": "first_word", "last_name": "last_word", "name_labels": "base_labels"}
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    stored = documents(spark, data_dir)
    lexicon = fit_lexicon(stored, labels(spark, data_dir).filter(_remainder(3) != 1), "toxic")
    scored = score_toxicity(stored, lexicon)
    return scored.select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove per language, in every order, and which good or toxic documents go."""
    labelled = labels(spark, data_dir).groupBy("doc_id").agg(*[F.max(F.col(name) == 1).alias(name) for name in ("quality", "toxic")])
    flags = failed_filters(documents(spark, data_dir).select("doc_id", "text", "lang"))
    return audit_filters(flags.join(labelled.withColumnRenamed("quality", "good"), "doc_id", "left"), "lang", "ABCDE", ["good", "toxic"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens."""
    packed = pack_documents(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
