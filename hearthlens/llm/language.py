"""Language identification with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.letters import SPACE, characters, gram_buckets, groups, in_parts, only_letters
from hearthlens.llm.sampling import bounded_sample

#: Numbers of characters in an n-gram, and hash buckets of each number.
SIZES = (1, 2, 3)
BUCKETS = 1 << 15
#: Answer for a text without letters.
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, per n-gram bucket, the log-probability in each of them."""

    languages: tuple[str, ...]
    log_probability: np.ndarray
    log_prior: np.ndarray


def fit_languages(docs: DataFrame, most: int = 4000) -> LanguageModel:
    """Learn from the texts of ``docs`` (doc_id, text, lang), about ``most`` of each language.

    Rows without text or language are left out, as is a language without a single letter. How frequent
    each language is comes from all its rows. One row per language, as long as the number of buckets,
    reaches the driver. A table without labelled rows gives a model that knows no language.
    """
    sample, documents = bounded_sample(docs.filter("text IS NOT NULL").select("doc_id", "text", "lang"), "lang", most)
    spread = sample.select("lang", "text").repartition(F.xxhash64("doc_id"))
    counted = spread.mapInArrow(_count, "lang string, bucket array<int>, count array<long>")
    rows = (
        counted.select("lang", F.explode(F.arrays_zip("bucket", "count")).alias("gram"))
        .groupBy("lang", "gram.bucket")
        .agg(F.sum("gram.count").alias("count"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "count")).alias("grams"))
        .orderBy("lang")
        .collect()
    )
    counts = np.ones((len(SIZES) * BUCKETS, len(rows)))
    for place, row in enumerate(rows):
        grams = np.array(row.grams, np.int64)
        counts[grams[:, 0], place] += grams[:, 1]
    by_size = counts.reshape(len(SIZES), BUCKETS, len(rows))
    log_probability = np.log(by_size / by_size.sum(axis=1, keepdims=True)).reshape(counts.shape)
    shares = np.array([documents[row.lang] for row in rows], float)
    return LanguageModel(tuple(row.lang for row in rows), log_probability.astype(np.float32), np.log(shares / max(1, shares.sum())))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text): doc_id, lang_pred and score.

    score is the posterior probability of the answer, from 0 to 1. A text that is NULL or has no
    letter gets ``und`` and 0, as does every text if the model knows no language; ties go to the
    first language in order. Other columns are ignored. The model, a matrix of fixed height with one
    column per language, is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select("doc_id").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _predict(batches, shared.value), schema)


def _buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    # The gap keeps the longest n-gram of a text's last letter out of the next text.
    codes, begins = characters(texts, only_letters, gap=max(SIZES) - 1)
    return codes, begins, [gram_buckets(codes, size, BUCKETS) + place * BUCKETS for place, size in enumerate(SIZES)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in in_parts(batches):
        of_language: dict[str, list[str]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            of_language.setdefault(lang, []).append(text)
        for lang, texts in of_language.items():
            total = totals.setdefault(lang, np.zeros(len(SIZES) * BUCKETS, np.int64))
            for first, last in groups(texts):
                codes, _, found = _buckets(texts[first:last])
                for buckets in found:
                    total += np.bincount(buckets[codes != SPACE], minlength=len(total))
    for lang, total in totals.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pylist([{"lang": lang, "bucket": seen.astype(np.int32), "count": total[seen]}], _COUNTED)


_COUNTED = pa.schema(
    [("lang", pa.string()), ("bucket", pa.list_(pa.int32())), ("count", pa.list_(pa.int64()))]
)


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    # Only differences between languages matter; small numbers keep long sums exact enough.
    weights = model.log_probability - model.log_probability.mean(axis=1, keepdims=True) if model.languages else None
    for batch in in_parts(batches):
        texts = [text or "" for text in batch["text"].to_pylist()]
        answers, scores = [], []
        for first, last in groups(texts):
            codes, begins, found = _buckets(texts[first:last])
            letters = codes != SPACE
            some = np.add.reduceat(letters, begins, dtype=np.int64) > 0
            if not model.languages:
                answers += [UNKNOWN] * len(begins)
                scores.append(np.zeros(len(begins)))
                continue
            # Sparse scoring: only the rows of n-grams that occur are read.
            total = sum(np.add.reduceat(weights[buckets] * letters[:, None], begins, axis=0) for buckets in found)
            total = total.astype(float) + model.log_prior
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            answers += [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, some)]
            scores.append(np.where(some, share, 0.0))
        columns = [batch["doc_id"], pa.array(answers, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])
