"""Document quality from two views that teach each other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.letters import SPACE, characters, gram_buckets, groups, in_parts
from hearthlens.llm.logistic import fit_logistic, sigmoid
from hearthlens.llm.sampling import sampled_texts

#: Hash buckets of the n-grams of a text, and of the source and language of a page.
GRAM_BUCKETS = 256
NAME_BUCKETS = 32

_PAGE = ["source", "lang", "n_chars"]


@dataclass(frozen=True)
class QualityModel:
    """Coefficients of the text view, the page view and their combination."""

    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 2500, rounds: int = 3, confident: float = 0.97) -> QualityModel:
    """Co-train on ``docs`` (doc_id, text, source, lang, n_chars) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    One view sees the text: the shares of its character n-grams and how it is laid out. The other sees
    only what is known about the page: source, language and length. Both learn from about ``most``
    labelled documents of each kind. Then, for ``rounds`` rounds, each view labels those of as many
    unlabelled documents that it is at least ``confident`` about, and the other view learns from them.
    A third of the labelled documents is kept out of this; on it, both views are calibrated and
    combined. Labelled documents count by how many of their kind each stands for, so a score is the
    chance among all labelled documents. If one kind of label is missing, every document counts as good.

    Only the features of these samples, a fixed number per document, reach the driver.
    """
    marks = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    others = docs.select("doc_id").join(marks, "doc_id", "left_anti").withColumn("quality", F.lit(-1))
    chosen, stands_for = sampled_texts(docs.select("doc_id", "text", *_PAGE), marks.unionByName(others), "quality", most)
    rows = chosen.repartition(F.xxhash64("doc_id")).mapInArrow(_features, "label int, part int, text array<float>, page array<float>").toPandas()
    if not {0, 1} <= set(rows.label):
        good = np.array([10.0, 0.0, 0.0])
        return QualityModel(np.zeros(_TEXT_FEATURES + 1), np.zeros(_PAGE_FEATURES + 1), good)
    text, page = (np.stack(rows[name].to_numpy()).astype(float) for name in ("text", "page"))
    label, held = rows.label.to_numpy(), (rows.part == 0).to_numpy()
    known, unknown = (label >= 0) & ~held, label < 0
    importance = np.array([stands_for[value] for value in label])
    importance = np.where(unknown, 1.0, importance / importance[~unknown].mean())
    views, taught = (text, page), [np.where(known, label, -1), np.where(known, label, -1)]
    fitted = [fit_logistic(x[t >= 0], t[t >= 0].astype(float), importance=importance[t >= 0]) for x, t in zip(views, taught)]
    for _ in range(rounds):
        for teacher, pupil in ((0, 1), (1, 0)):
            chance = sigmoid(views[teacher], fitted[teacher])
            sure = unknown & (np.abs(chance - 0.5) >= confident - 0.5)
            taught[pupil] = np.where(sure, chance > 0.5, np.where(known, label, -1))
        fitted = [fit_logistic(x[t >= 0], t[t >= 0].astype(float), importance=importance[t >= 0]) for x, t in zip(views, taught)]
    check = held & (label >= 0)
    if len(set(label[check])) < 2:
        check = label >= 0
    odds = _odds(text[check], page[check], *fitted)
    return QualityModel(*fitted, fit_logistic(odds, label[check].astype(float), 0.1, importance=importance[check]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The chance that each of ``docs`` (doc_id, text, source, lang, n_chars) is good: doc_id and score, 0 to 1.

    NULL counts as an empty text, an unnamed source or language or no length. Rows are judged one by
    one, so repeated rows get equal scores. Other columns are ignored.
    """
    schema = docs.select("doc_id").withColumn("score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(batch, model), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text", *_PAGE).mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, all columns unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield batch.filter(pa.array(_scores(batch, model) >= least))

    return docs.mapInArrow(keep, docs.schema)


def _scores(batch: pa.RecordBatch, model: QualityModel) -> np.ndarray:
    return sigmoid(_odds(*_views(batch), model.text, model.page), model.combined)


def _odds(text: np.ndarray, page: np.ndarray, of_text: np.ndarray, of_page: np.ndarray) -> np.ndarray:
    """The log-odds that each view gives."""
    return np.column_stack([np.clip(w[0] + x @ w[1:], -12, 12) for x, w in ((text, of_text), (page, of_page))])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        text, page = _views(batch)
        part = np.array([crc32(str(doc_id).encode()) % 3 for doc_id in batch["doc_id"].to_pylist()], np.int32)
        columns = [batch["label"].cast(pa.int32()), pa.array(part), _lists(text), _lists(page)]
        yield pa.RecordBatch.from_arrays(columns, ["label", "part", "text", "page"])


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.float32).ravel()))


#: N-grams, then lines, capitals, signs, digits, white space and repeated words.
_TEXT_FEATURES = GRAM_BUCKETS + 6
#: Source, language and length.
_PAGE_FEATURES = 2 * NAME_BUCKETS + 1


def _same(char: str) -> str:
    return char


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The features of the text view and of the page view, one row per document."""
    texts = [text or "" for text in batch["text"].to_pylist()]
    content = np.zeros((len(texts), _TEXT_FEATURES))
    page = np.zeros((len(texts), _PAGE_FEATURES))
    for first, last in groups(texts):
        codes, begins = characters(texts[first:last], _same, gap=2)
        sizes = np.diff(np.append(begins, len(codes)))
        owner = np.repeat(np.arange(len(begins)), sizes)
        # The n-grams that begin in the gap would reach into the next text.
        own_grams = np.arange(len(codes)) < (begins + sizes - 2)[owner]
        grams = owner * GRAM_BUCKETS + gram_buckets(codes, 3, GRAM_BUCKETS)
        counts = np.bincount(grams[own_grams], minlength=len(begins) * GRAM_BUCKETS)
        content[first:last, :GRAM_BUCKETS] = np.sqrt(counts.reshape(-1, GRAM_BUCKETS) / sizes[:, None]) * 4

        def share(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, begins, dtype=np.int64) / sizes

        letters = codes < 128
        own = content[first:last, GRAM_BUCKETS:]
        own[:, 0] = np.minimum(1, 40 * share(codes == ord("\n")))
        own[:, 1] = share((codes >= ord("A")) & (codes <= ord("Z")))
        own[:, 2] = share(letters & (codes > SPACE) & ~_ALPHANUMERIC[np.minimum(codes, 127)])
        own[:, 3] = share((codes >= ord("0")) & (codes <= ord("9")))
        own[:, 4] = share(codes == SPACE)
        own[:, 5] = [_repeated(text) for text in texts[first:last]]
    for name, place in (("source", 0), ("lang", NAME_BUCKETS)):
        for row, value in enumerate(batch[name].to_pylist()):
            page[row, place + (crc32(str(value).encode()) % NAME_BUCKETS)] = 0.3
    lengths = np.array([max(0, n or 0) for n in batch["n_chars"].to_pylist()], float)
    page[:, 2 * NAME_BUCKETS] = np.log1p(lengths) / 10
    content[:, GRAM_BUCKETS + 1 :] *= 10
    return content, page


_ALPHANUMERIC = np.array([chr(code).isalnum() for code in range(128)])


def _repeated(text: str) -> float:
    """The share of words that equal the word before."""
    words = text.split()
    return sum(map(str.__eq__, words, words[1:])) / max(1, len(words))
