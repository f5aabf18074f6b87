"""Toxicity scores from a weighted lexicon that sees through disguised spellings."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.letters import characters, groups, in_parts
from hearthlens.llm.logistic import fit_logistic, sigmoid
from hearthlens.llm.sampling import sampled_texts
from hearthlens.llm.staging import staged
from hearthlens.llm.text_arrays import shingle_sets

#: Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = dict(
    zip(
        "аеорсухіјѕһԁԛαορνικτ" "013457@$",
        "aeopcyxijshdqaopvikt" "oieastas",
    )
)
#: Letters that begin a term, at least and at most.
SHORTEST, LONGEST = 4, 10


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, phrases in which they are harmless, and how weights become a score.

    A term is the beginning of a word, or a whole word if it ends with a space.
    """

    terms: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: np.ndarray


def fold_disguises(char: str) -> str:
    char = char.lower()
    char = LOOKALIKES.get(char, char)
    return char if char.isalnum() else " "


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, label: str, most: int = 6000, exceptions: Sequence[str] = (), purity: float = 0.9
) -> Lexicon:
    """Learn terms from ``docs`` (doc_id, text) whose ``label`` in ``labels`` (doc_id, label) is 0 or 1.

    About ``most`` documents of each label are read. Near copies count once, or their words would
    look like evidence. A term is kept if at least ``purity`` of its documents are toxic and these
    are no chance find; its weight is its log-odds. Shares and scores refer to all labelled documents,
    however thinly each label was sampled. A phrase of two words that holds a term
    but occurs in harmless documents only becomes an exception, as do the given ``exceptions``.
    Without labelled rows of both kinds the lexicon is empty.
    """
    sample, stands_for = sampled_texts(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), labels, label, most)
    marked = sample.repartition(F.xxhash64("doc_id")).mapInArrow(_first_shingle, "text string, label int, shingle long")
    distinct = marked.dropDuplicates(["shingle", "label"]).select("text", "label")
    distinct = staged(distinct, "toxicity_sample")
    totals = {row.label: row["count"] for row in distinct.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, tuple(exceptions), np.array([-3.0, 0.0, 0.0]))
    enough = max(3, math.ceil(0.005 * toxic))
    all_toxic, all_clean = F.col("toxic") * stands_for[1], F.col("clean") * stands_for[0]
    found = (
        distinct.mapInArrow(_count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= enough) & (all_toxic * (1 - purity) >= all_clean * purity))
        .collect()
    )
    terms: dict[str, float] = {}
    for row in sorted(found, key=lambda row: (len(row.term), row.term)):
        if not any(row.term[:size] in terms for size in range(SHORTEST, len(row.term))):
            # Rates within each label, which its sampling leaves as they are.
            terms[row.term] = math.log((row.toxic + 0.5) / (toxic + 1)) - math.log((row.clean + 0.5) / (clean + 1))
    around = (
        distinct.mapInArrow(lambda batches: _phrases(batches, terms), "phrase string, toxic long, clean long")
        .groupBy("phrase")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") == 0) & (F.col("clean") >= 3))
        .collect()
    )
    harmless = tuple(sorted({row.phrase for row in around} | set(exceptions)))
    draft = Lexicon(terms, harmless, np.zeros(3))
    rows = distinct.mapInArrow(lambda batches: _measures(batches, draft), "label int, weight double, density double").collect()
    values = np.array([(row.weight, row.density) for row in rows])
    importance = np.array([stands_for[row.label] for row in rows])
    return Lexicon(terms, harmless, fit_logistic(values, np.array([row.label for row in rows], float), importance=importance))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """How likely each text of ``docs`` (doc_id, text) is toxic: doc_id and score, from 0 to 1.

    Lookalike letters and digits are folded, then one Aho-Corasick pass finds all terms. Those inside
    an exception phrase don't count. The score rests on the weight of the different terms found and on
    the weight of all places for the length of the text. NULL counts as the empty text, which gets the
    score of a text without terms. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    schema = docs.select("doc_id").withColumn("score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(shared.value)
        for batch in in_parts(batches):
            values = matcher.measure([text or "" for text in batch["text"].to_pylist()])
            scores = sigmoid(values, shared.value.coefficients)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)


class _Matcher:
    def __init__(self, lexicon: Lexicon):
        self._weights = np.array([*lexicon.terms.values(), 0.0])
        self._found = ahocorasick.Automaton()
        for place, term in enumerate(lexicon.terms):
            self._found.add_word(" " + term, (place, 0))
        for phrase in lexicon.exceptions:
            folded = " ".join("".join(map(fold_disguises, phrase)).split())
            self._found.add_word(f" {folded} ", (-1, len(folded) + 1))
        self._empty = not len(self._found)
        self._found.make_automaton()

    def measure(self, texts: list[str]) -> np.ndarray:
        """Per text, the weight of its different terms and of all their places per root of its length."""
        out = np.zeros((len(texts), 2))
        if self._empty:
            return out
        for first, last in groups(texts):
            codes, begins = characters([" " + text for text in texts[first:last]], fold_disguises, gap=1)
            places, terms, spared = [], [], []
            for end, (term, length) in self._found.iter(codes.tobytes().decode("utf-32-le")):
                if term < 0:
                    spared.append((end - length, end))
                else:
                    places.append(end)
                    terms.append(term)
            place, term = np.array(places, np.int64), np.array(terms, np.int64)
            for low, high in spared:
                term[(place >= low) & (place <= high)] = len(self._weights) - 1
            owner = np.searchsorted(begins, place, "right") - 1
            sizes = np.diff(np.append(begins, len(codes)))
            different = np.unique(np.stack([owner, term]), axis=1)
            out[first:last, 0] = np.bincount(different[0], self._weights[different[1]], len(begins))
            out[first:last, 1] = np.bincount(owner, self._weights[term], len(begins)) / np.sqrt(sizes)
        return out


def _words(text: str) -> list[str]:
    codes, _ = characters([text], fold_disguises, gap=0)
    return codes.tobytes().decode("utf-32-le").split()


def _first_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        first = [int(found[0] >> np.uint64(1)) if len(found) else 0 for found in shingle_sets(batch["text"], 5)]
        yield pa.RecordBatch.from_arrays(
            [batch["text"], batch["label"].cast(pa.int32()), pa.array(first, pa.int64())], ["text", "label", "shingle"]
        )


def _tally(batches: Iterator[pa.RecordBatch], name: str, items) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each item occurs."""
    counts = Counter(), Counter()
    for batch in in_parts(batches):
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts[label == 0].update(items(_words(text)))
    names = list(counts[0] | counts[1])
    yield pa.RecordBatch.from_pydict(
        {
            name: pa.array(names, pa.string()),
            "toxic": pa.array([counts[0][x] for x in names], pa.int64()),
            "clean": pa.array([counts[1][x] for x in names], pa.int64()),
        }
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def items(words: list[str]) -> set[str]:
        found = {word + " " for word in words}
        for word in set(words):
            found.update(word[:size] for size in range(SHORTEST, min(len(word), LONGEST) + 1))
        return found

    return _tally(batches, "term", items)


def _phrases(batches: Iterator[pa.RecordBatch], terms: dict[str, float]) -> Iterator[pa.RecordBatch]:
    def is_term(word: str) -> bool:
        return word + " " in terms or any(word[:size] in terms for size in range(SHORTEST, LONGEST + 1))

    def items(words: list[str]) -> set[str]:
        marked = [is_term(word) for word in words]
        return {f"{a} {b}" for a, b, x, y in zip(words, words[1:], marked, marked[1:]) if x or y}

    return _tally(batches, "phrase", items)


def _measures(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    matcher = _Matcher(lexicon)
    for batch in in_parts(batches):
        values = matcher.measure(batch["text"].to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch["label"], pa.array(values[:, 0], pa.float64()), pa.array(values[:, 1], pa.float64())], ["label", "weight", "density"]
        )
