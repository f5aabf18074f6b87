"""The N best SentencePiece segmentations of every text, and decoding."""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hearthlens.llm.letters import in_parts
from hearthlens.llm.unit_cache import UnitCache, split_texts, sum_per_text

#: Pieces hold spaces at their beginning only, so no piece crosses the end of a word.
WORD_END = re.compile(r"(?<=[^ ]) ")

#: Texts with other than single spaces between words, or without words.
ODD_TEXT = "  |^ |^$"
#: Texts are encoded in groups of about this many bytes.
PART_BYTES = 1 << 21

#: (end, start, piece id, score): a piece that covers the characters from start to end.
Edge = tuple[int, int, int, float]

_ALTERNATIVES = "array<struct<score: double, changes: array<struct<start: long, length: long, ids: array<int>>>>>"


def encode_pieces(docs: DataFrame, model_file: str, n_best: int = 3) -> DataFrame:
    """The ``n_best`` most likely segmentations of every text of ``docs`` (doc_id, text) into pieces.

    ``model_file`` is a SentencePiece model. Returns doc_id, ids (the best segmentation), score (its
    log-probability) and alternatives, the next best in order. Each of these has its score and the
    changes that turn ids into it: ``length`` ids from ``start`` on are replaced by other ``ids``.
    Fewer alternatives come back if a text has no more; an empty text or NULL has no ids, score 0 and
    no alternatives. Equal scores are ordered the same way each time. Other columns are ignored.

    A forward Viterbi pass finds the best score up to every position. Going backward from the end,
    these scores say exactly how much the rest of a path can still earn, so A* search completes
    the best paths first and never explores another. Words are independent, and each
    is segmented once per worker; only the ``n_best`` - 1 words whose second choice costs least can
    differ among the best segmentations of a text, so the search runs over those.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    schema = docs.select("doc_id").withColumns(
        {"ids": F.lit(None).cast("array<int>"), "score": F.lit(None).cast("double"), "alternatives": F.lit(None).cast(_ALTERNATIVES)}
    ).schema
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encode(batches, name, n_best), schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The text of every row of ``encoded`` (doc_id, ids): doc_id and text. NULL ids give an empty text."""
    encoded.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _lattice(name).processor.decode([ids or [] for ids in batch["ids"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, encoded.select("doc_id", F.lit("").alias("text")).schema)


class PieceLattice:
    """All pieces of a vocabulary that can stand in a text, with their log-probabilities.

    The scores of a BPE model are ranks, not probabilities; by Zipf's law the piece of rank r then
    has a probability in proportion to 1 / r. Characters without a piece are written as bytes, each
    as unlikely as the rarest piece.
    """

    def __init__(self, model_file: str):
        self.processor = model = SentencePieceProcessor(model_file=model_file)
        usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ranks = np.array([1 - model.get_score(i) for i in usual])
        scores = -np.log(ranks) - math.log((1 / ranks).sum())
        self.byte_score = float(scores.min())
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._found = ahocorasick.Automaton()
        for i, score in zip(usual, scores.tolist()):
            piece = model.id_to_piece(i).replace("▁", " ")
            self._found.add_word(piece, (len(piece), i, score))
        for byte in range(128):
            if chr(byte) not in self._found:
                self._found.add_word(chr(byte), (1, self.byte_ids[byte], self.byte_score))
        self._known = {word for word in self._found.keys() if len(word) == 1}
        self._found.make_automaton()

    def edges(self, unit: str) -> list[Edge]:
        """All pieces within ``unit``, by their end. A character written as bytes has a negative id."""
        found = [(end + 1, end + 1 - length, i, score) for end, (length, i, score) in self._found.iter(unit)]
        if not self._known.issuperset(unit):
            for place, char in enumerate(unit):
                if char not in self._known:
                    count = len(char.encode("utf-8", "surrogatepass"))
                    found.append((place + 1, place, -ord(char), count * self.byte_score))
            found.sort()
        return found

    def ids(self, path: list[int]) -> list[int]:
        """``path`` with the bytes of characters that have no piece."""
        if min(path, default=0) >= 0:
            return path
        return [x for i in path for x in ([i] if i >= 0 else [self.byte_ids[b] for b in chr(-i).encode("utf-8", "surrogatepass")])]

    def best(self, unit: str) -> tuple[list[int], float, float]:
        """The best segmentation of ``unit``, its score and how much less the second best scores."""
        size = len(unit) + 1
        first, second = [-math.inf] * size, [-math.inf] * size
        last: list[tuple[int, int]] = [(0, 0)] * size
        first[0] = 0.0
        for end, start, i, score in self.edges(unit):
            total = first[start] + score
            if total > first[end]:
                other = second[start] + score
                second[end] = other if other > first[end] else first[end]
                first[end], last[end] = total, (start, i)
            elif total > second[end]:
                second[end] = total
        path, place = [], len(unit)
        while place:
            place, i = last[place]
            path.append(i)
        return self.ids(path[::-1]), first[-1], first[-1] - second[-1]

    def n_best(self, units: list[str], n: int) -> list[tuple[float, list[list[int]]]]:
        """The ``n`` best segmentations of all ``units`` together: score and the ids of each unit."""
        ending: dict[int, list[tuple[int, int, float]]] = {}
        size, bounds = 0, {0}
        for unit in units:
            for end, start, i, score in self.edges(unit):
                ending.setdefault(size + end, []).append((size + start, i, score))
            size += len(unit)
            bounds.add(size)
        ahead = [0.0] + [-math.inf] * size
        for end in range(1, size + 1):
            ahead[end] = max((ahead[start] + score for start, _, score in ending.get(end, ())), default=-math.inf)
        found: list[tuple[float, list[list[int]]]] = []
        waiting: list[tuple[float, int, int, float, tuple]] = [(-ahead[size], 0, size, 0.0, ())]
        count = 0
        while waiting and len(found) < n:
            _, _, place, behind, path = heapq.heappop(waiting)
            if place == 0:
                parts: list[list[int]] = []
                while path:
                    start, i, path = path
                    if start in bounds:
                        parts.append([])
                    parts[-1].append(i)
                found.append((behind, [self.ids(part) for part in parts]))
                continue
            for start, i, score in ending[place]:
                count += 1
                heapq.heappush(waiting, (-(behind + score + ahead[start]), count, start, behind + score, (start, i, path)))
        return found


@lru_cache(maxsize=2)
def _lattice(name: str) -> PieceLattice:
    """The model file ``name`` that Spark sent to this worker."""
    return PieceLattice(SparkFiles.get(name))


@lru_cache(maxsize=2)
def _cache(name: str) -> UnitCache:
    """For every word, its score and its gap to the second best, and the ids of its best segmentation."""
    lattice = _lattice(name)

    def encode(word: str) -> bytes:
        ids, score, gap = lattice.best(" " + word)
        return array("d", [score, gap]).tobytes() + array("I", ids).tobytes()

    return UnitCache(encode, head=4, limit=100_000)


def split_words(text: str) -> list[str]:
    """The words of ``text``. A space before each of them gives a space and the text."""
    if not text:
        return []
    first, *rest = WORD_END.split(" " + text)
    return [first[1:], *rest]


def _encode(batches: Iterator[pa.RecordBatch], name: str, n_best: int) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, PART_BYTES):
        texts = pc.fill_null(batch["text"], "")
        words = split_texts(texts, ODD_TEXT, lambda usual: pc.split_pattern(usual, " "), split_words)
        flat = words.flatten()
        ids, counts, heads = _cache(name).look_up(flat)
        measures = np.ascontiguousarray(heads).view(np.float64)
        lengths = sum_per_text(words, counts)
        scores = sum_per_text(words, measures[:, 0])
        ends = np.cumsum(pc.list_value_length(words).to_numpy(), dtype=np.int64)
        alternatives = [
            _alternatives(_lattice(name), flat[low:high], counts[low:high], measures[low:high], n_best)
            for low, high in pairwise([0, *ends.tolist()])
        ]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(ids.view(np.int32)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], lists, pa.array(scores), pa.array(alternatives, _CHANGES)], ["doc_id", "ids", "score", "alternatives"]
        )


_CHANGES = pa.list_(
    pa.struct(
        [
            ("score", pa.float64()),
            ("changes", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.list_(pa.int32()))]))),
        ]
    )
)


def _alternatives(lattice: PieceLattice, words: pa.Array, counts: np.ndarray, measures: np.ndarray, n_best: int) -> list[dict]:
    """The second to ``n_best``-th segmentation of a text, as changes to the best."""
    if n_best < 2 or not len(words):
        return []
    gaps = measures[:, 1]
    chosen = np.arange(len(gaps)) if len(gaps) < n_best else np.sort(np.argpartition(gaps, n_best - 2)[: n_best - 1])
    best, *others = lattice.n_best([" " + words[i].as_py() for i in chosen], n_best)
    begins = (np.cumsum(counts) - counts)[chosen].tolist()
    total = float(measures[:, 0].sum())
    return [
        {
            "score": total - best[0] + score,
            "changes": [
                {"start": begin, "length": len(old), "ids": new} for begin, old, new in zip(begins, best[1], parts) if old != new
            ],
        }
        for score, parts in others
    ]
