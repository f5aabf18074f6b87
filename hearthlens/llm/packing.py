"""Packing documents into sequences of one length, cut where a document or a sentence ends."""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame

from hearthlens.llm.letters import in_parts
from hearthlens.llm.token_files import PART_BYTES, byte_letters
from hearthlens.llm.unit_cache import UnitCache, split_texts, sum_per_text

#: What a cut within a document costs, in tokens of padding.
TRUNCATION = 8
#: A sentence of more tokens than this may be cut again after as many.
LONG_SENTENCE = 64
#: Texts whose words are split one by one: signs in a row, special tokens, and letters whose lower case
#: or composition takes more than one character into account.
ODD_TEXT = r"[^\pL\pN\s][,.]\s|<\||\pM|\x{130}"
#: Tokens for which cuts are chosen together.
STRETCH = 1 << 20

_PIECES = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and pack the ids into sequences of at most ``size``.

    ``tokenizer_file`` is a file of the ``tokenizers`` library whose tokens never hold white space;
    ``end_id`` follows each document. Documents keep the order in which the table stores them, and a
    sequence continues where the last one was cut. Returns one row per piece, the part of one document in one
    sequence: sequence_id, offset (its place there), doc_id, start (ids of the document before it),
    length, doc_tokens (ids of the document) and ids, as little-endian 32-bit numbers.

    A sequence is padded to ``size`` unless its length is a power of two. Dynamic programming over
    all places where a document or sentence ends finds the cuts with the least padding, where a cut
    within a document costs ``TRUNCATION`` tokens. Sentences longer than ``LONG_SENTENCE`` tokens count as
    several. The best cut before each place lies in a window that only moves forward, so a
    monotone queue gives it in constant time. A task packs its own part of the table, about
    ``STRETCH`` tokens at a time, whatever the length of a text.

    NULL counts as the empty text, whose only id is ``end_id``. Rows that repeat a doc_id are packed
    each on their own. An empty table gives no pieces. Other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(lambda batches: _pack(batches, name, end_id, size), _PIECES)


def choose_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """Which of ``places`` to cut at, as positions in it, so that padding and ``costs`` are least.

    ``places`` are ascending numbers of tokens; the first is where the first sequence begins, the last is always
    cut at, and neighbours are at most ``size`` apart. ``costs`` says what a cut at each place costs.
    """
    # Sequences whose length is a power of two need no padding: all pairs of places that far apart.
    begins, ends = [], []
    power = 1
    while power < size:
        before = np.searchsorted(places, places - power)
        found = np.flatnonzero(places[before] == places - power)
        begins.append(before[found])
        ends.append(found)
        power *= 2
    order = np.argsort(np.concatenate(ends), kind="stable")
    even = iter(np.concatenate(begins)[order].tolist())
    number = np.bincount(np.concatenate(ends), minlength=len(places)).tolist()
    at, cost = places.tolist(), costs.tolist()
    total, last = [0.0] * len(at), [0] * len(at)
    # Padding from j to i is size - (at[i] - at[j]), so the best j has the least total[j] + at[j].
    queue = deque([(float(at[0]), 0)])
    for i in range(1, len(at)):
        here = at[i]
        while at[queue[0][1]] < here - size:
            queue.popleft()
        value, j = queue[0]
        value += size - here
        for k in islice(even, number[i]) if number[i] else ():
            if total[k] <= value:
                value, j = total[k], k
        total[i] = value = value + cost[i]
        last[i] = j
        value += here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(i)
        i = last[i]
    return cuts[::-1]


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> tuple[UnitCache, np.ndarray]:
    """The ids of words by the tokenizer file ``name`` that Spark sent to this worker, and which ids end a sentence."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    merge = tokenizer.model.tokenize

    def encode(word: str) -> bytes:
        if word.isascii():
            letters = word.lower()
        else:
            letters = word if word.islower() and is_normalized("NFC", word) else ""
        if letters.isalpha():
            return array("I", [token.id for token in merge(byte_letters(letters))]).tobytes()
        return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    cache = UnitCache(encode)
    ends = np.zeros(tokenizer.get_vocab_size() + 1, bool)
    for token, i in tokenizer.get_vocab().items():
        signs = token.removesuffix("</w>")
        ends[i] = any(sign in signs for sign in ".!?") and not any(map(str.isalnum, signs))
    return cache, ends


def _split_column(texts: pa.Array) -> pa.Array:
    """The words of texts without ``ODD_TEXT``, in lower case, with the signs at their end apart."""
    texts = pc.utf8_lower(texts)
    for part, spaced in (("\n", " "), (", ", " , "), (". ", " . ")):
        texts = pc.replace_substring(texts, part, spaced)
    return pc.split_pattern(texts, " ")


def _pack(batches: Iterator[pa.RecordBatch], name: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    cache, ends_sentence = _tokenizer(name)
    packer = _Packer(TaskContext.get().partitionId() << 40, size)
    for batch in in_parts(batches, PART_BYTES):
        words = split_texts(pc.fill_null(batch["text"], ""), ODD_TEXT, _split_column, lambda text: text.replace("\n", " ").split(" "))
        ids, counts, _ = cache.look_up(words.flatten())
        doc_ends = np.cumsum(sum_per_text(words, counts))
        sentence_ends = np.flatnonzero(ends_sentence[ids]) + 1
        # Every document before a sentence end has added its end id by then.
        sentence_ends += np.searchsorted(doc_ends, sentence_ends, "left")
        packer.add(batch["doc_id"].to_numpy(zero_copy_only=False), np.insert(ids, doc_ends, end_id), doc_ends + np.arange(1, len(doc_ends) + 1), sentence_ends)
        if packer.waiting >= STRETCH:
            yield packer.pack(final=False)
    yield packer.pack(final=True)


class _Packer:
    """Documents of one task that wait to be packed. Places are numbers of ids since the task began."""

    def __init__(self, first_sequence: int, size: int):
        self._sequence, self._size = first_sequence, size
        self._done = 0
        self._ids = np.empty(0, np.uint32)
        self._docs: list = []
        self._bounds = np.zeros(1, np.int64)
        self._sentences = np.empty(0, np.int64)

    @property
    def waiting(self) -> int:
        return len(self._ids)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray) -> None:
        begin = self._done + len(self._ids)
        self._ids = np.concatenate([self._ids, ids.astype("<u4")])
        self._docs += doc_ids.tolist()
        self._bounds = np.concatenate([self._bounds, doc_ends + begin])
        self._sentences = np.concatenate([self._sentences, sentence_ends + begin])

    def pack(self, final: bool) -> pa.RecordBatch:
        """The pieces of all waiting documents; unless ``final``, the last few sequences wait for what follows."""
        end = self._done + len(self._ids)
        places = np.unique(np.concatenate([[self._done], self._bounds[self._bounds > self._done], self._sentences]))
        gaps = np.diff(places)
        extra = (gaps - 1) // LONG_SENTENCE
        number = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
        places = np.sort(np.concatenate([places, np.repeat(places[:-1], extra) + number * LONG_SENTENCE]))
        cuts = places[choose_cuts(places, np.where(np.isin(places, self._bounds), 0, TRUNCATION), self._size)] if end > self._done else places[:0]
        if not final:
            cuts = cuts[: np.searchsorted(cuts, end - 4 * self._size)]
        begins = np.concatenate([[self._done], cuts[:-1]])[: len(cuts)]
        reached = int(cuts[-1]) if len(cuts) else self._done

        pieces = np.union1d(np.concatenate([begins, cuts]), self._bounds[(self._bounds > self._done) & (self._bounds < reached)])
        first = pieces[:-1]
        doc = np.searchsorted(self._bounds, first, "right") - 1
        sequence = np.searchsorted(begins, first, "right") - 1
        offsets = pa.array(4 * (pieces - self._done), pa.int32()) if len(pieces) else pa.array([0], pa.int32())
        data = pa.py_buffer(self._ids[: reached - self._done].tobytes())
        columns = {
            "sequence_id": pa.array(self._sequence + sequence),
            "offset": pa.array(first - begins[sequence]),
            "doc_id": pa.array([self._docs[i] for i in doc.tolist()], pa.int64()),
            "start": pa.array(first - self._bounds[doc]),
            "length": pa.array(np.diff(pieces)),
            "doc_tokens": pa.array(self._bounds[doc + 1] - self._bounds[doc]),
            "ids": pa.Array.from_buffers(pa.binary(), len(first), [None, offsets.buffers()[1], data]),
        }

        # The document that the last cut divides stays, with the place where it began.
        self._ids = self._ids[reached - self._done :]
        left = bisect_right(self._bounds.tolist(), reached) - 1
        self._docs, self._bounds = self._docs[left:], self._bounds[left:]
        self._sentences = self._sentences[self._sentences > reached]
        self._sequence += len(cuts)
        self._done = reached
        return pa.RecordBatch.from_pydict(columns)
