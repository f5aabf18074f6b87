"""Licence notices found through a positional index of their rarest words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.text_arrays import ALPHANUMERIC, hashed_words

#: Words of a notice, those of highest inverse document frequency, that must stand at their place
#: before the notice is compared.
RARE_WORDS = 3


@dataclass(frozen=True)
class Notice:
    """Wording that shows a licence. All ``keys``, phrases of the text, must stand in their place."""

    label: str
    text: str
    keys: tuple[str, ...]


def phrase(label: str, text: str) -> Notice:
    return Notice(label, text, (text,))


#: Names of licences.
NAMES = (
    phrase("mit", "mit license"),
    phrase("apache", "apache license"),
    phrase("gpl", "general public license"),
)

#: Sentences from well-known licences and the notices that point to them.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ("permission is hereby granted free of charge", "obtaining a copy")),
    Notice("mit", "the software is provided as is without warranty of any kind express or implied", ("software is provided as is", "warranty of any kind")),
    Notice("apache", "you may not use this file except in compliance with the license", ("may not use this file except in compliance",)),
    phrase("apache", "www apache org licenses license 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("redistribution and use in source and binary forms", "are permitted")),
    phrase("bsd", "bsd 3 clause"),
    phrase("bsd", "bsd 2 clause"),
    phrase("lgpl", "lesser general public license"),
    phrase("agpl", "affero general public license"),
    phrase("gpl", "gnu gpl"),
    phrase("mpl", "mozilla public license"),
    phrase("isc", "permission to use copy modify and or distribute this software for any purpose"),
    phrase("epl", "eclipse public license"),
    phrase("unlicense", "this is free and unencumbered software released into the public domain"),
    phrase("cc-by", "cc by 4 0"),
    phrase("cc-by-sa", "cc by sa"),
    phrase("cc-by-nc", "cc by nc"),
    phrase("cc-by-nd", "cc by nd"),
    phrase("cc0", "cc0 1 0"),
    phrase("cc-by", "creative commons attribution 4 0"),
    phrase("cc-by-sa", "creative commons attribution sharealike"),
    phrase("cc-by-nc", "creative commons attribution noncommercial"),
)


def find_licenses(docs: DataFrame, names: Sequence[Notice] = NAMES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """The licences that each text of ``docs`` (doc_id, text) names or quotes.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. Returns doc_id,
    n_words, n_names (places where a name stands), first_name and last_name (word numbers from 0 of
    the first and last such place, else NULL), name_labels, labels (also those of ``notices``; both
    distinct, in order and joined by commas) and score, which grows from 0 towards 1 with the number
    of words of the longest notice that match.

    A notice is looked up by its rarest words. Where all of them stand as far apart as in the notice,
    its key phrases are compared. NULL counts as the empty text, which has no licence. Each row is
    judged alone, so repeated rows get equal answers. Other columns are ignored.
    """
    schema = docs.select("doc_id").withColumns(
        {name: F.lit(None).cast(kind) for name, kind in _FOUND.items()}
    ).schema
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _scan(batches, tuple(names), tuple(notices)), schema)


_FOUND = {
    "n_words": "long",
    "n_names": "long",
    "first_name": "long",
    "last_name": "long",
    "name_labels": "string",
    "labels": "string",
    "score": "double",
}


class NoticeIndex:
    """Where in which notice each rare word stands."""

    def __init__(self, notices: Sequence[Notice]):
        self.words = [_hashes(notice.text) for notice in notices]
        self.keys = [self._places(words, notice) for words, notice in zip(self.words, notices)]
        frequency: dict[int, int] = {}
        for words in self.words:
            for word in set(words.tolist()):
                frequency[word] = frequency.get(word, 0) + 1
        postings = []
        self.rare = np.zeros(len(notices), np.int64)
        for number, words in enumerate(self.words):
            rarest = sorted(range(len(words)), key=lambda place: (frequency[int(words[place])], place))[:RARE_WORDS]
            self.rare[number] = len(rarest)
            postings += [(int(words[place]), number, place) for place in rarest]
        postings.sort()
        self.word = np.array([p[0] for p in postings], np.uint64)
        self.notice = np.array([p[1] for p in postings], np.int64)
        self.place = np.array([p[2] for p in postings], np.int64)
        self.likely = np.zeros(1 << 16, bool)
        self.likely[(self.word & np.uint64(0xFFFF)).astype(np.int64)] = True

    @staticmethod
    def _places(words: np.ndarray, notice: Notice) -> np.ndarray:
        """The word numbers that the key phrases cover."""
        covered: set[int] = set()
        for key in notice.keys:
            wanted = _hashes(key)
            start = next(i for i in range(len(words)) if np.array_equal(words[i : i + len(wanted)], wanted))
            covered.update(range(start, start + len(wanted)))
        return np.array(sorted(covered))

    def find(self, hashes: np.ndarray, begins: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, notice, word number in the text, matching words) of each notice found."""
        at = np.flatnonzero(self.likely[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        low = np.searchsorted(self.word, hashes[at], "left")
        count = np.searchsorted(self.word, hashes[at], "right") - low
        posting = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        start = np.repeat(at, count) - self.place[posting]
        meeting, votes = np.unique(np.stack([self.notice[posting], start]), axis=1, return_counts=True)
        found = []
        for notice, start in meeting[:, votes == self.rare[meeting[0]]].T.tolist():
            words, keys = self.words[notice], self.keys[notice]
            text = int(np.searchsorted(begins, start + keys[0], "right")) - 1
            if start + keys[0] < begins[text] or start + keys[-1] >= begins[text + 1]:
                continue
            if np.array_equal(hashes[start + keys], words[keys]):
                own = np.arange(max(start, begins[text]), min(start + len(words), begins[text + 1]))
                found.append((text, notice, start - int(begins[text]), int((hashes[own] == words[own - start]).sum())))
        return found


def _hashes(text: str) -> np.ndarray:
    return next(hashed_words(pa.array([text]), ALPHANUMERIC))[0]


def _scan(batches: Iterator[pa.RecordBatch], names: tuple[Notice, ...], notices: tuple[Notice, ...]) -> Iterator[pa.RecordBatch]:
    index, every = NoticeIndex((*names, *notices)), (*names, *notices)
    for batch in batches:
        rows = []
        for hashes, begins in hashed_words(batch["text"], ALPHANUMERIC):
            places: list[list[int]] = [[] for _ in begins[1:]]
            labels: list[tuple[set[str], set[str]]] = [(set(), set()) for _ in begins[1:]]
            longest = [0] * (len(begins) - 1)
            for text, notice, start, matching in index.find(hashes, begins):
                labels[text][1].add(every[notice].label)
                longest[text] = max(longest[text], matching)
                if notice < len(names):
                    places[text].append(start)
                    labels[text][0].add(every[notice].label)
            for size, found, (own, all_labels), words in zip(np.diff(begins).tolist(), places, labels, longest):
                ends = (min(found), max(found)) if found else (None, None)
                rows.append((size, len(found), *ends, ",".join(sorted(own)), ",".join(sorted(all_labels)), 1 - 0.5 ** (words / 2)))
        columns = zip(*rows) if rows else [()] * len(_FOUND)
        kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
        found = [pa.array(values, kinds[kind]) for values, kind in zip(columns, _FOUND.values())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *found], ["doc_id", *_FOUND])
