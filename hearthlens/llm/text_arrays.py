"""Whole columns of text as numpy arrays: words, word hashes and word shingles.

Texts stay in the UTF-8 buffer that Arrow delivers, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in stretches of about this many bytes, which bounds the memory of a task.
STRETCH = 1 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint64)
#: Bytes of words between ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
    | ((LOWER >= ord("a")) & (LOWER <= ord("z")))
    | (_BYTES >= 0x80)
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the position where each begins (and the last ends); NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    begins = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return whole[begins[0] : begins[-1]], begins - begins[0]


def find_words(data: np.ndarray, begins: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and the number of the first word of each text (and of all words)."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[begins] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(starts, begins)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z in lower case; equal words have equal hashes anywhere."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + STRETCH, "right")))
        length = int(ends[last - 1] - low)
        powers, inverses = _powers_to(length)
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum((LOWER[data[low : low + length]] + np.uint64(1)) * powers[:length], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[b] - sums[a]) * inverses[a])
        first = last
    return out


def _powers_to(length: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < length:
        steps = np.empty((2, max(length, STRETCH + 1)), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        grown = np.multiply.accumulate(steps, axis=1)
        if length > 16 * STRETCH:
            return grown
        _powers = grown
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_words(column: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word hashes of a few texts at a time, and where in them each of these texts begins (and the last ends)."""
    data, begins = text_bytes(column)
    first = 0
    while first < len(begins) - 1:
        last = max(first + 1, int(np.searchsorted(begins, begins[first] + 4 * STRETCH, "right")) - 1)
        part = data[begins[first] : begins[last]]
        starts, ends, words = find_words(part, begins[first : last + 1] - begins[first], word_bytes)
        yield hash_words(part, starts, ends), words
        first = last


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has one run, all of them; a text without words has none.
    """
    for hashes, words in hashed_words(column, NOT_SPACE):
        runs = _join_words([hashes[i : len(hashes) - width + 1 + i] for i in range(width)]) if len(hashes) >= width else hashes
        for a, b in zip(words[:-1], words[1:]):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            else:
                yield _join_words([hashes[i : i + 1] for i in range(a, b)])


def _join_words(words: list[np.ndarray]) -> np.ndarray:
    if not words:
        return np.empty(0, np.uint64)
    total = np.full(len(words[0]), len(words), np.uint64)
    for word in words:
        total = total * np.uint64(_BASE) + word
    return mix(total)
