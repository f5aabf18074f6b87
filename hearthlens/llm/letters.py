"""Texts as arrays of folded characters."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are processed in groups of about this many characters, which bounds the memory of a task.
GROUP_CHARS = 1 << 20

SPACE = ord(" ")


def groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Stretches of ``texts`` with about ``GROUP_CHARS`` characters together."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= GROUP_CHARS:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def in_parts(batches: Iterator[pa.RecordBatch], part_bytes: int = GROUP_CHARS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts with about ``part_bytes`` bytes of text.

    Spark's batches hold up to 10,000 texts; only one part of them at a time becomes Python objects.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // part_bytes
        for first, last in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]):
            if last > first:
                yield batch.slice(first, last - first)


@lru_cache(maxsize=4)
def folding(fold: Callable[[str], str]) -> np.ndarray:
    """For every character, the one ``fold`` makes of it; anything but one character becomes a space."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        if 0xD800 <= code < 0xE000:
            continue
        folded = fold(chr(code))
        if len(folded) == 1:
            table[code] = ord(folded)
    return table


def only_letters(char: str) -> str:
    if not char.isalpha():
        return " "
    lower = char.lower()
    return lower if len(lower) == 1 else char


def characters(texts: list[str], fold: Callable[[str], str], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """The folded characters of all texts, each followed by ``gap`` spaces, and where each begins."""
    joined = "".join(text + " " * gap for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + gap
    return folding(fold)[codes], np.cumsum(lengths) - lengths


def gram_buckets(codes: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """The hash bucket of the ``size`` characters that begin at each position.

    ``buckets`` is a power of two. Positions of white space within the text count like letters.
    """
    padded = np.concatenate([codes, np.full(size - 1, SPACE, np.uint32)])
    total = np.full(len(codes), size, np.uint32)
    for i in range(size):
        total *= np.uint32(0x9E3779B1)
        total += padded[i : i + len(codes)]
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x85EBCA77)
    return (total >> np.uint32(32 - buckets.bit_length() + 1)).astype(np.int32)
