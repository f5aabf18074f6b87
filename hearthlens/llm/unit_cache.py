"""Results per distinct piece of text, kept while a Python worker lives."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class UnitCache(dict):
    """Token ids of text units (words with their space) that recur in many texts.

    ``encode`` gives the ids of one unit as 32-bit numbers in bytes, after ``head`` numbers of its own.
    Once ``limit`` units are known they become the older generation, and a new one begins. A unit of
    the older generation moves over when it occurs again, so frequent units always stay, and at most
    twice ``limit`` units are kept. This changes the time taken, but no result.
    """

    def __init__(self, encode: Callable[[str], bytes], head: int = 0, limit: int = 400_000):
        self._encode, self._head, self._limit = encode, head, limit
        self._older: dict[str, bytes] = {}

    def __missing__(self, unit: str) -> bytes:
        found = self._older.get(unit)
        if found is None:
            found = self._encode(unit)
        self[unit] = found
        return found

    def look_up(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all ``units`` in order, the number of ids of each, and the ``head`` numbers of each.

        Only the distinct units become Python objects.
        """
        coded = units.dictionary_encode()
        found = [self[unit] for unit in coded.dictionary.to_pylist()]
        if len(self) > self._limit:
            self._older = dict(self)
            self.clear()
        numbers = np.frombuffer(b"".join(found), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) // 4
        begins = np.concatenate([[0], ends[:-1]])
        heads = numbers[begins[:, None] + np.arange(self._head)]
        if self._head:
            numbers = np.delete(numbers, begins[:, None] + np.arange(self._head))
            ends = ends - self._head * np.arange(1, len(ends) + 1)
        ids_of = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(numbers))
        taken = ids_of.take(coded.indices)
        counts = pc.list_value_length(taken).to_numpy().astype(np.int64)
        return taken.flatten().to_numpy(), counts, heads[coded.indices.to_numpy()]


def split_texts(texts: pa.Array, odd: str, usual: Callable[[pa.Array], pa.Array], one: Callable[[str], list[str]]) -> pa.Array:
    """The units of every text: ``usual`` splits a whole column, ``one`` each text that matches ``odd``."""
    is_odd = pc.match_substring_regex(texts, odd)
    units = usual(texts.filter(pc.invert(is_odd)))
    if len(units) == len(texts):
        return units
    others = pa.array([one(text) for text in texts.filter(is_odd).to_pylist()], units.type)
    places = is_odd.to_numpy(zero_copy_only=False)
    order = np.empty(len(texts), np.int64)
    order[~places], order[places] = np.arange(len(units)), np.arange(len(units), len(texts))
    return pa.concat_arrays([units, others]).take(pa.array(order))


def sum_per_text(units: pa.Array, values: np.ndarray) -> np.ndarray:
    """The sum of ``values``, one for every unit, over the units of each text."""
    ends = np.cumsum(pc.list_value_length(units).to_numpy(), dtype=np.int64)
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)
