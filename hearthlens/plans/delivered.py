"""Counting what had been delivered by a given time, for many requests at once.

A request asks for rows with at least its ``beds`` and ``cars``, at most its ``price`` and no later
than its ``time``, counted per place. Time is cut into slices. What earlier slices delivered reaches
a slice as accumulated counts of equal rows, so a request is answered within its own slice: no row
is copied per request, and no request per slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sale rows and requests in one slice of time.
SLICE_ROWS = 4_000_000
#: Groups of places within a slice; each is one unit of work, to which all requests of the slice go.
PLACE_GROUPS = 16

_KEYS = ["slice", "places", "is_request"]
_TERMS = ["beds", "cars", "price"]


def delivered_counts(rows: DataFrame, requests: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """request_id, place and count: the ``rows`` that suit each of ``requests``, where there are any.

    ``rows`` has place, beds, cars, price and time; ``requests`` has request_id and its limits under
    the same names. Numbers are long and never NULL; place may be NULL, a place of its own.

    Equal rows are counted before they are dealt, so one delivery of very many rows, or a place that
    holds a third of them, takes no more room than its distinct values. A task holds the counts of one
    group of places in one slice, while requests pass through it in batches.
    """
    return _dealt(rows, requests, [timedelta(0)], slice_rows).mapInArrow(_answer, "request_id long, place string, count long")


def delivered_best(rows: DataFrame, requests: DataFrame, after: timedelta, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The best places of each request, by its time and in the time ``after`` it.

    Takes what :func:`delivered_counts` takes. ``place`` has the largest count by the time of the
    request (ties: lowest name, NULL first), which is ``before``; ``later`` counts what came there within
    ``after``, and ``best_later`` is the largest such count of any place. Requests without any
    suiting row are absent.

    Every row is dealt twice, the second time as if it had come earlier by ``after``. So both counts
    of a place meet in one task, and each group of places passes on one row per request.
    """
    of_groups = _dealt(rows, requests, [timedelta(0), after], slice_rows).mapInArrow(
        _best_of_group, "request_id long, place string, before long, later long, best_later long"
    )
    # Within a struct, a NULL name sorts first.
    first = F.min(F.struct((-F.col("before")).alias("before"), "place", "later")).alias("first")
    best = of_groups.groupBy("request_id").agg(first, F.max("best_later").alias("best_later"))
    return best.select("request_id", "first.place", (-F.col("first.before")).alias("before"), "first.later", "best_later")


def _dealt(rows: DataFrame, requests: DataFrame, shifts: list[timedelta], slice_rows: int) -> DataFrame:
    """Counted rows and requests by slice of time and group of places, in order of time.

    The rows come once for each of ``shifts``, their time set back by it.
    """
    kind = rows.schema["time"].dataType
    moved = [F.struct(F.lit(i).alias("shift"), (F.col("time") - F.lit(shift)).cast(kind).alias("time")) for i, shift in enumerate(shifts)]
    cells = rows.groupBy("place", *_TERMS, "time").agg(F.count(F.lit(1)).alias("rows"))
    stored = cells.select("place", *_TERMS, "rows", F.inline(F.array(*moved))).withColumns(
        {"is_request": F.lit(False), "request_id": F.lit(None).cast("long")}
    )
    asked = requests.select("request_id", *_TERMS, "time").withColumns(
        {"is_request": F.lit(True), "place": F.lit(None).cast("string"), "rows": F.lit(0).cast("long"), "shift": F.lit(0)}
    )
    slices = 1 + (len(shifts) * rows.count() + requests.count()) // slice_rows
    ends = []
    if slices > 1:
        times = rows.select(F.inline(F.array(*moved))).select("time").unionByName(asked.select("time"))
        shares = [i / slices for i in range(1, slices)]
        found = times.select(F.percentile_approx("time", shares, 100 * slices).cast("array<string>")).first()[0]
        ends = [F.lit(end).cast(kind) for end in dict.fromkeys(found or [])]
    sliced = stored.unionByName(asked).withColumn("slice", _slice(F.col("time"), ends))

    # The count of a cell up to each slice goes to the slices after it, up to the next one that adds to it.
    steps = Window.partitionBy("place", *_TERMS, "shift").orderBy("slice")
    earlier = (
        sliced.where("NOT is_request")
        .groupBy("place", *_TERMS, "shift", "slice")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("until", F.lead("slice", 1, len(ends)).over(steps))
        .withColumn("rows", F.sum("rows").over(steps))
        .where("until > slice")
        .withColumn("slice", F.explode(F.sequence(F.col("slice") + 1, F.col("until"))))
        .drop("until")
        .withColumns({"time": F.lit(None).cast(kind), "is_request": F.lit(False), "request_id": F.lit(None).cast("long")})
    )
    group = F.pmod(F.xxhash64("place"), F.lit(PLACE_GROUPS)).cast("int")
    everywhere = F.sequence(F.lit(0), F.lit(PLACE_GROUPS - 1))
    known = sliced.unionByName(earlier) if ends else sliced
    dealt = known.withColumn("places", F.explode(F.when(F.col("is_request"), everywhere).otherwise(F.array(group))))
    return dealt.repartition("slice", "places").sortWithinPartitions(*_KEYS, "time")


def _slice(time: Column, ends: list[Column], first: int = 0) -> Column:
    """The number of the slice that ``time`` falls in; each of ``ends`` is the last time of its slice."""
    if not ends:
        return F.lit(first)
    middle = len(ends) // 2
    return F.when(time <= ends[middle], _slice(time, ends[:middle], first)).otherwise(_slice(time, ends[middle + 1 :], first + middle + 1))


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The count of every place for each request, where there is one."""
    for asked, places in _asked(batches):
        for name, (cells,) in places:
            counts = cells.count(*asked[1:])
            some = counts > 0
            columns = [pa.array(asked[0][some]), pa.array([name] * int(some.sum()), pa.string()), pa.array(counts[some])]
            yield pa.RecordBatch.from_arrays(columns, ["request_id", "place", "count"])


def _best_of_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best places for each request within a group of places."""
    for asked, places in _asked(batches):
        before, later, best_later, best = np.zeros((4, len(asked[0])), np.int64)
        for number, (_, (by_request, by_end)) in enumerate(places):
            count = by_request.count(*asked[1:])
            added = by_end.count(*asked[1:]) - count
            # Places come in order of name, so the first of equal ones stays.
            better = (count > before) | (number == 0)
            before[better], later[better], best[better] = count[better], added[better], number
            best_later = np.maximum(best_later, added)
        some = (before > 0) | (best_later > 0)
        names = pa.array([name for name, _ in places], pa.string()).take(pa.array(best[some])) if places else pa.array([], pa.string())
        columns = [pa.array(asked[0][some]), names, *(pa.array(values[some]) for values in (before, later, best_later))]
        yield pa.RecordBatch.from_arrays(columns, ["request_id", "place", "before", "later", "best_later"])


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], list[tuple[str | None, list[_Delivered]]]]]:
    """Batches of requests (id, beds, cars, price, time) with the places of their task in order of name.

    A place has its delivered cells for each shift of time. They come before the requests of the task.
    """
    current, parts, places = None, [], None
    for batch in batches:
        frame = pd.DataFrame({name: batch[name].to_numpy(zero_copy_only=False) for name in (*_KEYS, *_TERMS, "rows", "shift")})
        # Accumulated counts have no time: they come before everything.
        frame["time"] = batch["time"].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        changes = (frame[_KEYS] != frame[_KEYS].shift()).any(axis=1).to_numpy().nonzero()[0]
        for first, last in pairwise([*changes, len(frame)]):
            part = frame.iloc[first:last]
            *key, is_request = part[_KEYS].iloc[0]
            if key != current:
                current, parts, places = key, [], None
            if not is_request:
                parts.append(part.drop(columns=_KEYS).assign(place=batch["place"].slice(first, last - first).to_pylist()))
                continue
            if places is None:
                by_place = pd.concat(parts).groupby("place", dropna=False) if parts else []
                named = [(None if pd.isna(place) else place, cells) for place, cells in by_place]
                named.sort(key=lambda item: (item[0] is not None, item[0] or ""))
                shifts = range(1 + max((int(cells["shift"].max()) for _, cells in named), default=0))
                places, parts = [(name, [_Delivered(cells[cells["shift"] == i]) for i in shifts]) for name, cells in named], []
            ids = batch["request_id"].slice(first, last - first).to_numpy()
            yield [ids, *(part[name].to_numpy() for name in (*_TERMS, "time"))], places


class _Delivered:
    """Counts the rows of one place up to a time, with at least some beds and cars and at most a price.

    Requests come in order of time. A table holds the counts of the cells that came before them, for all
    limits that make a difference; the few cells that came among them are compared one by one.
    """

    #: Comparisons that take about as long as a small table takes to bring up to date.
    COMPARISONS = 1 << 18

    def __init__(self, cells: pd.DataFrame):
        self.beds, self.cars, self.price, self.time, self.rows = (cells[name].to_numpy() for name in (*_TERMS, "time", "rows"))
        self.levels = [np.unique(values) for values in (self.beds, self.cars, self.price)]
        self.table = np.zeros([len(level) + 1 for level in self.levels], np.int64)
        self.done = 0

    def _add_until(self, end: int) -> None:
        """Bring the table up to date with the cells before ``end``."""
        if end <= self.done:
            return
        new = slice(self.done, end)
        beds, cars, price = (np.searchsorted(level, values[new]) for level, values in zip(self.levels, (self.beds, self.cars, self.price)))
        places = np.ravel_multi_index((beds, cars, price + 1), self.table.shape)
        added = np.bincount(places, self.rows[new], self.table.size).astype(np.int64).reshape(self.table.shape)
        self.table += added[::-1, ::-1].cumsum(0).cumsum(1)[::-1, ::-1].cumsum(2)
        self.done = end

    def count(self, beds: np.ndarray, cars: np.ndarray, price: np.ndarray, time: np.ndarray) -> np.ndarray:
        """The suiting rows of each request."""
        begin, end = np.searchsorted(self.time, time[0]), np.searchsorted(self.time, time[-1], side="right")
        if len(time) > 1 and len(time) * (end - begin) > max(self.table.size, self.COMPARISONS):
            half = len(time) // 2
            return np.concatenate([self.count(*(x[part] for x in (beds, cars, price, time))) for part in (slice(half), slice(half, None))])
        self._add_until(begin)
        limits = [np.searchsorted(level, values, side) for level, values, side in zip(self.levels, (beds, cars, price), ("left", "left", "right"))]
        among = slice(begin, end)
        fit = (self.time[among] <= time[:, None]) & (self.price[among] <= price[:, None])
        fit &= (self.beds[among] >= beds[:, None]) & (self.cars[among] >= cars[:, None])
        return self.table[tuple(limits)] + fit @ self.rows[among]
