"""Deterministic top-k, globally and within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own k best and
    only those reach the final merge, so no full sort or shuffle of the table.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_column``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so every map task forwards at most k rows per group and a hot group
    cannot flood a single reducer.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    window = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_column, F.row_number().over(window))
    return ranked.where(F.col(rank_column) <= k)
