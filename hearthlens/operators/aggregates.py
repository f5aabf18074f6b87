"""Grouped counts, means and shares.

All of these are single ``groupBy().agg()`` steps: Spark computes partial
aggregates before the shuffle, so a key holding a large share of the rows costs
one small partial row per input partition, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlens.functions.ordering import ascending, descending


def frequency(df: DataFrame, keys: str | Sequence[str], count_column: str = "count") -> DataFrame:
    """Rows per distinct key (NULL is its own key), largest first, ties by key ascending, NULL first."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_column))
    return counted.orderBy(descending(count_column), *[ascending(k) for k in keys])


def grouped_mean(df: DataFrame, keys: Sequence[str], value: Column, alias: str) -> DataFrame:
    """Mean of ``value`` per group, skipping NULL values; NULL where a group has none."""
    return df.groupBy(*keys).agg(F.avg(value).alias(alias))


def conditional_share(df: DataFrame, population: Column, hit: Column, alias: str) -> DataFrame:
    """One row: among rows where ``population`` holds, the fraction where ``hit`` holds.

    A NULL ``hit`` counts in the denominator but not as a hit. An empty population
    gives NULL rather than a division error.
    """
    return df.where(population).agg(
        F.try_divide(F.count_if(F.coalesce(hit, F.lit(False))), F.count(F.lit(1))).alias(alias)
    )
