"""Group-ratio imputation of a missing measure.

A lot's frontage is estimated as ``area / r``, where ``r`` is the mean of
``area / frontage`` over *donors*: lots of the same group (configuration and
shape) whose frontage is known. Missing frontages come in two forms: SQL NULL
(neither donor nor recipient) and a marker text such as ``NA`` (a recipient).

The donor table has one row per group. It is stored before it is joined back, so
Spark knows its size: a small one is broadcast and no recipient is shuffled, a large
one is joined by sorting, with skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlens.functions.numbers import parse_decimal_text, safe_ratio
from hearthlens.session import stored


def is_donor(frontage: Column, marker: str) -> Column:
    """Known frontage: not NULL and not the missing marker (exact, case-sensitive)."""
    return frontage.isNotNull() & (frontage.cast("string") != F.lit(marker))


def is_recipient(frontage: Column, marker: str) -> Column:
    """Frontage equal to the missing marker."""
    return frontage.isNotNull() & (frontage.cast("string") == F.lit(marker))


def donor_ratio(frontage: Column, area: Column) -> Column:
    """``area / frontage`` with the frontage read from text; NULL if unreadable, 0 or area NULL."""
    return safe_ratio(area, parse_decimal_text(frontage.cast("string")))


def donor_ratio_table(
    df: DataFrame,
    frontage: str,
    area: str,
    groups: Sequence[str],
    marker: str = "NA",
    ratio_column: str = "avg_ratio",
    donors_column: str | None = "donors",
    rated_column: str | None = "rated_donors",
) -> DataFrame:
    """One row per group (all keys non-NULL) with at least one donor, and its mean donor ratio."""
    groups = list(groups)
    keyed = F.lit(True)
    for g in groups:
        keyed = keyed & F.col(g).isNotNull()
    donors = df.where(is_donor(F.col(frontage), marker) & keyed).select(
        *groups, donor_ratio(F.col(frontage), F.col(area)).alias("__ratio")
    )
    aggs = []
    if donors_column:
        aggs.append(F.count(F.lit(1)).alias(donors_column))
    if rated_column:
        aggs.append(F.count("__ratio").alias(rated_column))
    aggs.append(F.avg("__ratio").alias(ratio_column))
    return donors.groupBy(*groups).agg(*aggs)


def impute_from_group_ratio(
    df: DataFrame,
    ratios: DataFrame,
    frontage: str,
    area: str,
    groups: Sequence[str],
    marker: str = "NA",
    ratio_column: str = "avg_ratio",
) -> DataFrame:
    """Rows whose frontage is the marker and whose group has donors, frontage estimated.

    All input columns keep their names and order; the frontage becomes a double,
    NULL when the area or the group ratio is NULL or the ratio is 0. Rows with a
    NULL group key or no donor group are dropped, as the inner join implies.
    """
    groups = list(groups)
    recipients = df.where(is_recipient(F.col(frontage), marker))
    joined = recipients.join(stored(ratios.select(*groups, ratio_column), "group_ratios"), on=groups, how="inner")
    estimate = safe_ratio(F.col(area), F.col(ratio_column)).alias(frontage)
    return joined.select(*[estimate if c == frontage else F.col(c) for c in df.columns])
