"""Sort keys with explicit NULL placement, so orderings never depend on defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascending(column: str | Column, nulls_first: bool = True) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def descending(column: str | Column, nulls_last: bool = True) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return col.desc_nulls_last() if nulls_last else col.desc_nulls_first()
