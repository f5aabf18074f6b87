"""Text formatting of report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(value: Column, decimals: int) -> Column:
    """Number as text with comma thousands separators, rounded half to even.

    ``format_number`` rounds the double itself, so 0.125 gives ``0.12`` and
    187000.5 gives ``187,000``. Values are never pre-rounded, which would round twice.
    """
    return F.format_number(value, decimals)
