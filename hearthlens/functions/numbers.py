"""Exact, null-safe arithmetic and number parsing.

Spark runs with ANSI mode on by default, so a bad cast, an integer overflow or a
division by zero raises instead of yielding NULL. Reports must keep going on dirty
feeds, so every risky operation here has an explicit NULL outcome.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and fraction, surrounded by optional blanks.
DECIMAL_TEXT_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"
# A whole number: optional minus sign, then digits only.
INTEGER_TEXT_PATTERN = r"^-?\d+$"

_WIDE = "decimal(38,0)"


def parse_decimal_text(text: Column) -> Column:
    """Read text such as ``65``, `` 65`` or ``63.5`` as a double; NULL for ``48 ft`` or ``N/A``."""
    return F.regexp_extract(text, DECIMAL_TEXT_PATTERN, 1).try_cast("double")


def parse_integer_text(text: Column, data_type: str = "int") -> Column:
    """Read optional-minus-and-digits text as an integer of ``data_type``; NULL if it does not fit."""
    return F.when(F.regexp_like(text, F.lit(INTEGER_TEXT_PATTERN)), text.try_cast(data_type))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when either is NULL or the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def bedroom_floor(family_size: Column) -> Column:
    """Bedrooms a household needs: one per person but the parents share, at least one."""
    return F.when(
        family_size.isNotNull(),
        F.greatest(F.lit(1).cast("long"), family_size.cast("long") - F.lit(1)),
    )


def budget_ceiling(budget: Column, margin_percent: Column) -> Column:
    """``floor((100 + margin) * budget / 100)`` in exact decimal arithmetic, NULL if either is NULL."""
    product = (F.lit(100).cast(_WIDE) + margin_percent.cast(_WIDE)) * budget.cast(_WIDE)
    return F.floor(product / F.lit(100).cast(_WIDE)).cast(_WIDE)


def bedroom_floor_value(family_size: int) -> int:
    """Driver-side twin of :func:`bedroom_floor` for fixed parameters."""
    return max(1, family_size - 1)


def budget_ceiling_value(budget: int, margin_percent: int) -> int:
    """Driver-side twin of :func:`budget_ceiling`; Python integers never overflow."""
    return (100 + margin_percent) * budget // 100
