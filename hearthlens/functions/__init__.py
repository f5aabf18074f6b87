"""Column-expression helpers built only from Spark's built-in functions.

Everything here returns a ``Column``: nothing runs in Python per row, so the
expressions stay inside whole-stage code generation.
"""

from hearthlens.functions.csv_text import csv_fields, header_fields, strip_carriage_return
from hearthlens.functions.formatting import format_amount
from hearthlens.functions.numbers import (
    bedroom_floor,
    budget_ceiling,
    budget_ceiling_value,
    bedroom_floor_value,
    parse_decimal_text,
    parse_integer_text,
    safe_ratio,
)
from hearthlens.functions.ordering import ascending, descending

__all__ = [
    "ascending",
    "bedroom_floor",
    "bedroom_floor_value",
    "budget_ceiling",
    "budget_ceiling_value",
    "csv_fields",
    "descending",
    "format_amount",
    "header_fields",
    "parse_decimal_text",
    "parse_integer_text",
    "safe_ratio",
    "strip_carriage_return",
]
