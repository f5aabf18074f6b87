"""Splitting delivered CSV lines into fields with Spark's regular-expression functions.

A data line follows CSV quoting: fields are separated by commas, a field may be
wrapped in double quotes, and a doubled quote inside quotes stands for one quote.
Fields never span lines. Headers are plain comma-separated names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: it starts at the line start or right after a comma, and is either a
# properly quoted field followed by a comma or the line end, or any run of non-commas.
# Possessive quantifiers keep the matcher linear on very long free-text fields.
CSV_FIELD_PATTERN = r'(?:^|(?<=,))("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
# A field that is wholly quoted, with only doubled quotes inside.
QUOTED_FIELD_PATTERN = r'^"(?:[^"]++|"")*+"$'
QUOTED_BODY_PATTERN = r'(?s)^"(.*)"$'


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return left by CRLF line endings."""
    return F.regexp_replace(line, r"\r$", "")


def header_fields(header: Column) -> Column:
    """Header names: the line split at every comma, empty names kept."""
    return F.split(header, ",", -1)


def _unquote(field: Column) -> Column:
    body = F.regexp_replace(F.regexp_extract(field, QUOTED_BODY_PATTERN, 1), '""', '"')
    return F.when(field.rlike(QUOTED_FIELD_PATTERN), body).otherwise(field)


def csv_fields(line: Column) -> Column:
    """The line's fields as ``array<string>``, quotes removed; ``size`` is the field count."""
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def delimited_fields(record: Column, sep: str) -> Column:
    """The fields of a record with separator ``sep`` as ``array<string>``, quotes removed; NULL for an empty field without quotes."""
    end = rf"(?=\Q{sep}\E|\z)"
    pattern = rf'(?s)(?:^|(?<=\Q{sep}\E))("(?:[^"]++|"")*+"{end}|.*?{end})'
    return F.transform(F.regexp_extract_all(record, F.lit(pattern), 1), lambda field: F.when(field != "", _unquote(field)))
