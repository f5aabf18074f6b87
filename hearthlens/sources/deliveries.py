"""Delivered CSV files, stored one text line per row, parsed into the typed sales schema.

A delivery is the set of lines sharing a file name, numbered from 1. Line 1 is the
header; later lines that are empty or repeat the header are skipped; the others
are data lines, split by CSV quoting rules. A trailing carriage return is dropped
everywhere. A file is *accepted* when its header names every required column
exactly (case and spaces count). A data line is *malformed* when its field count
differs from the header's; malformed lines are set aside with their file and line
number instead of failing the load.

Headers differ between files (column order, optional extras), so fields are
located per file: the header table (one row per file) is joined to the data lines
on the file name. That join is left to adaptive execution, which broadcasts the
header table when it is small and otherwise splits a file with a huge number of
lines across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlens.functions.csv_text import csv_fields, header_fields, strip_carriage_return
from hearthlens.functions.numbers import parse_integer_text
from hearthlens.settings import DEFAULT_COLUMNS, DEFAULT_PARAMS, SalesColumns


@dataclass(frozen=True)
class LineTable:
    """Column names of a table of delivered lines."""

    file_name: str = "file_name"
    line_no: str = "line_no"
    line: str = "line"
    delivered_at: str = "delivered_at"


DEFAULT_LINES = LineTable()


@dataclass(frozen=True)
class ParsedDeliveries:
    """The three results of parsing deliveries, all lazy."""

    typed: DataFrame  # one row per well-formed data line of an accepted file, or of any file
    quarantine: DataFrame  # malformed data lines, any file
    files: DataFrame  # one row per file: accepted, missing columns, line counts


def _typed_value(field: Column, name: str, columns: SalesColumns) -> Column:
    if name == columns.sale_id:
        return parse_integer_text(field, "bigint")
    if name in columns.integer_roles():
        return parse_integer_text(field, "int")
    return F.when(field != F.lit(""), field)


def parse_deliveries(
    lines: DataFrame,
    columns: SalesColumns = DEFAULT_COLUMNS,
    required: Sequence[str] | None = None,
    table: LineTable = DEFAULT_LINES,
) -> ParsedDeliveries:
    """Split, validate and type delivered lines."""
    wanted = [columns.sale_id, *(required or columns.required())]
    return _results(*_split_lines(lines, wanted, table), wanted, columns, table)


def _split_lines(lines: DataFrame, wanted: Sequence[str], table: LineTable) -> tuple[DataFrame, DataFrame]:
    """One row per header, and one per data line with its fields and those of its header."""
    fn, ln, required = table.file_name, table.line_no, wanted[1:]

    clean = lines.select(
        F.col(fn), F.col(ln), strip_carriage_return(F.col(table.line)).alias("__text")
    )
    header_names = header_fields(F.col("__text"))
    headers = clean.where(F.col(ln) == 1).select(
        F.col(fn),
        F.col("__text").alias("__header"),
        F.size(header_names).alias("__width"),
        F.array_sort(
            F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(header_names, c))
        ).alias("missing_columns"),
        *[F.array_position(header_names, c).cast("int").alias(f"__pos_{i}") for i, c in enumerate(wanted)],
    ).withColumn("accepted", F.size("missing_columns") == 0)

    candidates = clean.where((F.col(ln) > 1) & (F.col("__text") != F.lit("")))
    data = (
        candidates.join(headers, on=fn, how="inner")
        .where(F.col("__text") != F.col("__header"))
        .withColumn("__fields", csv_fields(F.col("__text")))
        .withColumn("__malformed", F.size("__fields") != F.col("__width"))
    )
    return headers, data.drop("__header")


def _results(
    headers: DataFrame,
    data: DataFrame,
    wanted: Sequence[str],
    columns: SalesColumns,
    table: LineTable,
    every_file: bool = False,
) -> ParsedDeliveries:
    fn, ln = table.file_name, table.line_no
    per_file = data.groupBy(fn).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("__malformed")).alias("malformed_lines"),
    )
    files = headers.join(per_file, on=fn, how="left").select(
        fn,
        "accepted",
        "missing_columns",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce(F.col("malformed_lines"), F.lit(0)).cast("long").alias("malformed_lines"),
    )

    good = data.where(~F.col("__malformed") & (F.lit(every_file) | F.col("accepted")))
    typed_cols = []
    for i, name in enumerate(wanted):
        pos = F.col(f"__pos_{i}")
        field = F.when(pos > 0, F.try_element_at(F.col("__fields"), pos))
        typed_cols.append(_typed_value(field, name, columns).alias(name))
    lacking = ["missing_columns"] if every_file else []
    typed = good.select(F.col(fn), F.col(ln).cast("int").alias(ln), *typed_cols, *lacking)

    quarantine = data.where(F.col("__malformed")).select(
        F.col(fn),
        F.col(ln),
        F.col("__text").alias(table.line),
        F.col("__width").alias("expected_fields"),
        F.size("__fields").alias("found_fields"),
    )
    return ParsedDeliveries(typed=typed, quarantine=quarantine, files=files)


def delivery_faults(
    lines: DataFrame,
    columns: SalesColumns = DEFAULT_COLUMNS,
    required: Sequence[str] | None = None,
    table: LineTable = DEFAULT_LINES,
    unknown: str = DEFAULT_PARAMS.missing_frontage,
) -> DataFrame:
    """Everything to mend in delivered files, accepted or not, one row per fault with its place.

    ``problem`` is "missing column" (on line 1), "malformed line" or "unreadable value": a field of an
    integer column that is neither empty nor the ``unknown`` mark and that loading turns into NULL.
    ``value`` is that field. A file without faults has no row.
    """
    fn, ln = table.file_name, table.line_no
    wanted = [columns.sale_id, *(required or columns.required())]
    headers, data = _split_lines(lines, wanted, table)

    def fault(problem: str, column: Column, value: Column) -> Column:
        return F.struct(F.lit(problem).alias("problem"), column.alias("column_name"), value.alias("value"))

    nothing = F.lit(None).cast("string")
    unreadable = []
    for i, name in enumerate(wanted):
        if name == columns.sale_id or name in columns.integer_roles():
            field = F.try_element_at("__fields", F.when(F.col(f"__pos_{i}") > 0, F.col(f"__pos_{i}")))
            wrong = ~field.isin("", unknown) & _typed_value(field, name, columns).isNull()
            unreadable.append(F.when(wrong, fault("unreadable value", F.lit(name), field)))
    malformed = F.array(fault("malformed line", nothing, nothing))
    in_data = F.when(F.col("__malformed"), malformed).otherwise(F.array_compact(F.array(*unreadable)))
    in_header = F.transform("missing_columns", lambda name: fault("missing column", name, nothing))
    faults = headers.select(fn, F.lit(1).alias(ln), F.explode(in_header).alias("__fault")).unionByName(
        data.select(fn, F.col(ln).cast("int").alias(ln), F.explode(in_data).alias("__fault"))
    )
    return faults.select(fn, ln, "__fault.*")


def write_deliveries(
    lines: DataFrame,
    out_dir: str,
    part: str = "",
    columns: SalesColumns = DEFAULT_COLUMNS,
    required: Sequence[str] | None = None,
    table: LineTable = DEFAULT_LINES,
    every_file: bool = False,
) -> dict[str, str]:
    """Parse delivered lines and write the typed rows, the quarantined lines and the file report
    as Parquet tables, or as one ``part`` (such as ``epoch=3``) of them.

    Each write replaces what its folder held, so rerunning a load after a failure
    converges on the same tables. Every line is split once; the split lines are stored
    beside the three tables, which are written from them. With ``every_file``, typed rows
    also come from files that lack required columns: these are NULL there, and
    ``missing_columns`` names them.
    """
    paths = {name: f"{out_dir}/{name}/{part}".rstrip("/") for name in ("lines", "typed", "quarantine", "files")}
    wanted = [columns.sale_id, *(required or columns.required())]
    headers, data = _split_lines(lines, wanted, table)
    data.write.mode("overwrite").parquet(paths["lines"])
    split = lines.sparkSession.read.schema(data.schema).parquet(paths["lines"])
    parsed = _results(headers, split, wanted, columns, table, every_file)
    parsed.typed.write.mode("overwrite").parquet(paths["typed"])
    parsed.quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    parsed.files.write.mode("overwrite").parquet(paths["files"])
    return paths
