"""CSV input with a header, the required-column check, and the delimited report sink."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlens.functions.csv_text import csv_fields, delimited_fields, header_fields, strip_carriage_return
from hearthlens.session import stored

# Standard CSV quoting both ways: quotes doubled inside quoted fields, blanks kept.
_QUOTING = {"quote": '"', "escape": '"'}


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs; ``missing`` lists each one."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__(f"missing required columns: {', '.join(missing)}")


def scan_csv(spark: SparkSession, path: str | list[str], infer_schema: bool = True) -> DataFrame:
    """Comma-separated files with a header, column types inferred from the values.

    No ``nullValue`` is set: an empty field is NULL but a missing-value marker such
    as ``NA`` stays text, so frontage imputation can tell the two apart.
    """
    return spark.read.options(header=True, inferSchema=infer_schema, **_QUOTING).csv(path)


def file_path() -> Column:
    """The path of the file a row comes from, as it is named and not as a URL writes it."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def scan_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV files whose headers differ (order, optional columns), each read by its own header.

    A plain CSV scan maps every file onto the first file's header by position. Here one
    scan reads the lines of all files, whatever their number of layouts, and finds each
    field by the header of its own file. A column that a file lacks is NULL there, as is
    an empty field; empty lines and repeats of the header are skipped. Names are matched
    as Spark matches column names. A column has the narrowest type (whole number, decimal
    number, time, true or false) that all its values have, otherwise it is text.

    The driver receives the distinct column names and one row of type checks.
    """
    fold = (lambda name: name) if spark.conf.get("spark.sql.caseSensitive") == "true" else F.lower
    text = spark.read.option("recursiveFileLookup", True).text(path)
    # Opening very many small files takes longer than reading them, so each is opened once.
    lines = stored(
        text.select(
            file_path().alias("path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("place"),
            strip_carriage_return(F.col("value")).alias("text"),
        ),
        "csv_lines",
    )
    # A task reads the lines of a block in order, and only the first block of a file has its header.
    headers = stored(
        lines.where("start = 0").groupBy("path").agg(F.min_by("text", "place").alias("header")).withColumn("names", header_fields(F.col("header"))),
        "csv_headers",
    )
    named = headers.select(F.posexplode("names").alias("position", "name")).where("name <> ''")
    names = [
        row["name"]
        for row in named.groupBy(fold(F.col("name")).alias("key"))
        .agg(F.min("position").alias("position"), F.min("name").alias("name"))
        .orderBy("position", "key")
        .collect()
    ]
    if not names:
        raise ValueError(f"no CSV files with a header under {path}")

    rows = (
        lines.select("path", "text")
        .join(headers, "path")
        .where((F.col("text") != "") & (F.col("text") != F.col("header")))
        .select(csv_fields(F.col("text")).alias("fields"), F.transform("names", fold).alias("names"))
    )
    places = [F.array_position("names", fold(F.lit(name))).cast("int") for name in names]
    fields = [F.when(place > 0, F.try_element_at("fields", place)) for place in places]
    texts = rows.select(*[F.when(field != "", field).alias(name) for name, field in zip(names, fields)])

    found = texts.agg(*[F.collect_set(_value_type(F.col(_quoted_name(name)))) for name in names]).first()
    return texts.select(
        *[F.col(_quoted_name(name)).cast(_common_type(set(kinds))).alias(name) for name, kinds in zip(names, found)]
    )


def _quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _value_type(text: Column) -> Column:
    """The narrowest type that one value has; NULL for NULL."""
    number = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    whole = text.rlike(r"^[+-]?\d+$")
    return (
        F.when(text.isNull(), None)
        .when(whole & text.try_cast("int").isNotNull(), "int")
        .when(whole & text.try_cast("bigint").isNotNull(), "bigint")
        .when(number, "double")
        .when(text.rlike(r"^\d{4}-\d{2}-\d{2}") & text.try_cast("timestamp").isNotNull(), "timestamp")
        .when(F.lower(text).isin("true", "false"), "boolean")
        .otherwise("string")
    )


def _common_type(types: set[str]) -> str:
    """The type that holds values of all ``types``; text if there is no other or no value."""
    numbers = ["int", "bigint", "double"]
    if types and types <= set(numbers):
        return max(types, key=numbers.index)
    return types.pop() if len(types) == 1 else "string"


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """``df`` unchanged if it has every required column (exact, case-sensitive names),
    otherwise :class:`MissingColumnsError` naming each missing one."""
    present = set(df.columns)
    missing = [c for c in dict.fromkeys(required) if c not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ";",
    line_sep: str = "\n",
    single_file: bool = False,
) -> None:
    """Write ``df`` to the folder ``path`` as delimited text with a header, replacing its content.

    Values holding a separator or a quote are quoted (quotes doubled), blanks are kept, NULL is an
    empty field and an empty string is ``""``. Every row is a line, also one of only NULL, which in a single
    column is an empty line; an empty result still gets a header. ``single_file`` merges a small,
    possibly ordered result into one part without a shuffle. Large results keep their partitions
    and are written in parallel: each part begins with the header, and one holds the header alone.
    """
    names = F.concat_ws(sep, *[_quoted(F.lit(name), sep, line_sep) for name in df.columns])
    header = df.sparkSession.range(0, 1, 1, 1).select(names.alias("value"))
    line = F.concat_ws(sep, *[_quoted(_as_text(df, name), sep, line_sep) for name in df.columns])
    if single_file:
        # Merging may take the parts in any order: rows keep their places by number.
        placed = header.unionByName(df.select(line.alias("value"))).withColumn("place", F.monotonically_increasing_id())
        out = placed.coalesce(1).sortWithinPartitions("place").select("value")
    else:
        # The lower 33 bits number the rows within a partition.
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
        out = header.unionByName(df.select(F.when(first, F.concat(names, F.lit(line_sep), line)).otherwise(line).alias("value")))
    out.write.mode("overwrite").text(path, lineSep=line_sep)


def _as_text(df: DataFrame, name: str) -> Column:
    """A column as text; times as ISO 8601 with microseconds."""
    column = F.col(_quoted_name(name))
    formats = {"timestamp": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestamp_ntz": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    kind = df.schema[name].dataType.simpleString()
    return F.date_format(column, formats[kind]) if kind in formats else column.cast("string")


def _quoted(text: Column, sep: str, line_sep: str) -> Column:
    """A text as one delimited field: quoted (quotes doubled) when it holds a separator, a quote,
    a line break or surrounding blanks, or is empty; NULL as an empty field."""
    needs = (text == "") | (text != F.trim(text))
    for part in {sep, line_sep, '"', "\n", "\r"}:
        needs = needs | text.contains(part)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def read_delimited(spark: SparkSession, path: str, sep: str = ";", line_sep: str = "\n") -> DataFrame:
    """Read a folder written by :func:`write_delimited`; every column is text.

    An unquoted empty field reads as NULL and a quoted ``""`` as the empty string. An empty line
    is a row of only NULL. A line break within quotes belongs to its value: a line that begins
    after an odd number of quotes continues the one before. One task reads each file, in order.
    """
    lines = spark.read.text(path, lineSep=line_sep).select(
        file_path().alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("number")).alias("place"),
        "value",
    )
    so_far = Window.partitionBy("file").orderBy("place")
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    within = F.coalesce(quotes.over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    parts = F.array_sort(F.collect_list(F.struct("place", "value")))
    records = (
        lines.withColumn("within", within)
        .withColumn("record", F.sum(1 - F.col("within")).over(so_far))
        .groupBy("file", "record")
        .agg(F.array_join(F.transform(parts, lambda part: part["value"]), line_sep).alias("text"))
        .sortWithinPartitions("file", "record")
    )
    header = F.lit(records.where("record = 1").first()["text"])
    names = spark.range(1).select(delimited_fields(header, sep)).first()[0]
    fields = records.where("record > 1").select(delimited_fields(F.col("text"), sep).alias("fields"))
    return fields.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(names)])


def read_header(spark: SparkSession, path: str, line_sep: str = "\n") -> str:
    """The first line of a folder written by :func:`write_delimited`, which names the columns."""
    return spark.read.text(path, lineSep=line_sep).first()["value"]
