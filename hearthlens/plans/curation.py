"""From the raw feed to an analysis-ready sales table: one spelling per place, sound rows apart.

Neighborhood texts name the same place if they are equal once accents are composed
(Unicode NFC), surrounding spaces are removed and letters are in lower case. Inner spaces,
accents and added words still tell places apart. A place is shown under its most frequent
spelling; ties go to the first by code point. NULL is unknown and never merged with blank text.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlens.functions.ordering import ascending, descending
from hearthlens.operators.latest import latest_per_key
from hearthlens.plans.reports import numeric
from hearthlens.session import new_run_dir, stored
from hearthlens.settings import DEFAULT_COLUMNS, DEFAULT_PARAMS, ReportParams, SalesColumns


def place_key(name: Column) -> Column:
    """What all spellings of one place have in common. Spark has no function that composes accents."""

    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")

    return F.lower(F.trim(composed(name)))


def _spellings(sales: DataFrame, name: str) -> DataFrame:
    """One row per spelling, with its rows and the key of its place."""
    return sales.groupBy(name).agg(F.count(F.lit(1)).alias("__rows")).withColumn("__place", place_key(F.col(name)))


def neighborhood_distribution_folded(
    sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Rows per place, largest first. Rows are counted per spelling before spellings are folded."""
    n, count = columns.neighborhood, params.count_column
    places = _spellings(sales, n).groupBy("__place").agg(
        F.min_by(F.col(n), F.struct(-F.col("__rows"), F.col(n))).alias(n),
        F.sum("__rows").alias(count),
    )
    return places.select(n, count).orderBy(descending(count), ascending(n))


def _problems(sales: DataFrame, columns: SalesColumns) -> Column:
    """Names of the columns holding an impossible value, ascending; a NULL is unknown, not impossible."""
    impossible = {
        columns.lot_area: numeric(sales, columns.lot_area) <= 0,
        columns.sale_price: numeric(sales, columns.sale_price) <= 0,
        columns.construction_year: numeric(sales, columns.construction_year) > numeric(sales, columns.year_sold),
    }
    return F.array_compact(F.array(*[F.when(impossible[name], F.lit(name)) for name in sorted(impossible)]))


def curated_sales(sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The latest version of every sale, its neighborhood in the place's usual spelling, and ``problems``.

    Only spellings that change are joined to the sales, so the small side holds the rare
    variants alone and most rows match nothing.
    """
    return _curated(sales, columns).drop("__spelling")


def _curated(sales: DataFrame, columns: SalesColumns) -> DataFrame:
    """The curated sales, with the stored spelling of the neighborhood as ``__spelling`` where it was changed."""
    n = columns.neighborhood
    latest = stored(latest_per_key(sales, columns.sale_id, columns.ingested_at), "latest_sales")
    usual = F.first(n).over(Window.partitionBy("__place").orderBy(descending("__rows"), ascending(n)))
    renamed = (
        _spellings(latest.where(F.col(n).isNotNull()), n)
        .select(F.col(n).alias("__spelling"), usual.alias("__usual"))
        .where("__spelling <> __usual")
    )
    joined = latest.join(stored(renamed, "renamed_neighborhoods"), F.col(n) == F.col("__spelling"), "left")
    return joined.select(
        *[F.coalesce("__usual", n).alias(n) if c == n else F.col(c) for c in latest.columns],
        _problems(latest, columns).alias("problems"),
        "__spelling",
    )


def curated_sales_reconciliation(sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per neighborhood as delivered, where its rows went on the way to the curated table.

    Of its ``delivered`` rows, ``repeats`` were delivered before, ``superseded`` versions have a later
    one, and ``respelled_out`` now count under another spelling. With those that other spellings
    brought in (``respelled_in``), the rest are the curated rows, ``unsound`` and ``sound``.
    """
    n, sale_id, time = columns.neighborhood, columns.sale_id, columns.ingested_at
    counts = ["delivered", "repeats", "superseded", "respelled_out", "respelled_in", "unsound", "sound"]

    def part(rows: DataFrame, name: Column, **sums: Column) -> DataFrame:
        """Counts of ``rows`` by the neighborhood ``name``; those not given are 0."""
        return rows.groupBy(name.alias(n)).agg(*[F.sum(sums.get(c, F.lit(0))).cast("long").alias(c) for c in counts])

    versions = sales.groupBy(n, sale_id, time).agg(F.count(F.lit(1)).alias("__rows"))
    curated = stored(_curated(sales, columns).select(n, "__spelling", F.size("problems").alias("__problems")), "curated_neighborhoods")
    moved = F.col("__spelling").isNotNull().cast("int")
    parts = [
        part(versions, F.col(n), delivered=F.col("__rows"), repeats=F.col("__rows") - 1, superseded=F.lit(1)),
        # Each sale has one latest version, which isn't superseded.
        part(curated, F.coalesce("__spelling", n), superseded=F.lit(-1), respelled_out=moved),
        part(curated, F.col(n), respelled_in=moved, unsound=(F.col("__problems") > 0).cast("int"), sound=(F.col("__problems") == 0).cast("int")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(n).agg(*[F.sum(c).alias(c) for c in counts])


def write_curated_sales(sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS) -> dict[str, str]:
    """Write the sound rows as the ``clean`` table and the others, with their problems, as ``quarantine``.

    Returns the path of each under the session's shared folder.
    """
    run = new_run_dir(sales.sparkSession, "curated_sales")
    paths = {"clean": f"{run}/clean", "quarantine": f"{run}/quarantine"}
    curated = curated_sales(sales, columns)
    curated.where(F.size("problems") == 0).drop("problems").write.parquet(paths["clean"])
    curated.where(F.size("problems") > 0).write.parquet(paths["quarantine"])
    return paths
