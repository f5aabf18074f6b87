"""The report suite: validate one sales input, compute the eight reports with one set of
parameters, and write each to its own folder.

The input is staged once as a Parquet table in the run's folder (shared storage).
Every report then reads only the columns it needs from that table, a lost
executor recomputes from the staged table rather than from the raw input, and the
raw input is read exactly once. Reports are written in a fixed order; row counts
are observed while writing, at no extra pass.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthlens.plans.reports import REPORTS
from hearthlens.settings import DEFAULT_COLUMNS, DEFAULT_PARAMS, ReportParams, SalesColumns
from hearthlens.sources.csv_files import require_columns, scan_csv, write_delimited
from hearthlens.sources.deliveries import write_deliveries

Report = Callable[[DataFrame, SalesColumns, ReportParams], DataFrame]

_log = logging.getLogger(__name__)


def default_outputs() -> list[tuple[str, Report]]:
    """The eight reports under their output names, in writing order."""
    return list(REPORTS.items())


def run_report_suite(
    spark: SparkSession,
    sales: DataFrame,
    out_dir: str,
    columns: SalesColumns = DEFAULT_COLUMNS,
    params: ReportParams = DEFAULT_PARAMS,
    outputs: Sequence[tuple[str, Report]] | None = None,
    sep: str = ";",
    line_sep: str = "\n",
) -> DataFrame:
    """Write every report to ``<out_dir>/<output name>`` and return (report, rows written).

    Fails before writing anything if the input lacks a required column (each one is
    named) or two outputs share a name. Every output folder is replaced, including
    by a header-only file for an empty report, so a rerun after a stop rewrites all.
    Reports are written in parallel, but for those that declare themselves small
    (:func:`~hearthlens.plans.reports.one_file`).
    """
    outputs = list(outputs if outputs is not None else default_outputs())
    names = [name for name, _ in outputs]
    duplicates = sorted({n for n in names if names.count(n) > 1})
    if duplicates:
        raise ValueError(f"two reports share an output name: {', '.join(duplicates)}")
    require_columns(sales, [*columns.required(), *params.kept_columns])

    staged_path = f"{out_dir}/staged_input"
    sales.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)

    counts = [
        (name, _write_report(report, staged, f"{out_dir}/{name}", columns, params, sep, line_sep)) for name, report in outputs
    ]
    return spark.createDataFrame(counts, "report string, rows bigint")


def _write_report(
    report: Report, sales: DataFrame, path: str, columns: SalesColumns, params: ReportParams, sep: str = ";", line_sep: str = "\n"
) -> int:
    """Write one report and return its number of rows, counted while writing."""
    observation = Observation()
    result = report(sales, columns, params).observe(observation, F.count(F.lit(1)).alias("rows"))
    write_delimited(result, path, sep, line_sep, single_file=getattr(report, "one_file", False))
    return int(observation.get["rows"])


def run_csv_report_suite(
    spark: SparkSession,
    csv_path: str | list[str],
    out_dir: str,
    columns: SalesColumns = DEFAULT_COLUMNS,
    params: ReportParams = DEFAULT_PARAMS,
    outputs: Sequence[tuple[str, Report]] | None = None,
    sep: str = ";",
    line_sep: str = "\n",
) -> DataFrame:
    """The whole job from a sales CSV: read it with its header once, check, report, write."""
    return run_report_suite(spark, scan_csv(spark, csv_path), out_dir, columns, params, outputs, sep, line_sep)


def needed_columns(columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS) -> dict[str, list[str]]:
    """The columns that each of the eight reports cannot do without, by output name."""
    c = columns
    shown = list(dict.fromkeys([*params.kept_columns, c.sale_price]))
    return {
        "neighborhoodDistribution": [c.neighborhood],
        "neighborhoodAvgPrice": [c.neighborhood, c.sale_price],
        "mostExpensiveHouses": shown,
        "leastExpensiveHouses": shown,
        "goodPercentageBigGarage": [c.condition, c.garage_area],
        "imputedFrontages": [c.frontage, c.lot_config, c.lot_area, c.lot_shape],
        "salePriceEvolution": [c.neighborhood, c.sale_price, c.lot_area, c.year_sold],
        "neighborhoodRecommendation": [c.bedrooms, c.garage_cars, c.sale_price, c.neighborhood],
    }


def run_reports_by_need(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    columns: SalesColumns = DEFAULT_COLUMNS,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Run each report over every delivered file that has the columns this report needs.

    Returns (report, files, input_rows, rows): the files a report used, their well-formed data
    lines and the report's rows. Each report is written to ``<out_dir>/<report>``, malformed lines
    to ``load/quarantine``, and the files a report left out, with the columns they lack, to
    ``left_out``. A report that fails is logged, has NULL rows and doesn't stop the others.
    """
    read = list(dict.fromkeys([*columns.required(), *params.kept_columns]))
    paths = write_deliveries(lines, f"{out_dir}/load", columns=columns, required=read, every_file=True)
    typed, files = spark.read.parquet(paths["typed"]), spark.read.parquet(paths["files"])
    lacking = {
        name: F.array_intersect("missing_columns", F.array(*[F.lit(c) for c in needed]))
        for name, needed in needed_columns(columns, params).items()
    }

    per_report = F.array(*[F.struct(F.lit(name).alias("report"), lack.alias("lacking")) for name, lack in lacking.items()])
    uses = files.select("file_name", (F.col("data_lines") - F.col("malformed_lines")).alias("lines"), F.inline(per_report))
    uses.where(F.size("lacking") > 0).drop("lines").write.mode("overwrite").parquet(f"{out_dir}/left_out")
    used = F.size("lacking") == 0
    inputs = {
        row["report"]: (row["files"], row["lines"])
        for row in uses.groupBy("report").agg(F.count_if(used).alias("files"), F.sum(F.when(used, F.col("lines")).otherwise(0)).alias("lines")).collect()
    }

    results = []
    for name, report in REPORTS.items():
        sales = typed.where(F.size(lacking[name]) == 0).drop("file_name", "line_no", "missing_columns")
        try:
            rows = _write_report(report, sales, f"{out_dir}/{name}", columns, params)
        except Exception:
            _log.exception("report %s failed", name)
            rows = None
        results.append((name, *inputs.get(name, (0, 0)), rows))
    return spark.createDataFrame(results, "report string, files bigint, input_rows bigint, rows bigint")
