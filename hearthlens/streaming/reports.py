"""Reports kept current over a stream of sales rows.

Each report is an aggregation whose groups are bounded (neighborhoods, years), so
complete mode keeps a small state and needs no watermark: a row delivered years
after its sale still updates its own group, and nothing is dropped. The published
snapshot is finished exactly like the batch report (formatting, ordering).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.functions.formatting import format_amount
from hearthlens.functions.numbers import safe_ratio
from hearthlens.functions.ordering import ascending, descending
from hearthlens.plans.reports import numeric, suits_household
from hearthlens.settings import DEFAULT_COLUMNS, DEFAULT_PARAMS, ReportParams, SalesColumns

StreamingReport = tuple[DataFrame, Callable[[DataFrame], DataFrame]]


def neighborhood_distribution(
    stream: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> StreamingReport:
    n, c = columns.neighborhood, params.count_column
    state = stream.groupBy(n).agg(F.count(F.lit(1)).alias(c))
    return state, lambda df: df.orderBy(descending(c), ascending(n))


def neighborhood_avg_price(
    stream: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> StreamingReport:
    n = columns.neighborhood
    state = stream.groupBy(n).agg(F.avg(numeric(stream, columns.sale_price)).alias("__mean"))

    def finish(df: DataFrame) -> DataFrame:
        return df.orderBy(descending("__mean"), ascending(n)).select(
            n, format_amount(F.col("__mean"), params.price_decimals).alias(params.avg_price_column)
        )

    return state, finish


def price_per_area_trend(
    stream: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> StreamingReport:
    n, y = columns.neighborhood, columns.year_sold
    ratio = safe_ratio(numeric(stream, columns.sale_price), numeric(stream, columns.lot_area))
    state = stream.groupBy(n, y).agg(F.avg(ratio).alias("__mean"))

    def finish(df: DataFrame) -> DataFrame:
        return df.orderBy(ascending(n), descending(y)).select(
            n, y, format_amount(F.col("__mean"), params.price_decimals).alias(params.price_per_area_column)
        )

    return state, finish


def big_garage_share(
    stream: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> StreamingReport:
    rated = numeric(stream, columns.condition) > F.lit(params.condition_threshold)
    big = F.coalesce(numeric(stream, columns.garage_area) > F.lit(params.garage_threshold), F.lit(False))
    state = stream.agg(
        F.count_if(F.coalesce(rated, F.lit(False))).alias("__rated"),
        F.count_if(F.coalesce(rated, F.lit(False)) & big).alias("__big"),
    )

    def finish(df: DataFrame) -> DataFrame:
        share = F.try_divide(F.col("__big"), F.col("__rated"))
        return df.select(format_amount(share, params.share_decimals).alias(params.share_column))

    return state, finish


def neighborhood_recommendation(
    stream: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> StreamingReport:
    n, c = columns.neighborhood, params.count_column
    suiting = stream.where(suits_household(stream, columns, params.household))
    state = suiting.groupBy(n).agg(F.count(F.lit(1)).alias(c))
    return state, lambda df: df.orderBy(descending(c), ascending(n))


STREAMING_REPORTS = {
    "neighborhood_distribution": neighborhood_distribution,
    "neighborhood_avg_price": neighborhood_avg_price,
    "price_per_area_trend": price_per_area_trend,
    "big_garage_share": big_garage_share,
    "neighborhood_recommendation": neighborhood_recommendation,
}
