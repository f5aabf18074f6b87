"""The eight sales reports.

Each report is a lazy function of a sales ``DataFrame`` plus column roles and
parameters, usable alone (``df.transform(...)``) or inside :mod:`hearthlens.plans.suite`.
Deliberate choices, each pinned by tests:

* Neighborhoods are grouped on their exact stored text; NULL is a group.
* Every ordering is total: ties break on the group key or the remaining columns,
  ascending with NULL first, so results never depend on partitioning.
* Mean prices sort by number before they are formatted as text.
* The "share" of big garages is a fraction from 0 to 1, as the job has always
  reported it, not a percentage.
* Measures read from text (CSV inference turns a column with junk into text)
  are cast to numbers with ``try_cast`` before comparing, sorting or averaging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hearthlens.functions.formatting import format_amount
from hearthlens.functions.numbers import bedroom_floor_value, budget_ceiling_value, safe_ratio
from hearthlens.functions.ordering import ascending, descending
from hearthlens.operators.aggregates import conditional_share, frequency, grouped_mean
from hearthlens.operators.imputation import donor_ratio_table, impute_from_group_ratio
from hearthlens.operators.ranking import top_k
from hearthlens.settings import DEFAULT_COLUMNS, DEFAULT_PARAMS, Household, ReportParams, SalesColumns

_LONG_MAX = 2**63 - 1
_LONG_MIN = -(2**63)


def one_file(report):
    """Declare that a report's rows are bounded by its groups or by k, so it is written as one ordered file."""
    report.one_file = True
    return report


def numeric(df: DataFrame, name: str) -> Column:
    """The column as a number: text columns are read with ``try_cast`` to double."""
    if isinstance(df.schema[name].dataType, StringType):
        return F.col(name).try_cast("double")
    return F.col(name)


@one_file
def neighborhood_distribution(
    sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Rows per neighborhood, largest first."""
    return frequency(sales, columns.neighborhood, params.count_column)


@one_file
def neighborhood_avg_price(
    sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Mean price per neighborhood as whole-dollar text, dearest first (numeric order)."""
    n = columns.neighborhood
    means = grouped_mean(sales, [n], numeric(sales, columns.sale_price), "__mean")
    return means.orderBy(descending("__mean"), ascending(n)).select(
        n, format_amount(F.col("__mean"), params.price_decimals).alias(params.avg_price_column)
    )


def _kept(sales: DataFrame, kept: Sequence[str], price: str) -> list[str]:
    kept = list(kept)
    if not kept:
        raise ValueError("the list of columns to show must not be empty")
    missing = [c for c in dict.fromkeys([*kept, price]) if c not in sales.columns]
    if missing:
        raise ValueError(f"columns not in the sales table: {', '.join(missing)}")
    return kept


@one_file
def most_expensive_houses(
    sales: DataFrame,
    columns: SalesColumns = DEFAULT_COLUMNS,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """The k dearest rows (unpriced last), showing the kept columns; ties broken by those columns."""
    price = columns.sale_price
    kept = _kept(sales, params.kept_columns, price)
    order = [descending(numeric(sales, price))] + [ascending(c) for c in kept if c != price]
    return top_k(sales, order, params.most_expensive_k).select(*kept)


@one_file
def least_expensive_houses(
    sales: DataFrame,
    columns: SalesColumns = DEFAULT_COLUMNS,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """The k cheapest rows, unpriced first, showing the kept columns."""
    price = columns.sale_price
    kept = _kept(sales, params.kept_columns, price)
    order = [ascending(numeric(sales, price))] + [ascending(c) for c in kept if c != price]
    return top_k(sales, order, params.least_expensive_k).select(*kept)


@one_file
def big_garage_share(
    sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """One row: among houses rated strictly above the condition threshold, the fraction
    whose garage is strictly above the size threshold, as text with two decimals.

    The value is a fraction from 0 to 1. A NULL garage stays in the denominator; an
    empty population gives NULL.
    """
    share = conditional_share(
        sales,
        numeric(sales, columns.condition) > F.lit(params.condition_threshold),
        numeric(sales, columns.garage_area) > F.lit(params.garage_threshold),
        "__share",
    )
    return share.select(format_amount(F.col("__share"), params.share_decimals).alias(params.share_column))


def imputed_frontage(
    sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Only the rows whose frontage is the missing marker and whose lot configuration and
    shape have donors, with the frontage estimated as area / mean donor ratio."""
    groups = [columns.lot_config, columns.lot_shape]
    ratios = donor_ratio_table(
        sales,
        columns.frontage,
        columns.lot_area,
        groups,
        params.missing_frontage,
        donors_column=None,
        rated_column=None,
    )
    return impute_from_group_ratio(
        sales, ratios, columns.frontage, columns.lot_area, groups, params.missing_frontage
    )


@one_file
def price_per_area_trend(
    sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Mean of per-row price / lot area for each neighborhood and sale year, as whole-dollar
    text; neighborhoods ascending, years descending."""
    n, y = columns.neighborhood, columns.year_sold
    ratio = safe_ratio(numeric(sales, columns.sale_price), numeric(sales, columns.lot_area))
    means = grouped_mean(sales, [n, y], ratio, "__mean")
    return means.orderBy(ascending(n), descending(y)).select(
        n, y, format_amount(F.col("__mean"), params.price_decimals).alias(params.price_per_area_column)
    )


def suits_household(sales: DataFrame, columns: SalesColumns, household: Household) -> Column:
    """Row fits the household: enough bedrooms and garage places, price within budget plus margin.

    The price ceiling is computed with Python integers, so no budget overflows.
    A NULL in any compared column fails.
    """
    ceiling = budget_ceiling_value(household.budget, household.budget_margin_percent)
    ceiling = min(max(ceiling, _LONG_MIN), _LONG_MAX)
    return (
        (numeric(sales, columns.bedrooms) >= F.lit(bedroom_floor_value(household.family_size)))
        & (numeric(sales, columns.garage_cars) >= F.lit(household.cars))
        & (numeric(sales, columns.sale_price) <= F.lit(ceiling))
    )


@one_file
def neighborhood_recommendation(
    sales: DataFrame,
    columns: SalesColumns = DEFAULT_COLUMNS,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Per neighborhood, the rows that suit the household, largest count first."""
    suiting = sales.where(suits_household(sales, columns, params.household))
    return frequency(suiting, columns.neighborhood, params.count_column)


# The eight reports, keyed by output name, in the order they are written.
REPORTS = {
    "neighborhoodDistribution": neighborhood_distribution,
    "neighborhoodAvgPrice": neighborhood_avg_price,
    "mostExpensiveHouses": most_expensive_houses,
    "leastExpensiveHouses": least_expensive_houses,
    "goodPercentageBigGarage": big_garage_share,
    "imputedFrontages": imputed_frontage,
    "salePriceEvolution": price_per_area_trend,
    "neighborhoodRecommendation": neighborhood_recommendation,
}
