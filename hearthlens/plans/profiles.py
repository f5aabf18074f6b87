"""Neighborhood profiles beyond the eight reports: sample sizes, price summaries,
per-neighborhood shares and rankings, year-on-year change, a budget ladder and
approximate statistics.

Neighborhoods are always grouped on their exact stored text, with NULL as a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlens.functions.numbers import bedroom_floor_value, budget_ceiling_value, safe_ratio
from hearthlens.functions.ordering import ascending, descending
from hearthlens.operators.ranking import top_k_per_group
from hearthlens.plans.reports import numeric
from hearthlens.settings import DEFAULT_COLUMNS, DEFAULT_PARAMS, Household, ReportParams, SalesColumns

# Budgets of the default recommendation ladder, in dollars.
DEFAULT_BUDGET_LADDER: tuple[int, ...] = (100_000, 150_000, 170_000, 200_000, 250_000, 300_000, 400_000, 500_000)


def neighborhood_year_distribution(sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows per (neighborhood, sale year), and how many of them have a price per lot area."""
    n, y = columns.neighborhood, columns.year_sold
    area = numeric(sales, columns.lot_area)
    has_ratio = numeric(sales, columns.sale_price).isNotNull() & area.isNotNull() & (area != 0)
    counted = sales.groupBy(n, y).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.coalesce(has_ratio, F.lit(False))).alias("priced_with_area"),
    )
    return counted.orderBy(ascending(n), descending(y))


def neighborhood_price_summary(sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One pass per neighborhood: rows, priced rows, mean, least and greatest price."""
    n = columns.neighborhood
    price = numeric(sales, columns.sale_price)
    return sales.groupBy(n).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(price).alias("priced"),
        F.avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def big_garage_share_by_neighborhood(
    sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per neighborhood with well-rated houses: how many, how many with a big garage, and the fraction."""
    rated = sales.where(numeric(sales, columns.condition) > F.lit(params.condition_threshold))
    big = numeric(sales, columns.garage_area) > F.lit(params.garage_threshold)
    counted = rated.groupBy(columns.neighborhood).agg(
        F.count(F.lit(1)).alias("rated"),
        F.count_if(F.coalesce(big, F.lit(False))).alias("big_garage"),
    )
    return counted.withColumn("share", safe_ratio(F.col("big_garage"), F.col("rated")))


def most_expensive_per_neighborhood(
    sales: DataFrame, k: int = 3, columns: SalesColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """The k dearest priced rows of each neighborhood, ranked 1..k (ties by id, then delivery time)."""
    price = numeric(sales, columns.sale_price)
    priced = sales.where(price.isNotNull())
    ranked = top_k_per_group(
        priced,
        [columns.neighborhood],
        [descending(price), ascending(columns.sale_id), ascending(columns.ingested_at)],
        k,
    )
    return ranked.select(
        columns.neighborhood,
        F.col("rank").cast("int").alias("rank"),
        columns.sale_id,
        columns.sale_price,
        columns.ingested_at,
    )


def price_per_area_trend_yoy(sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Mean price per square foot of lot by neighborhood and year, with the previous calendar
    year's value and the relative change. The window runs over the aggregated pairs only."""
    n, y = columns.neighborhood, columns.year_sold
    ratio = safe_ratio(numeric(sales, columns.sale_price), numeric(sales, columns.lot_area))
    means = sales.groupBy(n, y).agg(F.avg(ratio).alias("avg_price_per_sqft"))
    by_year = Window.partitionBy(n).orderBy(ascending(y))
    prev_year = F.lag(y).over(by_year)
    prev_avg = F.lag("avg_price_per_sqft").over(by_year)
    with_prev = means.withColumn(
        "prev_avg", F.when(prev_year.isNotNull() & (prev_year == F.col(y) - 1), prev_avg)
    )
    return with_prev.withColumn(
        "change", F.try_divide(F.col("avg_price_per_sqft"), F.col("prev_avg")) - F.lit(1.0)
    ).select(n, y, "avg_price_per_sqft", "prev_avg", "change")


def recommendation_budget_curve(
    sales: DataFrame,
    budgets: Sequence[int] = DEFAULT_BUDGET_LADDER,
    household: Household = Household(),
    columns: SalesColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Suiting rows per (budget, neighborhood) for a ladder of budgets.

    Each row is tagged once with the lowest rung whose price ceiling it fits, then
    counted per (neighborhood, rung) with partial aggregation; the counts are
    accumulated up the ladder on that small aggregate. The sales table is scanned
    once whatever the number of rungs.
    """
    ladder = sorted(set(int(b) for b in budgets))
    if not ladder:
        raise ValueError("at least one budget is needed")
    ceilings = [budget_ceiling_value(b, household.budget_margin_percent) for b in ladder]
    price = numeric(sales, columns.sale_price)
    rung = F.lit(None).cast("int")
    for i in reversed(range(len(ladder))):
        rung = F.when(price <= F.lit(ceilings[i]), F.lit(i)).otherwise(rung)
    basic = (numeric(sales, columns.bedrooms) >= F.lit(bedroom_floor_value(household.family_size))) & (
        numeric(sales, columns.garage_cars) >= F.lit(household.cars)
    )
    n = columns.neighborhood
    first = (
        sales.where(basic)
        .select(n, rung.alias("__rung"))
        .where(F.col("__rung").isNotNull())
        .groupBy(n, "__rung")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    budget_array = F.array(*[F.lit(b).cast("long") for b in ladder])
    # A row first fitting rung i also fits every later rung: spread each small count upward.
    spread = first.select(
        n,
        "__n",
        F.explode(F.slice(budget_array, F.col("__rung") + 1, F.lit(len(ladder)))).alias("budget"),
    )
    curve = spread.groupBy("budget", n).agg(F.sum("__n").alias("count"))
    return curve.orderBy(ascending("budget"), descending("count"), ascending(n))


def approx_median_price_by_neighborhood(
    sales: DataFrame, accuracy: int = 10_000, columns: SalesColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Per neighborhood, the priced-row count and a median price from a mergeable quantile sketch.

    The result is a price actually present whose rank is within ``n / accuracy`` of
    the median rank; groups smaller than the sketch buffer are exact.
    """
    price = numeric(sales, columns.sale_price)
    priced = sales.where(price.isNotNull())
    return priced.groupBy(columns.neighborhood).agg(
        F.count(F.lit(1)).alias("priced"),
        F.percentile_approx(price, 0.5, accuracy).alias("approx_median"),
    )


def approx_distinct_sales_by_neighborhood(
    sales: DataFrame, relative_sd: float = 0.01, columns: SalesColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Per neighborhood, exact rows and a HyperLogLog++ estimate of distinct sale ids."""
    return sales.groupBy(columns.neighborhood).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(columns.sale_id, relative_sd).alias("distinct_ids"),
    )


def neighborhood_name_variants(sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """How much spelling variants split the neighborhoods.

    Names are folded by trimming surrounding spaces and comparing under the
    ``UNICODE_CI`` collation, which ignores case and treats composed and decomposed
    accents alike. Per folded name: the most common raw spelling (ties to the lowest
    by code point), the number of distinct raw spellings, all rows, and the rows
    under another spelling. Rows are first counted per raw spelling, so only that
    small table is folded. NULL names form their own group.
    """
    n = columns.neighborhood
    spellings = sales.groupBy(n).agg(F.count(F.lit(1)).alias("__rows"))
    folded = spellings.withColumn("__key", F.collate(F.trim(F.col(n)), "UNICODE_CI"))
    grouped = folded.groupBy("__key").agg(
        F.min_by(F.col(n), F.struct(-F.col("__rows"), F.col(n))).alias(n),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("__rows").alias("rows"),
        F.max("__rows").alias("__top"),
    )
    return grouped.select(
        n,
        "spellings",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("__top")).cast("long").alias("variant_rows"),
    ).orderBy(descending("rows"), ascending(n))


def delivery_lag_profile(
    sales: DataFrame, late_days: int = 200, accuracy: int = 10_000, columns: SalesColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """How long sale rows take to be delivered, per sale year and month.

    The lag of a row is the number of days from the first day of its sale month to
    its delivery (``ingested_at``); rows without a valid sale year and month have no
    lag. Per (year, month): all rows, rows with a lag, an approximate median lag (a
    lag actually present, rank within n / accuracy of the median) and the rows
    delivered ``late_days`` or more after the month began. It shows how far back a
    stream must keep accepting late rows.
    """
    y, m = columns.year_sold, columns.month_sold
    month_start = F.try_make_timestamp_ntz(F.col(y), F.col(m), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    valid = month_start.isNotNull()
    lag = F.when(valid, F.datediff(F.col(columns.ingested_at), month_start))
    with_lag = sales.select(y, m, lag.alias("__lag"))
    return (
        with_lag.groupBy(y, m)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("__lag").alias("with_lag"),
            F.percentile_approx("__lag", 0.5, accuracy).alias("median_lag_days"),
            F.count_if(F.col("__lag") >= late_days).alias("late_rows"),
        )
        .orderBy(ascending(y), ascending(m))
    )


def sales_corrections(sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Sale ids delivered at more than one time, and how their price moved.

    Rows sharing an id and a delivery time are copies of one delivery; a later
    delivery of the same id is a correction. Per id with two or more distinct
    delivery times: how many there are, the first and latest delivery times, the
    price in the first and in the latest delivery, and the change between them
    (NULL when either price is NULL). Plain aggregates with partial combining, so an
    id with a huge number of copies never lands whole in one task.
    """
    sid, t, price = columns.sale_id, columns.ingested_at, columns.sale_price
    per_id = sales.groupBy(sid).agg(
        F.count_distinct(t).alias("deliveries"),
        F.min(t).alias("first_at"),
        F.max(t).alias("latest_at"),
        F.min_by(F.col(price), F.col(t)).alias("first_price"),
        F.max_by(F.col(price), F.col(t)).alias("latest_price"),
    )
    return per_id.where(F.col("deliveries") > 1).select(
        sid,
        "deliveries",
        "first_at",
        "latest_at",
        "first_price",
        "latest_price",
        (F.col("latest_price") - F.col("first_price")).alias("price_change"),
    )
