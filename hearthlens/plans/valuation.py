"""What a house is worth: by comparable earlier sales, and by a model learned from earlier years."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlens.functions.numbers import safe_ratio
from hearthlens.operators.latest import latest_per_key
from hearthlens.operators.ranking import top_k_per_group
from hearthlens.plans.reports import numeric
from hearthlens.session import stored
from hearthlens.settings import DEFAULT_COLUMNS, SalesColumns

#: Sales whose offers one task gets, about. It copies each for every month that the offer is for, and sorts the copies.
OFFERING_SALES = 25_000


def _middle(values: Column) -> Column:
    """The median of a sorted array, NULL if it is empty."""
    size = F.size(values)
    low = F.try_element_at(values, F.floor((size + 1) / 2).cast("int"))
    high = F.try_element_at(values, F.floor((size + 2) / 2).cast("int"))
    return F.when(size > 0, (low.cast("double") + high.cast("double")) / 2)


def comparable_sales_valuation(
    sales: DataFrame, k: int = 5, months: int = 12, living_area: str = "GrLivArea", columns: SalesColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Each sale's price beside the median price of its ``k`` most similar recent sales.

    Comparables have the same neighborhood and dwelling type, a price, and were sold 1 to
    ``months`` months earlier; the nearest in living area count, ties going to the later month,
    then to the lower id. A sale without comparables has no estimate.

    Sales are not paired with each other. Sales of one place, month and area share their
    comparables, so these are found once per such cell: a cell offers its best ``k`` sales to
    each following month, until ``k`` better ones of the same area stand there. Within a month, a
    window over the ascending areas looks at the nearest offers on either side. So it holds at most
    ``k`` offers per distinct area, however many sales there are.

    Offers are dealt by place, type and ``span``, a run of ``months`` months. The months that an offer is for lie in
    two spans at most, so it is sent twice at most, and copied for each month only where it arrives.
    """
    latest = stored(
        latest_per_key(
            sales.select(
                F.col(columns.sale_id).alias("id"),
                F.col(columns.ingested_at).alias("at"),
                F.col(columns.sale_price).alias("price"),
                F.col(columns.neighborhood).alias("place"),
                F.col(columns.dwelling_type).alias("type"),
                (numeric(sales, columns.year_sold).cast("long") * 12 + numeric(sales, columns.month_sold)).cast("int").alias("month"),
                F.col(living_area).alias("area"),
            ),
            "id",
            "at",
        ).drop("at"),
        "latest_sales",
    )
    cell = ["place", "type", "month", "area"]
    complete = latest.dropna(subset=cell)

    best_of_cell = top_k_per_group(complete.where("price IS NOT NULL"), cell, [F.col("id").asc()], k)

    def span(month: Column) -> Column:
        return F.floor(month / months).cast("int")

    first, last = F.col("month") + 1, F.col("month") + months
    offers = best_of_cell.select(
        "place",
        "type",
        F.explode(F.sequence(span(first), span(last))).alias("span"),
        "month",
        "area",
        F.struct((-F.col("month")).alias("recent"), "id", "area", "price").alias("offer"),
        F.lit(False).alias("asked"),
    )
    asked = complete.select(
        "place", "type", span(F.col("month")).alias("span"), "month", "area", F.lit(None).cast(offers.schema["offer"].dataType).alias("offer"), F.lit(True).alias("asked")
    )
    # The k-th better offer of the same area is later, or has a lower id in the same month.
    better = F.lead("month", k).over(Window.partitionBy("place", "type", "span", "asked", "area").orderBy(F.col("offer").desc()))
    since = F.greatest(first, F.col("span") * months)
    offered_to = F.when(since <= F.col("until"), F.sequence(since, F.col("until")))
    by_month = (
        offers.unionByName(asked.distinct())
        .repartition(latest.count() // OFFERING_SALES + 1, "place", "type", "span")
        .withColumn("until", F.least(last, F.col("span") * months + (months - 1), better))
        .withColumn("month", F.explode(F.when(F.col("asked"), F.array("month")).otherwise(offered_to)))
    )
    # The best offer of an area comes last, just before the sale that asks. So the k offers before that are the best ones.
    # Those after it begin with the worst of their area: the k best are among 2k - 1, since an area has at most k.
    by_area = Window.partitionBy("place", "type", "span", "month").orderBy("area", F.col("offer").desc())
    before = [F.expr(f"lag(offer, {i}) IGNORE NULLS").over(by_area) for i in range(1, k + 1)]
    after = [F.expr(f"lead(offer, {i}) IGNORE NULLS").over(by_area) for i in range(1, 2 * k)]
    ranked = F.array_sort(
        F.transform(
            "nearby",
            lambda o: F.struct(F.abs(o["area"] - F.col("area")).alias("gap"), o["recent"].alias("recent"), o["id"].alias("id"), o["price"].alias("price")),
        )
    )
    valued = (
        by_month.withColumn("nearby", F.array_compact(F.array(*before, *after)))
        .where("asked AND size(nearby) > 0")
        .select(*cell, F.array_sort(F.slice(ranked, 1, k)["price"]).alias("prices"))
        .select(*cell, F.size("prices").alias("comparables"), _middle(F.col("prices")).alias("estimate"))
    )
    return latest.join(valued, cell, "left").select(
        F.col("id").alias(columns.sale_id),
        F.col("price").alias(columns.sale_price),
        F.coalesce("comparables", F.lit(0)).alias("comparables"),
        "estimate",
        safe_ratio(F.col("price"), F.col("estimate")).alias("price_ratio"),
    )


def sale_price_model(
    sales: DataFrame, living_area: str = "GrLivArea", prior_sales: int = 20, columns: SalesColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Predicted prices of the latest year's sales, learned from those of earlier years.

    A linear model of the price's logarithm over the neighborhood's price level, the living
    area's logarithm, the condition and the garage places. The price level is the mean
    logarithm of earlier prices, drawn towards the overall mean as if by ``prior_sales`` more
    sales, which also serves names never seen before. An unknown attribute counts as average.
    Predictions stay within the range of prices learned from. Without earlier priced sales
    there is nothing to learn from and the result is empty.
    """
    n = columns.neighborhood
    area = numeric(sales, living_area)
    latest = stored(
        latest_per_key(
            sales.select(
                columns.sale_id,
                columns.ingested_at,
                columns.sale_price,
                n,
                F.col(columns.year_sold).alias("year"),
                F.when(area > 0, F.ln(area)).alias("area"),
                numeric(sales, columns.condition).cast("double").alias("condition"),
                numeric(sales, columns.garage_cars).cast("double").alias("cars"),
            ),
            columns.sale_id,
            columns.ingested_at,
        ).drop(columns.ingested_at),
        "latest_sales",
    )
    target_year = latest.select(F.max("year")).first()[0]
    price = numeric(latest, columns.sale_price)
    earlier = latest.where((F.col("year") < F.lit(target_year)) & (price > 0)).withColumn("label", F.ln(price))
    attributes = ["area", "condition", "cars"]
    overall = earlier.agg(
        F.avg("label").alias("level"), F.min("label").alias("low"), F.max("label").alias("high"), *[F.avg(a).alias(a) for a in attributes]
    ).first()
    asked = latest.where(F.col("year") == F.lit(target_year))
    if overall["level"] is None:
        return asked.where("false").select(columns.sale_id, columns.sale_price, F.lit(0.0).alias("predicted_price"))

    level = (F.sum("label") + F.lit(prior_sales * overall["level"])) / (F.count("label") + prior_sales)
    levels = stored(earlier.where(F.col(n).isNotNull()).groupBy(n).agg(level.alias("level")), "neighborhood_levels")

    def features(rows: DataFrame) -> DataFrame:
        filled = rows.join(levels, n, "left").fillna({name: overall[name] or 0.0 for name in ["level", *attributes]})
        return VectorAssembler(inputCols=["level", *attributes], outputCol="features").transform(filled)

    model = LinearRegression(solver="normal", regParam=1e-6).fit(features(earlier))
    parts = vector_to_array("features")
    predicted = sum((parts[i] * float(w) for i, w in enumerate(model.coefficients)), F.lit(float(model.intercept)))
    within = F.least(F.greatest(predicted, F.lit(overall["low"])), F.lit(overall["high"]))
    return features(asked).select(columns.sale_id, columns.sale_price, F.exp(within).alias("predicted_price"))
