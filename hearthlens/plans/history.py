"""Reports as they stood at earlier times, when later deliveries and corrections were still unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlens.functions.ordering import ascending
from hearthlens.plans.reports import numeric
from hearthlens.settings import DEFAULT_COLUMNS, SalesColumns

_MONEY = "decimal(28,6)"


def neighborhood_price_history_as_known(sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per month end and neighborhood, the sales known by then and their mean price.

    Of each sale, a month knows the version delivered last before the next month begins. Each
    version enters its neighborhood's totals in the month of its delivery and leaves them when a
    later month brings another. These changes are summed per month and neighborhood, then
    accumulated over the months, so no sale is copied into every month that knows it. Prices
    are added as exact decimals: what leaves a total equals what entered it.
    """
    n, sid, at = columns.neighborhood, columns.sale_id, columns.ingested_at
    month = F.trunc(F.to_date(at), "month")
    price = numeric(sales, columns.sale_price).cast(_MONEY)
    versions = sales.groupBy(sid, month.alias("month")).agg(F.max_by(F.struct(F.col(n).alias("n"), price.alias("price")), at).alias("known"))
    replaced = F.lead("month").over(Window.partitionBy(sid).orderBy("month"))
    spans = versions.select("known.n", "known.price", "month", replaced.alias("until"))

    enters = F.struct(F.col("month"), F.lit(1).alias("sign"))
    leaves = F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign"))
    steps = spans.select("n", "price", F.inline(F.array(enters, leaves))).where("month IS NOT NULL")
    changes = steps.groupBy("n", "month").agg(
        F.sum("sign").alias("sales"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.when(F.col("sign") > 0, F.col("price")).otherwise(-F.col("price"))).alias("total"),
    )

    by_month = Window.partitionBy("n").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_month = sales.select(F.trunc(F.to_date(F.max(at)), "month")).scalar()
    next_change = F.add_months(F.lead("month").over(by_month), -1)
    totals = changes.select(
        "n",
        F.sum("sales").over(so_far).alias("sales"),
        F.coalesce(F.sum("priced").over(so_far), F.lit(0)).alias("priced"),
        F.sum("total").over(so_far).cast("double").alias("total"),
        "month",
        F.coalesce(next_change, last_month).alias("until"),
    ).where("sales > 0")
    return totals.select(
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"), "n", "sales", "priced", "total"
    ).select(
        F.last_day("month").alias("month_end"),
        F.col("n").alias(n),
        "sales",
        F.when(F.col("priced") > 0, F.col("total") / F.col("priced")).alias("avg_price"),
    ).orderBy("month_end", ascending(n))
