"""Recommendations for many households at once.

A sale row suits a request when ``bedrooms >= max(1, family_size - 1)``,
``garage_cars >= nb_cars`` and ``price <= floor((100 + margin) * budget / 100)``.
Matching every request against every sale would be a join of all pairs; instead:

1. Sales are aggregated into *cells* ``(neighborhood, bedrooms, cars, price) -> rows``
   with partial aggregation, so a neighborhood holding a third of the rows costs one
   small partial row per map task.
2. Requests are reduced to distinct *signatures* ``(min bedrooms, min cars, ceiling)``.
   Their number is bounded by the parameter domains, not by the number of requests.
3. The two ``>=`` conditions become equi-join keys: a cell with ``x`` bedrooms and
   ``y`` cars satisfies every threshold pair ``(b, c)`` with ``b <= x`` and ``c <= y``,
   so it is spread over those pairs. Thresholds are first clamped into the observed
   range (a request asking for fewer cars than any house has is asking for "any"),
   so the spread is bounded by the small integer domains of bedrooms and cars.
4. The ``<=`` on price is an as-of lookup: per (neighborhood, bedroom class, car
   class), cells and signature probes are sorted by price in one window and a
   running sum gives every probe its count. Window partitions hold distinct prices
   plus signatures only.
5. Answers per signature are joined back to the requests on the signature, an
   equi-join that adaptive execution splits when one signature (the default
   household, say) is shared by a large share of the requests.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlens.functions.numbers import bedroom_floor, budget_ceiling
from hearthlens.functions.ordering import ascending, descending
from hearthlens.operators.ranking import top_k_per_group
from hearthlens.plans.delivered import SLICE_ROWS, delivered_best, delivered_counts
from hearthlens.plans.reports import numeric
from hearthlens.session import durable, stored
from hearthlens.settings import DEFAULT_COLUMNS, SalesColumns

#: Rows that one task gets to sort, about, when prices and requests are swept together.
SWEPT_ROWS = 500_000

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _request_terms(requests: DataFrame) -> DataFrame:
    """Valid requests with their three thresholds; requests with a NULL parameter suit nothing.

    The ceiling is computed exactly, then clamped to one step outside the 32-bit
    price range, which leaves every comparison with an integer price unchanged.
    """
    ceiling = budget_ceiling(F.col("budget"), F.col("budget_margin_percent"))
    clamped = F.least(F.greatest(ceiling, F.lit(_INT_MIN - 1)), F.lit(_INT_MAX)).cast("long")
    return requests.select(
        "request_id",
        F.col("requested_at"),
        bedroom_floor(F.col("family_size")).alias("__b"),
        F.col("nb_cars").cast("long").alias("__c"),
        clamped.alias("__p"),
    ).where(F.col("__b").isNotNull() & F.col("__c").isNotNull() & F.col("__p").isNotNull())


def _eligible(sales: DataFrame, columns: SalesColumns) -> DataFrame:
    """Sale rows that can suit some request: bedrooms, cars and price known, at least one bedroom."""
    return sales.select(
        F.col(columns.neighborhood).alias("__n"),
        numeric(sales, columns.bedrooms).cast("long").alias("__x"),
        numeric(sales, columns.garage_cars).cast("long").alias("__y"),
        numeric(sales, columns.sale_price).cast("long").alias("__price"),
        *[F.col(c) for c in (columns.sale_id, columns.ingested_at, columns.sale_price) if c in sales.columns],
    ).where(
        F.col("__x").isNotNull() & F.col("__y").isNotNull() & F.col("__price").isNotNull() & (F.col("__x") >= 1)
    )


def _range(lo: Column, hi: Column) -> Column:
    """The integers lo..hi, empty when hi < lo."""
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))


@dataclass(frozen=True)
class _Bounds:
    """Threshold ranges that bound the spread of a sale row over (bedroom, car) classes."""

    max_bedrooms: int  # highest bedroom threshold a request uses and a sale meets
    min_cars: int  # lowest car threshold that can matter: nothing below the fewest cars seen
    max_cars: int  # highest car threshold a request uses and a sale meets

    def clamp(self, terms: DataFrame) -> DataFrame:
        """Requests that can match, with their car threshold raised to the fewest cars seen,
        which selects exactly the same rows (every known car count is at least that)."""
        reachable = (F.col("__b") <= self.max_bedrooms) & (F.col("__c") <= self.max_cars)
        return terms.where(reachable).withColumn("__c", F.greatest(F.col("__c"), F.lit(self.min_cars)))

    def spread(self, rows: DataFrame) -> DataFrame:
        """Copies of each row for every class (``__b``, ``__c``) whose thresholds it meets."""
        beds = _range(F.lit(1).cast("long"), F.least(F.col("__x"), F.lit(self.max_bedrooms).cast("long")))
        cars = _range(F.lit(self.min_cars).cast("long"), F.least(F.col("__y"), F.lit(self.max_cars).cast("long")))
        return rows.withColumn("__b", F.explode(beds)).withColumn("__c", F.explode(cars))


def _bounds(rows: DataFrame, terms: DataFrame) -> _Bounds | None:
    """Two one-row aggregates, read on the driver as six integers; None if nothing can match."""
    seen = rows.agg(F.min("__y"), F.max("__y"), F.max("__x")).first()
    req = terms.agg(F.max("__b"), F.min("__c"), F.max("__c")).first()
    if seen[0] is None or req[0] is None or req[1] > seen[1]:
        return None
    min_cars = max(int(req[1]), int(seen[0]))
    max_cars = max(min(int(req[2]), int(seen[1])), min_cars)
    return _Bounds(max_bedrooms=min(int(req[0]), int(seen[2])), min_cars=min_cars, max_cars=max_cars)


def signature_counts(rows: DataFrame, clamped: DataFrame, bounds: _Bounds) -> DataFrame:
    """Per request signature ``(__b, __c, __p)`` and neighborhood ``__n``, the suiting rows.

    ``rows`` are eligible sale rows, ``clamped`` the requests after :meth:`_Bounds.clamp`.
    Every signature meets every neighborhood, in rows that take far less room sent than sorted. So they
    are counted first, and dealt to as many tasks as they need.
    """
    cells = rows.groupBy("__n", "__x", "__y", "__price").agg(F.count(F.lit(1)).alias("__rows"))
    classes = stored(bounds.spread(cells).groupBy("__n", "__b", "__c", "__price").agg(F.sum("__rows").alias("__rows")), "priced_classes")
    signatures = stored(clamped.select("__b", "__c", "__p").distinct(), "request_signatures")
    present = classes.select("__n", "__b", "__c").distinct()
    per_class = present.groupBy("__b", "__c").agg(F.count(F.lit(1)).alias("__places"))
    asked = signatures.groupBy("__b", "__c").agg(F.count(F.lit(1)).alias("__asked")).join(per_class, ["__b", "__c"])
    swept_rows = classes.count() + (asked.agg(F.sum(F.col("__asked") * F.col("__places"))).first()[0] or 0)
    probes = signatures.join(present, on=["__b", "__c"]).select(
        "__n", "__b", "__c", F.col("__p").alias("__key"), F.lit(1).alias("__probe"), F.lit(0).cast("long").alias("__rows")
    )
    points = classes.select("__n", "__b", "__c", F.col("__price").alias("__key"), F.lit(0).alias("__probe"), "__rows")
    # Within a key, cells (probe 0) sort before probes (probe 1): a price equal to the ceiling counts.
    running = Window.partitionBy("__n", "__b", "__c").orderBy("__key", "__probe").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dealt = points.unionByName(probes).repartition(-(-swept_rows // SWEPT_ROWS) or 1, "__n", "__b", "__c")
    swept = dealt.withColumn("__count", F.sum("__rows").over(running))
    return swept.where((F.col("__probe") == 1) & (F.col("__count") > 0)).select(
        "__b", "__c", F.col("__key").alias("__p"), "__n", F.col("__count").alias("count")
    )


def _prepare(sales: DataFrame, requests: DataFrame, columns: SalesColumns):
    rows = _eligible(sales, columns)
    terms = _request_terms(requests)
    bounds = _bounds(rows, terms)
    return rows, terms, bounds


def _empty(spark_df: DataFrame, schema: str) -> DataFrame:
    return spark_df.sparkSession.createDataFrame([], schema)


def household_recommendations(
    sales: DataFrame, requests: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """For every request, the suiting sale rows per neighborhood (neighborhoods with none absent)."""
    rows, terms, bounds = _prepare(sales, requests, columns)
    if bounds is None:
        return _empty(sales, f"request_id bigint, {columns.neighborhood} string, count bigint")
    clamped = bounds.clamp(terms)
    answers = signature_counts(rows, clamped, bounds)
    return clamped.join(answers, on=["__b", "__c", "__p"]).select(
        "request_id", F.col("__n").alias(columns.neighborhood), "count"
    )


def household_top_neighborhood(
    sales: DataFrame, requests: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """For every request with a suiting row, the neighborhood with the most (ties: lowest name, NULL first)."""
    rows, terms, bounds = _prepare(sales, requests, columns)
    if bounds is None:
        return _empty(sales, f"request_id bigint, {columns.neighborhood} string, count bigint")
    clamped = bounds.clamp(terms)
    answers = signature_counts(rows, clamped, bounds)
    best = top_k_per_group(answers, ["__b", "__c", "__p"], [descending("count"), ascending("__n")], 1)
    return clamped.join(best, on=["__b", "__c", "__p"]).select(
        "request_id", F.col("__n").alias(columns.neighborhood), "count"
    )


def household_cheapest_matches(
    sales: DataFrame, requests: DataFrame, k: int = 3, columns: SalesColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """For every request, its k cheapest suiting rows (ties by id, then delivery time), ranked 1..k.

    The ceiling only cuts a price-ordered list, so the k cheapest rows of a request
    are the k cheapest rows of its (bedrooms, cars) class that fit under its ceiling.
    Those class lists are built from the k cheapest rows of every exact (bedrooms,
    cars) pair, so only a handful of rows per pair is ever spread or joined.
    """
    sid, t = columns.sale_id, columns.ingested_at
    order = [ascending("__price"), ascending(sid), ascending(t)]
    rows, terms, bounds = _prepare(sales, requests, columns)
    if bounds is None:
        return _empty(
            sales, f"request_id bigint, rank int, {sid} bigint, {columns.neighborhood} string, {columns.sale_price} int"
        )
    clamped = bounds.clamp(terms)
    per_pair = top_k_per_group(rows, ["__x", "__y"], order, k).drop("rank")
    per_class = stored(top_k_per_group(bounds.spread(per_pair), ["__b", "__c"], order, k), "cheapest_per_class")
    matched = clamped.join(per_class, on=["__b", "__c"]).where(F.col("__price") <= F.col("__p"))
    return matched.select(
        "request_id",
        F.col("rank").cast("int").alias("rank"),
        sid,
        F.col("__n").alias(columns.neighborhood),
        columns.sale_price,
    )


def household_recommendations_as_of(
    sales: DataFrame,
    requests: DataFrame,
    columns: SalesColumns = DEFAULT_COLUMNS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """For every request, the suiting rows per neighborhood among those delivered by the
    time the request was made (``ingested_at <= requested_at``).

    ``slice_rows`` is how many sale rows and requests one slice of time holds; see
    :func:`hearthlens.plans.delivered.delivered_counts`.
    """
    rows, asked, bounds = _by_time(sales, requests, columns)
    if bounds is None:
        return _empty(sales, f"request_id bigint, {columns.neighborhood} string, count bigint")
    return delivered_counts(rows, asked, slice_rows).withColumnRenamed("place", columns.neighborhood)


def _by_time(sales: DataFrame, requests: DataFrame, columns: SalesColumns) -> tuple[DataFrame, DataFrame | None, _Bounds | None]:
    """Sale rows and requests as :mod:`hearthlens.plans.delivered` takes them."""
    rows, terms, bounds = _prepare(sales, requests, columns)
    delivered = rows.withColumnsRenamed({"__n": "place", "__x": "beds", "__y": "cars", "__price": "price", columns.ingested_at: "time"})
    asked = bounds and bounds.clamp(terms).withColumnsRenamed({"__b": "beds", "__c": "cars", "__p": "price", "requested_at": "time"})
    return delivered, asked, bounds


def recommendation_backtest(
    sales: DataFrame, requests: DataFrame, days: int = 365, columns: SalesColumns = DEFAULT_COLUMNS, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Whether the neighborhood advised to each household still had the most suitable houses afterwards.

    ``advised`` has the most suiting rows delivered by the time of the request (ties: lowest name,
    NULL first). ``advised_later`` and ``best_later`` count the suiting rows delivered within ``days``
    after it, there and in the best neighborhood; ``held`` tells whether they are equal. Requests
    without a suiting row before or after are left out.
    """
    rows, asked, bounds = _by_time(sales, requests, columns)
    if bounds is None:
        return _empty(sales, "request_id bigint, advised string, advised_later bigint, best_later bigint, held boolean")
    best = delivered_best(rows, asked, timedelta(days=days), slice_rows).where("before > 0 AND best_later > 0")
    return best.select(
        "request_id",
        F.col("place").alias("advised"),
        F.col("later").alias("advised_later"),
        "best_later",
        (F.col("later") == F.col("best_later")).alias("held"),
    )


def neighborhood_demand(sales: DataFrame, requests: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per neighborhood, its sale rows, the households they suit and the demand on them.

    Every request that some row suits brings one unit of demand, spread evenly over all rows suiting
    it. Requests with equal terms are counted before anything is joined.
    """
    n = columns.neighborhood
    none = F.lit(0).cast("long")
    parts = sales.groupBy(n).agg(F.count(F.lit(1)).alias("sales")).select(n, "sales", none.alias("households"), F.lit(0.0).alias("demand"))
    rows, terms, bounds = _prepare(sales, requests, columns)
    if bounds is not None:
        terms_of = ["__b", "__c", "__p"]
        clamped = bounds.clamp(terms)
        answers = durable(signature_counts(rows, clamped, bounds))
        asking = clamped.groupBy(*terms_of).agg(F.count(F.lit(1)).alias("__requests"))
        totals = answers.groupBy(*terms_of).agg(F.sum("count").alias("__total")).join(asking, terms_of)
        wanted = answers.join(totals, terms_of).groupBy(F.col("__n").alias(n)).agg(
            F.sum("__requests").alias("households"),
            F.sum(F.col("__requests") * F.col("count") / F.col("__total")).alias("demand"),
        )
        parts = parts.unionByName(wanted.select(n, none.alias("sales"), "households", "demand"))
    measured = parts.groupBy(n).agg(*[F.sum(c).alias(c) for c in ("sales", "households", "demand")])
    return measured.withColumn("demand_per_sale", F.col("demand") / F.col("sales"))
