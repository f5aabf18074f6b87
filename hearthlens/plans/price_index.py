"""A monthly price index of houses, with the kind and place of the houses sold held constant.

Least squares explains the logarithm of the price by the neighborhood, the month of the sale and five
measures of the house. Neighborhoods are removed first: within each, every variable is taken relative
to its mean there. What is left has one variable per month and measure, so its matrix of products
stays small whatever the number of sales and neighborhoods.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.plans.curation import curated_sales
from hearthlens.session import stored
from hearthlens.settings import DEFAULT_COLUMNS, SalesColumns

_PRODUCTS = "a int, b int, product double"


def house_price_index(sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, living_area: str = "GrLivArea") -> DataFrame:
    """Per sale month, its number of sales and ``price_index``, which is 100 in the earliest month.

    Counts curated sales without problems whose price, month, neighborhood and measures are all known.
    The index is NULL where the sales don't determine how a month compares with the earliest, such as
    in a month whose neighborhoods sold nothing in any other.
    """
    place, year, month = columns.neighborhood, columns.year_sold, columns.month_sold
    logs = [columns.sale_price, columns.lot_area, living_area]
    measures = [*logs, columns.condition, columns.construction_year, columns.garage_cars]
    sound = curated_sales(sales, columns).where((F.size("problems") == 0) & (F.col(living_area) > 0)).dropna(subset=[place, year, month, *measures])
    used = stored(
        sound.select(place, year, month, *[(F.log(c) if c in logs else F.col(c).cast("double")).alias(f"z{i}") for i, c in enumerate(measures)]),
        "price_index_sales",
    )
    months = used.groupBy(year, month).agg(F.count(F.lit(1)).alias("sales")).orderBy(year, month).toPandas()
    schema = f"{year} int, {month} int, sales long, price_index double"
    if months.empty:
        return sales.sparkSession.createDataFrame([], schema)

    # Centred and scaled measures keep the sums of products exact enough.
    size = range(len(measures))
    mean_and_spread = used.agg(*[f(f"z{i}") for f in (F.avg, F.stddev_pop) for i in size]).first()
    scale = [mean_and_spread[len(measures) + i] or 1.0 for i in size]
    scale[0] = 1.0
    z = [(F.col(f"z{i}") - mean_and_spread[i]) / scale[i] for i in size]
    pairs = [(i, j) for i in size for j in size if i <= j]
    per_month = used.groupBy(place, year, month).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(z[i]).alias(f"s{i}") for i in size], *[F.sum(z[i] * z[j]).alias(f"p{i}_{j}") for i, j in pairs]
    )
    position = {when: len(measures) + k for k, when in enumerate(zip(months[year], months[month]))}

    def within_place(group: pd.DataFrame) -> pd.DataFrame:
        """Sums of products of all variables within one neighborhood, relative to its means."""
        at = np.array([*size, *(position[when] for when in zip(group[year], group[month]))])
        sums = group[[f"s{i}" for i in size]].to_numpy()
        n = group["n"].to_numpy(float)
        own = np.zeros((len(measures), len(measures)))
        for i, j in pairs:
            own[i, j] = own[j, i] = group[f"p{i}_{j}"].sum()
        products = np.block([[own, sums.T], [sums, np.diag(n)]])
        total = np.concatenate([sums.sum(axis=0), n])
        products -= np.outer(total, total) / n.sum()
        a, b = np.meshgrid(at, at, indexing="ij")
        return pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "product": products.ravel()})

    summed = per_month.groupBy(place).applyInPandas(within_place, _PRODUCTS).groupBy("a", "b").agg(F.sum("product").alias("product")).toPandas()
    matrix = np.zeros((len(measures) + len(months),) * 2)
    matrix[summed["a"], summed["b"]] = summed["product"]
    effects, known = _month_effects(matrix[1:, 1:], matrix[1:, 0], len(measures) - 1)
    index = [float(100 * np.exp(effect)) if sure else None for effect, sure in zip(effects, known)]
    rows = [(int(y), int(m), int(n), i) for y, m, n, i in zip(months[year], months[month], months["sales"], index)]
    return sales.sparkSession.createDataFrame(rows, schema)


def _month_effects(products: np.ndarray, with_price: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Each month's effect less that of the first month, and whether least squares determines it.

    The months are the variables from ``first`` on. A difference is undetermined if it changes along a
    direction in which the variables don't vary.
    """
    scale = np.sqrt(np.diag(products))
    scale[scale < 1e-9] = 1.0
    values, vectors = np.linalg.eigh(products / np.outer(scale, scale))
    free = values < 1e-10 * max(1.0, values.max())
    solution = vectors[:, ~free] @ ((vectors[:, ~free].T @ (with_price / scale)) / values[~free]) / scale
    directions = vectors[:, free] / scale[:, None]
    directions /= np.maximum(np.linalg.norm(directions, axis=0), 1e-300)
    moves = np.abs(directions[first:] - directions[first]).max(axis=1, initial=0.0)
    return solution[first:] - solution[first], moves < 1e-6
