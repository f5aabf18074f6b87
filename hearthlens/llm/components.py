"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """For the nodes of ``edges`` (a, b), the smallest node reachable: (node, component).

    Alternates two steps until nothing changes. Each node links its larger neighbours to the
    smallest node it knows; then each node links its smaller neighbours and itself to the smallest.
    Every component shrinks to a star around its smallest node in a number of steps that grows
    with the logarithm of its size. Minima are pre-aggregated, so a node with very many
    neighbours isn't gathered in one task. Every step is stored in the shared folder.
    """
    links = staged(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = _summary(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = staged(large.distinct(), "links")
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        to_low = [F.struct(F.col(end).alias("a"), F.col("low").alias("b")) for end in ("a", "b")]
        small = large.join(smallest, "a").select(F.explode(F.array(*to_low)).alias("link"))
        links = staged(small.select("link.*").filter("a <> b").distinct(), "links")
        before, seen = seen, _summary(links)
        if seen == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
