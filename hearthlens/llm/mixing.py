"""Mixing the sources of a corpus to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlens.llm.staging import running_sum, staged

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """How often each document of ``docs`` (doc_id, source, text) goes into the mix.

    Sources in code point order, NULL last, take ``weights`` in turn. The mix holds
    ``budget_share`` of all words; a document is used at most ``max_repeats`` times.

    Weighted fair queueing: within its source, a shuffled document is finished at the virtual time
    (words of the source up to it) / weight, and once more for each repeat, a whole source later.
    Half of its own words count, so a share ends at the nearer side of its last document. All
    copies are sorted by that time and the mix ends where the budget is used up. A source that runs out leaves its share to the others in proportion to weight.

    Returns one row per row of ``docs``: doc_id, source, size (its words; 0 for NULL), source_size,
    target (words due to its source), copies and taken (size times copies). Which documents are
    taken depends on ``seed`` and the doc_ids alone. Documents without words are never taken. An
    empty table gives an empty result. Other columns are ignored.
    """
    sizes = staged(
        docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")),
        "sizes",
    )
    sources = staged(_targets(sizes, weights, budget_share, max_repeats), "sources")
    queued = sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    shuffled = queued.drop("_source").withColumn("_turn", F.xxhash64(F.lit(seed), "doc_id"))
    placed = staged(running_sum(shuffled, ["_place", "_turn", "doc_id", "size"], "size", "_reached"), "placed")

    def finish(repeat: Column) -> Column:
        words = F.col("_reached") - F.col("size") / 2 - F.col("_words_before") + repeat * F.col("source_size")
        return words / F.col("_weight")

    copies = placed.filter("size > 0").select(
        "_place", "doc_id", "size", "_reached", F.explode(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), finish)).alias("finish")
    )
    budget = F.lit(budget_share) * F.col("_all")
    last = (
        running_sum(copies, ["finish", "_place", "_reached"], "size", "_used")
        .filter(F.col("_used") <= F.lit((sources.agg(F.sum("source_size").alias("_all")).select(budget).first()[0]) or 0))
        .agg(F.max("finish"))
        .first()[0]
    )
    taken = F.lit(0)
    for repeat in range(max_repeats):
        taken = taken + F.coalesce((finish(F.lit(repeat)) <= F.lit(last)).cast("int"), F.lit(0))
    return placed.withColumn("copies", F.when(F.col("size") > 0, taken).otherwise(0)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def _targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, max_repeats: int) -> DataFrame:
    """One row per source: its words, weight, place in the order and target in the mix.

    Sources fill up in the order of (most words they can give) / weight. Once those before a
    source are full, the rest of the budget is shared by weight among it and those after it; the
    first source that this share does not fill sets the level for all later ones.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.array(*[F.lit(float(w)) for w in weights])
    named = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_place", F.row_number().over(order))
        .withColumn("_words_before", F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        .withColumn("_weight", F.get(turns, (F.col("_place") - 1) % len(weights)))
        .withColumn("_most", F.col("source_size") * F.lit(float(max_repeats)))
    )
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), "_place")
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(budget_share)
    level = (budget - (F.sum("_most").over(filling) - F.col("_most"))) / (
        F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    levels = named.withColumn("_level", level).withColumn(
        "_level", F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))
    )
    return levels.withColumn(
        "target", F.least("_most", F.coalesce(F.max("_level").over(everything) * F.col("_weight"), F.col("_most")))
    ).drop("_most", "_level")


def draw_mix(docs: DataFrame, max_repeats: int = 3, seed: int = 42, **settings) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix_sources` takes them, all columns unchanged.

    Within a source, finishing times rise with the shuffled order, so what the mix takes once, twice
    or more often is a beginning of that order. One row per source says where each ends, and every
    document is placed by its own doc_id: texts are never shuffled. Rows of a source that repeat a
    doc_id are taken equally often, as long as they have words.
    """

    def turn(doc_id: str) -> Column:
        return F.struct(F.xxhash64(F.lit(seed), doc_id).alias("turn"), F.col(doc_id).alias("doc_id"))

    mixed = mix_sources(docs, max_repeats=max_repeats, seed=seed, **settings).filter("copies > 0")
    ends = [F.max(F.when(F.col("copies") > repeat, turn("doc_id"))) for repeat in range(max_repeats)]
    sources = staged(mixed.groupBy("source").agg(F.array(*ends).alias("ends")), "ends")
    copies = F.size(F.filter("ends.ends", lambda end: turn("docs.doc_id") <= end))
    return (
        docs.alias("docs")
        .join(sources.alias("ends"), F.col("docs.source").eqNullSafe(F.col("ends.source")))
        .filter(F.col("docs.text").rlike(WORD))
        .select(F.explode(F.array_repeat(F.struct("docs.*"), copies)).alias("row"))
        .select("row.*")
    )
