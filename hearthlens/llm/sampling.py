"""Bounded samples to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, label: str, most: int) -> tuple[DataFrame, dict]:
    """About ``most`` rows of each value of ``label`` at most, chosen by a hash of doc_id.

    A value with fewer rows keeps them all. NULL labels are left out. The same ids are chosen
    each time. Also returns how many rows each value has in all.
    """
    counts = dict(map(tuple, rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()))
    position = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (position < min(1.0, most / count)))
    return rows.filter(chosen), counts


def sampled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[DataFrame, dict]:
    """The documents of a :func:`bounded_sample` of ``labels`` (doc_id, ``label``), with their label as ``label``.

    Also returns how many labelled rows each chosen one stands for, by label. A frequent label is
    sampled more thinly, so what is learned from the sample holds for the table only with these weights.

    The sample's ids are few, so they are broadcast and only their texts leave the scan.
    """
    sample, counts = bounded_sample(labels, label, most)
    ids = sample.select(F.col("doc_id").alias("_labelled"), F.col(label).alias("_label"))
    texts = docs.drop("label").join(F.broadcast(ids), F.col("doc_id") == F.col("_labelled")).drop("_labelled")
    return texts.withColumnRenamed("_label", "label"), {value: max(1.0, count / most) for value, count in counts.items()}
