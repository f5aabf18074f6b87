"""What each of several filters removes, in every order in which they can be applied."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.mixing import WORD
from hearthlens.llm.staging import staged

#: As many filters as a 32-bit word has subsets for.
MOST_FILTERS = 5


def failed_filters(docs: DataFrame) -> DataFrame:
    """Which of five common filters each text of ``docs`` (doc_id, text) fails: all columns and A to E.

    A: under 100 words. B: fewer than 80% of the words distinct. C: over 10% of the characters capital
    letters A-Z. D: a sign of markup or code. E: the same text as a row with a smaller doc_id. NULL counts
    as the empty text, and a NULL doc_id as the largest. Rows that repeat doc_id and text aren't copies by E.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    checked = staged(
        docs.withColumn("_words", words)
        .withColumns(
            {
                "A": F.size("_words") < 100,
                "B": F.size(F.array_distinct("_words")) * 100 < F.size("_words") * 80,
                "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 10,
                "D": text.rlike("[#$%&*|]"),
                "_text": F.unhex(F.sha2(text, 256)),
                "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)),
            }
        )
        .drop("_words", "text"),
        "checked",
    )
    # Joined by doc_id too, so the rows of a very frequent text don't meet in one task.
    first = checked.groupBy("_text").agg(F.min("_id").alias("_id")).withColumn("_first", F.lit(True))
    return checked.join(first, ["_text", "_id"], "left").withColumn("E", F.col("_first").isNull()).drop("_text", "_id", "_first")


def audit_filters(flags: DataFrame, part: str, filters: Sequence[str], labels: Sequence[str] = ()) -> DataFrame:
    """How the ``filters`` of ``flags`` act together, for each value of ``part`` and each order of them.

    ``filters`` names up to ``MOST_FILTERS`` columns that are true where a row fails, ``labels`` columns
    that are true for rows to watch; NULL counts as false. Returns one row per part (NULL: empty string),
    filter_order (the names joined) and step (from 1; it applies the filter in that place), with the numbers of rows:
    kept after it, removed by it, redundant (failing it, but removed before), unique_fails (failing
    it alone), ``<label>_lost`` (removed by it, with that label), and shapley, what its filter removes
    summed over all orders. An empty table gives an empty result.

    Each row becomes one word of bits, of which bit S says whether it survives the subset S of the
    filters. Adding up the bits place by place gives the survivors of all subsets in one pass, and
    every number above is a difference of those, so no order is ever run.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters can be audited together, not {len(filters)}")
    subsets = range(1 << len(filters))
    survived = [sum(1 << subset for subset in subsets if not subset & failed) for failed in subsets]

    def bits(names: Sequence[str]):
        return sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << i) for i, name in enumerate(names)), F.lit(0))

    words = flags.select(
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        bits(labels).alias("labels"),
        F.get(F.array(*[F.lit(word).cast("long") for word in survived]), bits(filters)).alias("word"),
    )
    counted = words.mapInArrow(lambda batches: _count(batches, len(subsets)), "part string, labels int, survivors array<long>")
    sums = [F.sum("n").alias("all")] + [
        F.sum(F.when(F.col("labels").bitwiseAND(1 << i) != 0, F.col("n")).otherwise(0)).alias(f"label_{i}") for i in range(len(labels))
    ]
    survivors = counted.select("part", "labels", F.posexplode("survivors").alias("subset", "n")).groupBy("part", "subset").agg(*sums)
    numbers = ["kept", "removed", "redundant", "unique_fails", *(f"{label}_lost" for label in labels), "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{name}` long" for name in numbers)
    # One group has a row per subset, whatever the size of the part.
    return survivors.groupBy("part").applyInPandas(lambda group: _steps(group, list(filters), len(labels), numbers), schema)


def count_bits(words: np.ndarray, places: int) -> np.ndarray:
    """How many of ``words`` have each bit set.

    Carry-save addition: three words become one of sums and one of carries, for all places at once, and the carries
    are then added in the same way with twice the weight.
    """
    counts, weight = np.zeros(places, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = np.split(words, [third, 2 * third, 3 * third])
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, rest])
        counts += weight * ((words[:, None] >> np.arange(places, dtype=words.dtype)) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _count(batches: Iterator[pa.RecordBatch], places: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch["part"].dictionary_encode()
        labels, words = batch["labels"].to_numpy(), batch["word"].to_numpy().astype(np.uint32)
        groups, own = np.unique(np.stack([parts.indices.to_numpy(), labels]), axis=1, return_inverse=True)
        order = np.argsort(own.ravel(), kind="stable")
        of_group = np.split(words[order], np.cumsum(np.bincount(own.ravel(), minlength=groups.shape[1]))[:-1])
        survivors = [count_bits(found, places) for found in of_group] if len(words) else []
        columns = [parts.dictionary.take(pa.array(groups[0])), pa.array(groups[1], pa.int32()), pa.array(survivors, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "labels", "survivors"])


def _steps(survivors: pd.DataFrame, filters: list[str], labels: int, numbers: list[str]) -> pd.DataFrame:
    kept = survivors.sort_values("subset")[["all", *(f"label_{i}" for i in range(labels))]].to_numpy()
    steps = [
        ("".join(filters[i] for i in order), step + 1, order[step], sum(1 << i for i in order[:step]))
        for order in permutations(range(len(filters)))
        for step in range(len(filters))
    ]
    orders, places, own, before = zip(*steps)
    own, before = np.array(own), np.array(before)
    removed = kept[before] - kept[before | 1 << own]
    failing = kept[0, 0] - kept[1 << own, 0]
    others = (len(kept) - 1) ^ (1 << own)
    shapley = np.zeros(len(filters), np.int64)
    np.add.at(shapley, own, removed[:, 0])
    columns = [kept[before | 1 << own, 0], removed[:, 0], failing - removed[:, 0], kept[others, 0] - kept[-1, 0], *removed[:, 1:].T, shapley[own]]
    found = pd.DataFrame({"part": survivors["part"].iloc[0], "filter_order": orders, "step": places})
    return found.assign(**dict(zip(numbers, columns)))
