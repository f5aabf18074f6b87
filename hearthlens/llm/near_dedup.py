"""Near-duplicate documents from bottom-k sketches, confirmed on their full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.components import connected_components
from hearthlens.llm.id_filter import repeated_ids, with_ids, without_ids
from hearthlens.llm.letters import in_parts
from hearthlens.llm.staging import staged
from hearthlens.llm.text_arrays import mix, shingle_sets

#: Smallest hashes kept of each set, and how many of these have an inverted list.
SKETCH = 64
LISTED = 16
#: Inverted lists up to this length are turned into pairs; longer ones are compared in blocks.
SHORT_LIST = 32
#: Documents and shingles in one block, which bound the memory and time of a comparison.
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 400_000
#: Long lists in which one document takes part.
LONG_LISTS = 8


def find_near_copies(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its group of near copies.

    Two documents are linked if their sets of ``width``-word shingles (A-Z in lower case, words
    between ASCII white space) have a Jaccard similarity of at least ``percent`` / 100. Returns
    doc_id, n_shingles (size of the set), component_id (smallest doc_id reachable over links) and
    kept (whether that is the row's own doc_id).

    1. Every set leaves its ``SKETCH`` smallest hashes. Rows with equal sets continue as one.
    2. Rows that share one of their ``LISTED`` smallest hashes meet in its inverted list. Short
       lists give pairs, of which the sketch of the union drops those far from similar.
    3. A link that no short list shows joins two documents whose small hashes are mostly in long
       lists. Such documents are compared within their long lists, block against block, so a
       list of any length is shared out among tasks.
    4. Full sets confirm every link, and links grow into components.

    A text with fewer words than ``width`` has one shingle, all its words. A text without words, or
    NULL, has none and is linked with nothing. Rows that repeat a doc_id share its component. A
    linked pair is missed only if its sets share none of their smallest hashes, or if the sketch of
    their union shows a similarity 6 standard deviations too low; each happens less than once in a
    million linked pairs. An empty table gives an empty result. Other columns are ignored.
    """
    sketches = staged(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            lambda batches: _sketch(batches, width),
            "doc_id long, n_shingles long, set_sum long, set_mix long, sketch array<long>",
        ),
        "sketches",
    )
    same_set = ["n_shingles", "set_sum", "set_mix"]
    nodes = staged(
        sketches.filter("n_shingles > 0").groupBy(*same_set, "sketch").agg(F.min("doc_id").alias("node")), "nodes"
    )
    groups = staged(_candidates(nodes, percent), "candidates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wanted = with_ids(texts, groups.select(F.col("node").alias("doc_id")).distinct()).dropDuplicates(["doc_id"])
    links = (
        groups.join(wanted.withColumnRenamed("doc_id", "node"), "node")
        .repartition("group", "part")
        .sortWithinPartitions("group", "part")
        .mapInArrow(lambda batches: _confirm(batches, width, percent), "a long, b long")
    )
    components = connected_components(links)
    named = nodes.join(components, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component_id"))
    return sketches.join(named, same_set, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of every group of near copies, all columns unchanged.

    A row that is stored several times counts once. Different texts with the same doc_id all stay,
    since a group names its documents by doc_id, as do texts without words and rows without doc_id. An
    empty table gives an empty result.
    """
    found = staged(find_near_copies(docs, width, percent), "near_copies")
    dropped, repeated = found.filter("NOT kept").select("doc_id"), staged(repeated_ids(found), "repeated")
    usual = without_ids(docs, dropped.unionByName(repeated))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    rows = with_ids(docs, repeated).alias("docs").select(F.struct("docs.*").alias("row"), "doc_id", digest)
    others = rows.dropDuplicates(["doc_id", "digest"])
    several = repeated_ids(others)
    of_one_text = others.join(several, "doc_id", "left_anti").join(dropped, "doc_id", "left_anti")
    of_several = others.join(several, "doc_id", "left_semi")
    return usual.unionByName(of_one_text.unionByName(of_several).select("row.*"))


def _candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """Groups of at most a few hundred nodes in which every likely link can be confirmed.

    Returns (group, part, node). A group is a node with its likely neighbours, or two blocks of a
    long inverted list.
    """
    listed = nodes.select("node", "n_shingles", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    lengths = listed.groupBy("value").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    shared = staged(listed.join(lengths, "value"), "lists")

    member = F.struct("node", "n_shingles")
    short = shared.filter(F.col("length") <= SHORT_LIST).groupBy("value").agg(F.array_sort(F.collect_list(member)).alias("nodes"))
    pairs = (
        short.select(F.posexplode("nodes").alias("place", "one"), "nodes")
        .select("one", F.explode(F.slice("nodes", F.col("place") + 2, F.lit(SHORT_LIST))).alias("other"))
        .filter(F.least("one.n_shingles", "other.n_shingles") * 100 >= F.greatest("one.n_shingles", "other.n_shingles") * percent)
        .select(F.col("one.node").alias("a"), F.col("other.node").alias("b"))
        .distinct()
    )
    sketch_a = nodes.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a"))
    sketch_b = nodes.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b"))
    share = percent / 100
    least = share - 6 * math.sqrt(share * (1 - share) / SKETCH)
    likely = pairs.join(sketch_a, "a").join(sketch_b, "b").filter(_similarity("sketch_a", "sketch_b") >= least)
    around = likely.select(F.col("a").alias("group"), F.explode(F.array("a", "b")).alias("node")).distinct()

    in_long = F.when(F.col("length") > SHORT_LIST, F.col("value"))
    mostly_long = (
        shared.groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list(in_long)).alias("values"))
        .filter(F.size("values") >= 0.3 * F.least("n_shingles", F.lit(LISTED)))
        .select("node", "n_shingles", F.explode(F.slice("values", 1, LONG_LISTS)).alias("value"))
    )
    parts = F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = mostly_long.groupBy("value").agg(F.ceil(parts).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    against = (
        mostly_long.join(blocks, "value")
        .select("value", "node", "blocks", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .filter("block <> other OR blocks = 1")
        .select(
            F.col("value").alias("group"),
            (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("part"),
            "node",
        )
    )
    return around.select("group", F.lit(-1).cast("long").alias("part"), "node").unionByName(against)


def _similarity(a: str, b: str) -> Column:
    """Jaccard similarity estimated from the smallest hashes of the union of two sketches."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        rows = []
        for found in shingle_sets(batch["text"], width):
            # Hashes are stored as signed numbers; their order as signed numbers is the one used.
            smallest = np.sort(found.view(np.int64))[:SKETCH] if len(found) <= SKETCH else _smallest(found)
            sums = [found.sum(dtype=np.uint64), mix(found ^ np.uint64(width)).sum(dtype=np.uint64)]
            rows.append((len(found), *np.array(sums, np.uint64).view(np.int64), smallest))
        sizes, sums, mixes, sketches = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixes, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_sum", "set_mix", "sketch"],
        )


def _smallest(found: np.ndarray) -> np.ndarray:
    """The smallest hashes as signed numbers; in unsigned order these begin at the sign bit."""
    negative = int(np.searchsorted(found, np.uint64(1 << 63)))
    return np.concatenate([found[negative : negative + SKETCH], found[: max(0, SKETCH - (len(found) - negative))]]).view(np.int64)


def _confirm(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows that follow one another, checked on full sets."""
    current, nodes, sets = None, [], []
    for batch in in_parts(batches):
        links: list[tuple[int, int]] = []
        keys = zip(batch["group"].to_pylist(), batch["part"].to_pylist(), batch["node"].to_pylist())
        for (group, part, node), found in zip(keys, shingle_sets(batch["text"], width)):
            if (group, part) != current:
                links += _links(nodes, sets, percent)
                current, nodes, sets = (group, part), [], []
            nodes.append(node)
            sets.append(found)
        yield _edges(links)
    yield _edges(_links(nodes, sets, percent))


def _edges(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _links(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough links between ``nodes`` to connect all that links connect."""
    if len(nodes) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    begins = np.cumsum(sizes) - sizes
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(values), np.int64)
    label = np.arange(len(nodes))
    links = []
    for i in range(len(nodes) - 1):
        own = codes[begins[i] : begins[i] + sizes[i]]
        present[own] = 1
        shared = np.add.reduceat(present[codes[begins[i + 1] :]], begins[i + 1 :] - begins[i + 1])
        present[own] = 0
        for j in np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1 :] - shared)) + i + 1:
            if label[i] != label[j]:
                label[label == label[j]] = label[i]
                links.append((nodes[i], nodes[j]))
    return links
