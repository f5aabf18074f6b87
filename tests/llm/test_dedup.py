import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hearthlens.llm import near_dedup
from hearthlens.llm.components import connected_components
from hearthlens.llm.exact_dedup import drop_copies, find_copies
from hearthlens.llm.near_dedup import drop_near_copies, find_near_copies
from hearthlens.llm.text_arrays import shingle_sets
from tests.llm.rows import documents, odd_texts, sentence


def test_exact_copies_match_grouping_by_text(spark):
    texts = odd_texts() + ["very frequent"] * 60 + ["Very frequent", "very frequent "]
    found = {row.doc_id: row for row in find_copies(documents(spark, texts), heavy_share=0.1).collect()}
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))


def test_dropping_exact_copies_keeps_one_row_of_each_text_and_all_columns(spark):
    docs = documents(spark, odd_texts())
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(row.text or "" for row in left.collect()) == sorted({text or "" for text in odd_texts()})


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert find_copies(docs).count() == drop_copies(docs).count() == find_near_copies(docs).count() == 0


def _components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()
        sets.append(runs)
    component = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return sets, component


@pytest.mark.parametrize("short_list", [32, 3])
def test_near_copies_match_all_pairs(spark, monkeypatch, short_list):
    """With short lists of 3, the family of copies goes through blocks, here of a few rows each."""
    monkeypatch.setattr(near_dedup, "SHORT_LIST", short_list)
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 8)
    rng = random.Random(5)
    texts = odd_texts() + [sentence(rng, rng.randint(1, 60)) for _ in range(60)]
    base = sentence(rng, 80).split()
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(["new", "other", "word"])
        texts.append(" ".join(words).upper())
    sets, component = _components(texts)
    docs = documents(spark, texts)
    found = {row.doc_id: row for row in find_near_copies(docs).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == component
    assert {row.doc_id for row in drop_near_copies(docs).collect()} == set(component)


def test_a_link_survives_an_unlucky_sketch(spark):
    """Two sets share 300 of 400 words, but only 31 of the 64 with the smallest hashes."""
    words = [f"w{i}" for i in range(400)]
    hashes = [int(found.view(np.int64)[0]) for found in shingle_sets(pa.array(words), 1)]
    words = [word for _, word in sorted(zip(hashes, words))]
    low, high = words[:64], words[64:]
    shared = low[:62:2] + high[:269]
    own = low[1:62:2] + low[62:] + high[269:]
    texts = [" ".join(shared + own[::2]), " ".join(shared + own[1::2])]
    assert (len(shared), len(own)) == (300, 100)
    assert [row.component_id for row in find_near_copies(documents(spark, texts), width=1).collect()] == [0, 0]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (3, 2)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_rows_that_repeat_a_doc_id(spark):
    """A row stored twice counts once, and no text is lost because its doc_id has another one."""
    rng = random.Random(1)
    base = sentence(rng, 80)
    rows = [(1, "same"), (1, "same"), (2, "same"), (3, "same"), (3, "own"), (3, "own"), (4, base), (4, base), (5, base + " end"), (5, base + " end"), (6, None), (6, "")]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, digest string")
    left = drop_copies(docs)
    assert left.columns == docs.columns and {row.digest for row in left.collect()} == {"x"}
    assert sorted((row.doc_id, row.text or "") for row in left.collect()) == [(3, "own"), (3, "same"), (4, base), (5, base + " end"), (6, "")]
    near = drop_near_copies(docs)
    assert near.columns == docs.columns and {row.digest for row in near.collect()} == {"x"}
    assert sorted((row.doc_id, row.text or "") for row in near.collect()) == [(1, "same"), (3, "own"), (3, "same"), (4, base), (6, "")]
