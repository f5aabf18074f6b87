import random
from collections import Counter

from hearthlens.llm.mixing import draw_mix, mix_sources
from tests.llm.rows import documents, odd_texts, sentence


def _targets(sizes, weights, repeats=3):
    """Share the budget again and again until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(target[s] for s in full)
        total = sum(weight[s] for s in sizes if s not in full)
        target |= {s: left * weight[s] / total for s in sizes if s not in full}
        above = {s for s in sizes if s not in full and target[s] > repeats * sizes[s]}
        if not above:
            return target
        target |= {s: repeats * sizes[s] for s in above}
        full |= above


def test_sources_reach_their_targets(spark):
    rng = random.Random(1)
    sources = ("a", "a", "a", "b", "b", "c", None, "a", "a", "a", "a")
    texts = [sentence(rng, rng.randint(1, 40)) for _ in range(1500)] + odd_texts()[:7]
    docs = documents(spark, texts, sources)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    sizes, taken = Counter(), Counter()
    for row in rows:
        assert row["size"] == len((texts[row.doc_id] or "").split())
        assert row.taken == row.copies * row["size"] <= 3 * row["size"]
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
    expected = _targets(sizes, (5, 2, 1))
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert abs(row.target - expected[row.source]) < 1e-6 * sum(sizes.values())
    assert all(abs(taken[s] - expected[s]) <= 60 for s in sizes)
    assert sorted(mix_sources(docs).collect()) == sorted(rows)
    drawn = Counter(row.doc_id for row in draw_mix(docs).collect())
    assert drawn == {row.doc_id: row.copies for row in rows if row.copies}


def test_tables_without_words(spark):
    assert mix_sources(documents(spark, ["x"]).limit(0)).count() == 0
    assert [row.taken for row in mix_sources(documents(spark, [None, "", " "])).collect()] == [0, 0, 0]
