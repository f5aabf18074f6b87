import random
import re
from itertools import permutations

import numpy as np
import pytest

from hearthlens.llm.filter_audit import audit_filters, count_bits, failed_filters
from tests.llm.rows import documents, odd_texts, sentence


def test_bits_are_counted_place_by_place():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 4, 5, 100, 12_345):
        words = rng.integers(0, 1 << 32, size, dtype=np.uint32)
        assert count_bits(words, 32).tolist() == [int(((words >> np.uint32(i)) & 1).sum()) for i in range(32)]


def _fails(texts):
    found = []
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append(
            {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": text in [other or "" for other in texts[:i]],
            }
        )
    return found


def _texts():
    rng = random.Random(6)
    texts = odd_texts()
    for i in range(150):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([20, 99, 100, 150]))]
        texts.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words) + rng.choice(["", "", " #", "|"]))
        if rng.random() < 0.3:
            texts.append(rng.choice(texts))
    return texts + [sentence(rng, 300)]


def test_filters_equal_their_definition(spark):
    texts = _texts()
    docs = documents(spark, texts)
    flags = failed_filters(docs)
    assert {row.doc_id: {name: row[name] for name in "ABCDE"} for row in flags.collect()} == dict(enumerate(_fails(texts)))
    assert failed_filters(docs.unionAll(docs)).filter("E").count() == 2 * flags.filter("E").count()


def test_every_order_gives_what_running_it_gives(spark):
    texts = _texts()
    fails = _fails(texts)
    langs = ("en", "de", None)
    flags = failed_filters(documents(spark, texts, langs=langs)).selectExpr("*", "doc_id % 3 = 0 AS good", "IF(doc_id % 5 = 0, true, NULL) AS toxic")
    found = {(row.part, row.filter_order, row.step): row for row in audit_filters(flags, "lang", "ABCDE", ["good", "toxic"]).collect()}
    assert len(found) == 3 * 120 * 5
    for place, part in enumerate(("en", "de", "")):
        own = [i for i in range(len(texts)) if i % 3 == place]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                row = found[part, "".join(order), step]
                removed = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                shapley[name] += len(removed)
                assert (row.kept, row.removed) == (len(left), len(removed))
                assert row.redundant == sum(fails[i][name] for i in own) - len(removed)
                assert row.unique_fails == sum(fails[i][name] and sum(fails[i].values()) == 1 for i in own)
                assert (row.good_lost, row.toxic_lost) == (sum(i % 3 == 0 for i in removed), sum(i % 5 == 0 for i in removed))
        assert all(row.shapley == shapley[row.filter_order[row.step - 1]] for row in found.values() if row.part == part)


def test_empty_tables_and_too_many_filters(spark):
    docs = documents(spark, ["x"])
    assert audit_filters(failed_filters(docs.limit(0)), "lang", "ABCDE").count() == 0
    with pytest.raises(ValueError):
        audit_filters(docs, "lang", "ABCDEF")
