import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hearthlens.llm import spelling
from hearthlens.llm.spelling import count_words, group_spellings, one_letter_apart
from tests.llm.rows import documents, odd_texts, sentence


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _words():
    """Short and long words over few letters, so that many are near each other."""
    rng = random.Random(9)
    words = {"".join(rng.choice("abeté") for _ in range(rng.randint(1, 8))) for _ in range(900)}
    long = "ab" * 300
    return sorted(words | {long, long + "a", long[1:], long[:100] + "c" + long[101:], "e" * 70, "e" * 71, "𝒳ab", "𝒴ab", ""})


def test_letters_apart_match_the_definition():
    words = _words()[::3] + ["ab" * 300, "ab" * 300 + "a"]
    codes, begins, lengths = spelling._letters(pa.array(words))
    a, b = (x.ravel() for x in np.indices((len(words), len(words))))
    assert one_letter_apart(codes, begins, lengths, a, b).tolist() == [_near(words[i], words[j]) for i, j in zip(a, b)]


@pytest.mark.parametrize("block", [20_000, 7])
def test_forms_match_all_pairs(spark, monkeypatch, block):
    """With blocks of 7 words, every subtree is shared out among several tasks."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(2)
    n = {word: rng.choice([5, 6, 25, 30, 125, 700, 4000]) for word in _words()}
    found = {row.word: row for row in group_spellings(spark.createDataFrame([*n.items(), (None, 7)], "word string, n int")).collect()}
    assert found.pop(None)[1:] == (7, None, None, 0, None)
    form = {}
    for word in n:
        near = [other for other in n if _near(word, other)]
        assert found[word].n_near == len(near)
        best = min(near, key=lambda other: (-n[other], other), default=None)
        form[word] = best if best is not None and n[best] >= 5 * n[word] else None
        assert (found[word].form, found[word].form_n) == (form[word], n.get(form[word]))
    for word in n:
        root = word
        while form[root] is not None:
            root = form[root]
        assert found[word].root == root
    assert sum(found[word].root not in (word, form[word]) for word in n) > 10


def test_words_are_counted_as_defined(spark):
    rng = random.Random(7)
    texts = odd_texts() + [sentence(rng, 200) + " ÉCOLEs, École×a naïve-Façade's" for _ in range(8)]
    expected = {}
    for text in texts:
        for word in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            expected[word] = expected.get(word, 0) + 1
    expected = {word: n for word, n in expected.items() if len(word) >= 5 and n >= 8}
    assert dict(map(tuple, count_words(documents(spark, texts), min_length=5, min_count=8).collect())) == expected


def test_empty_tables_give_empty_results(spark):
    words = count_words(documents(spark, ["x"]).limit(0))
    assert words.count() == group_spellings(words).count() == 0
