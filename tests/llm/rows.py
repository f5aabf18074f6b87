"""Small tables that the tests of this folder share. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept int, _range string"

_WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "s", "v", "zz") for c in ("a", "e", "or", "ix", "um")]


def sentence(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(_WORDS) for _ in range(count))


def documents(spark, texts, sources=("a", "b", None), langs=("en", "de")):
    """Rows with ids from 0 and extra columns whose names the operators use themselves."""
    rows = [
        (i, text, langs[i % len(langs)], sources[i % len(sources)], len(text or ""), "x", 1, "y") for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """NULL, empty, blank and very long texts, repeated rows, line breaks and other scripts."""
    rng = random.Random(3)
    long = sentence(rng, 30_000)
    return [None, "", " ", "\n\t ", "one", "one", "two  words", long, long + " end", "é世\U0001F600 ▁x", "a\nb\r\n\nc ", None]
