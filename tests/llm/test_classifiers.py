"""Classifiers learn rules that the tests plant in made-up texts, and are judged on other texts."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hearthlens.llm.language import fit_languages, identify_languages
from hearthlens.llm.quality import _views, fit_quality, keep_good, score_quality
from hearthlens.llm.toxicity import fit_lexicon, score_toxicity
from tests.llm.rows import documents, odd_texts, sentence


def test_quality_separates_held_out_junk(spark):
    rng = random.Random(2)
    texts = [sentence(rng, 40) if i % 3 else sentence(rng, 40).replace(" ", "*** ") for i in range(600)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(900, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {row.doc_id: row.score for row in score_quality(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)) >= 198
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == {i for i in scores if scores[i] >= 0.5}
    odd = score_quality(documents(spark, odd_texts()), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= row.score <= 1 for row in odd)
    unlabelled = fit_quality(docs, labels.limit(0))
    assert keep_good(docs, unlabelled).count() == 600 and keep_good(docs.limit(0), model).count() == 0


def test_quality_is_the_same_chance_on_a_thin_sample(spark):
    """Two of three texts with stars are good, also if the sample holds as many bad ones as good ones."""
    rng = random.Random(9)
    starred = [i % 7 == 0 or i % 7 in (1, 2) for i in range(2100)]
    docs = documents(spark, [sentence(rng, 30).replace(" ", "*** " if stars else " ") for stars in starred])
    labels = spark.createDataFrame([(i, int(i % 7 > 0)) for i in range(2100)], "doc_id long, quality int")
    kept = {row.doc_id for row in keep_good(docs, fit_quality(docs, labels, most=300)).collect()}
    assert len(kept) >= 0.9 * 2100


def test_languages_are_as_frequent_as_in_all_rows(spark):
    docs = documents(spark, ["some text"] * 400, langs=("en", "en", "en", "de"))
    model = fit_languages(docs, most=50)
    assert [round(float(share), 9) for share in np.exp(model.log_prior)] == [0.25, 0.75]
    assert identify_languages(documents(spark, ["İ", "!"]), model).filter("lang_pred <> 'und'").count() == 1


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    letters = {"en": "etaoinshr", "de": "enisratdü"}
    texts = ["".join(rng.choice(letters[("en", "de")[i % 2]] + " ") for _ in range(200)) for i in range(400)]
    docs = documents(spark, texts)
    model = fit_languages(docs.filter("doc_id < 200").withColumn("lang", F.when(F.col("doc_id") > 3, F.col("lang"))))
    assert model.languages == ("de", "en")
    found = {row.doc_id: row for row in identify_languages(docs.drop("lang"), model).collect()}
    assert sum(found[i].lang_pred == ("en", "de")[i % 2] for i in range(200, 400)) >= 198
    odd = {row.doc_id: row for row in identify_languages(documents(spark, odd_texts()), model).collect()}
    assert [i for i, row in odd.items() if row.lang_pred == "und"] == [i for i in odd if not any(map(str.isalpha, odd_texts()[i] or ""))]
    assert identify_languages(docs.limit(0), model).count() == 0
    assert identify_languages(docs, fit_languages(docs.limit(0))).filter("lang_pred = 'und' AND score = 0").count() == 400


def test_toxic_terms_are_found_in_disguise(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 30) + (" grumblor fizzwat" if i % 4 == 0 else " grumblor tea" if i % 4 == 1 and i % 8 == 1 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    lexicon = fit_lexicon(documents(spark, texts), labels, "toxic")
    assert any("fizzwat".startswith(term.strip()) for term in lexicon.terms)
    probe = [sentence(rng, 30) + end for end in (" fizzwat fizzwat", " F1ZZW@T fіzzwat", " tea", "")] + odd_texts()
    scores = [row.score for row in sorted(score_toxicity(documents(spark, probe), lexicon).collect())]
    assert min(scores[:2]) >= 0.7 and max(scores[2:]) < 0.3
    excepted = fit_lexicon(documents(spark, texts), labels, "toxic", exceptions=["fizzwat cup"])
    spared = score_toxicity(documents(spark, ["a fizzwat cup", "a fizzwat mug"]), excepted).orderBy("doc_id").collect()
    assert spared[0].score < spared[1].score
    nothing = fit_lexicon(documents(spark, texts), labels.limit(0), "toxic")
    assert score_toxicity(documents(spark, texts), nothing).filter("score < 0.5").count() == 400


def test_toxicity_is_the_same_chance_on_a_thin_sample(spark):
    """One text in nine is toxic, also if the sample holds as many toxic ones as clean ones."""
    rng = random.Random(10)
    ends = [" grumblor fizzwat" if i % 18 == 0 else " grumblor" if i % 9 == 0 or i % 18 == 1 else "" for i in range(1800)]
    docs = documents(spark, [sentence(rng, 30) + end for end in ends])
    labels = spark.createDataFrame([(i, int(i % 9 == 0)) for i in range(1800)], "doc_id long, toxic int")
    lexicon = fit_lexicon(docs, labels, "toxic", most=200)
    assert lexicon.terms and all("fizzwat".startswith(term.strip()) for term in lexicon.terms)
    plain = score_toxicity(documents(spark, [sentence(rng, 30)]), lexicon).first()
    assert plain.score < 0.15


def test_page_view_does_not_read_the_text():
    """Pages that differ only in their text look the same to the page view, and those that differ only in their page to the text view."""
    rows = pa.RecordBatch.from_pylist(
        [{"text": text, "source": source, "lang": "en", "n_chars": 20} for text in ("Some TEXT\n12", "other words") for source in ("web", "books")]
    )
    text, page = _views(rows)
    assert (page[:2] == page[2:]).all() and (page[0] != page[1]).any()
    assert (text[0] == text[1]).all() and (text[0] != text[2]).any()
