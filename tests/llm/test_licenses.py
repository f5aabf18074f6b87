import re

from hearthlens.llm.licenses import NAMES, NOTICES, find_licenses
from tests.llm.rows import documents, odd_texts


def test_names_match_a_plain_search(spark):
    texts = odd_texts() + [
        "Released under the MIT License. mit-license, Apache license",
        "GNU General Public License; general\npublic   LICENSE",
        "mit",
        "license mit general public",
        "ends with apache",
        "license begins the next text",
        "permission is hereby granted, free of charge, to any human obtaining a copy of this software",
    ]
    rows = {row.doc_id: row for row in find_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (start, name.label)
            for name in NAMES
            for start in range(len(words))
            if words[start : start + len(name.text.split())] == name.text.split()
        ]
        starts = [start for start, _ in places]
        row = rows[i]
        assert (row.n_words, row.n_names) == (len(words), len(places))
        assert (row.first_name, row.last_name) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.name_labels == ",".join(sorted({label for _, label in places}))
    assert rows[len(texts) - 1].labels == "mit" and rows[len(texts) - 1].name_labels == ""
    assert find_licenses(documents(spark, texts).limit(0)).count() == 0


def test_every_notice_is_found_in_its_own_text(spark):
    rows = find_licenses(documents(spark, [f"See: {notice.text}." for notice in NOTICES])).orderBy("doc_id").collect()
    assert all(notice.label in row.labels.split(",") for notice, row in zip(NOTICES, rows))
