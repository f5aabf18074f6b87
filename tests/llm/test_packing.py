import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from hearthlens.llm import packing
from hearthlens.llm.packing import choose_cuts, pack_documents
from tests.llm.rows import documents, odd_texts, sentence

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _padding(length, size):
    return 0 if length & (length - 1) == 0 else size - length


def _least(places, costs, size):
    """The least cost of all ways to cut, by trying every earlier cut."""
    total = [0.0]
    for i in range(1, len(places)):
        ways = [total[j] + _padding(places[i] - places[j], size) for j in range(i) if places[i] - places[j] <= size]
        total.append(min(ways) + costs[i])
    return total[-1]


@pytest.mark.parametrize("size", [16, 64])
def test_cuts_cost_as_little_as_possible(size):
    rng = random.Random(size)
    for _ in range(200):
        places = np.cumsum([rng.randint(0, 5)] + [rng.randint(1, size) for _ in range(rng.randint(1, 30))])
        costs = np.array([rng.choice([0, 3]) for _ in places])
        cuts = [0, *choose_cuts(places, costs, size)]
        lengths = np.diff(places[cuts])
        assert cuts[-1] == len(places) - 1 and lengths.max() <= size
        assert sum(_padding(int(n), size) for n in lengths) + costs[cuts[1:]].sum() == _least(places, costs, size)


def _texts():
    rng = random.Random(4)
    signs = ["Is, and. ", "don't ", "İstanbul ", "étÉ ", "12,5! ", "\t", "\n\n", "a\x1cb ", "<|endoftext|> ", "ΣΑΣ. ", "?!\" ", "世界 ", "ǅ "]
    mixed = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    return odd_texts() + mixed + [". ".join(sentence(rng, rng.randint(1, 30)) for _ in range(rng.randint(1, 60))) for _ in range(200)]


@pytest.mark.parametrize("stretch", [1 << 20, 20_000])
def test_every_id_lies_in_one_piece(spark, monkeypatch, stretch):
    monkeypatch.setattr(packing, "STRETCH", stretch)
    monkeypatch.setattr(packing, "PART_BYTES", 20 * stretch)
    texts = _texts()
    tokenizer = Tokenizer.from_file(WORDS)
    rows = pack_documents(documents(spark, texts), WORDS, end_id=1).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[i], key=lambda row: row.start)
        assert [row.start for row in own] == np.cumsum([0] + [row.length for row in own[:-1]]).tolist()
        assert np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist() == ids
        assert {row.doc_tokens for row in own} == {len(ids)}
    padding = total = 0
    for own in sequences.values():
        own.sort(key=lambda row: row.offset)
        assert [row.offset for row in own] == np.cumsum([0] + [row.length for row in own[:-1]]).tolist()
        assert [row.doc_id for row in own] == sorted(row.doc_id for row in own)
        length = sum(row.length for row in own)
        assert length <= 2048
        padding, total = padding + _padding(length, 2048), total + length
    assert padding < 0.02 * total


def test_an_empty_table_gives_no_pieces(spark):
    assert pack_documents(documents(spark, ["x"]).limit(0), WORDS, end_id=1).count() == 0
