import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearthlens.llm import token_files
from hearthlens.llm.pieces import PieceLattice, decode_pieces, encode_pieces
from hearthlens.llm.token_files import from_planes, read_token_files, read_token_ids, to_planes, write_token_files
from tests.llm.rows import documents, odd_texts

BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _mixed_texts(count):
    rng = random.Random(8)
    parts = [" ", "  ", "\n", " \n", "\n ", "\t", "\xa0", "a", "Bc", "é", "世", "12", "!!", "'s", "_", "<|endoftext|>", "\r\n", "²", "-"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(count)]


@pytest.mark.parametrize("plane_bits", [8, 1])
def test_planes_restore_all_ids(plane_bits, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    for size in (0, 1, 99, 100, 101, 1234):
        ids = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
        assert np.array_equal(from_planes(to_planes(ids, plane_bits), size, plane_bits), ids)


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    texts = odd_texts() + _mixed_texts(3000)
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, texts), path, BPE, end_id=2)
    tokenizer, start = Tokenizer.from_file(BPE), 0
    found = {row.doc_id: row for row in read_token_files(spark, path).collect()}
    ids_of = {row.doc_id: row.ids for row in read_token_ids(spark, path).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert ids_of[i] == ids
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_an_empty_table_gives_no_tokens(spark, tmp_path):
    write_token_files(documents(spark, ["x"]).limit(0), str(tmp_path / "none"), BPE, end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def _all_paths(lattice, unit):
    """Every segmentation of ``unit``, by trying all of them."""
    if not unit:
        return [(0.0, [])]
    edges = lattice.edges(unit)
    last = [edge for edge in edges if edge[0] == len(unit)]
    return [(score + s, [*ids, i]) for _, start, i, s in last for score, ids in _all_paths(lattice, unit[:start])]


def test_n_best_equals_the_best_of_all_segmentations():
    lattice = PieceLattice(PIECES)
    for units in ([" the"], [" token", " are"], [" é世", " in", " a"]):
        totals = [0.0]
        for unit in units:
            totals = [a + b for a in totals for b, _ in _all_paths(lattice, unit)]
        found = [score for score, _ in lattice.n_best(units, 6)]
        assert found == pytest.approx(sorted(totals, reverse=True)[:6])


def test_segmentations_decode_to_their_text(spark):
    texts = odd_texts() + [text.replace("<|endoftext|>", "x") for text in _mixed_texts(200)]
    docs = documents(spark, texts)
    encoded = encode_pieces(docs, PIECES, n_best=4)
    decoded = {row.doc_id: row.text for row in decode_pieces(encoded, PIECES).collect()}
    assert decoded == {i: text or "" for i, text in enumerate(texts)}
    model = SentencePieceProcessor(model_file=PIECES)
    for row in encoded.collect():
        scores = [row.score, *(other.score for other in row.alternatives)]
        assert scores == sorted(scores, reverse=True)
        seen = {tuple(row.ids)}
        for other in row.alternatives:
            ids = list(row.ids)
            for change in reversed(other.changes):
                ids[change.start : change.start + change.length] = change.ids
            assert model.decode(ids) == (texts[row.doc_id] or "") and tuple(ids) not in seen
            seen.add(tuple(ids))
    assert encode_pieces(docs.limit(0), PIECES).count() == 0
