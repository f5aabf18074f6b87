"""Token ids of a corpus in compact binary files, in the order of the documents."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlens.llm.letters import in_parts
from hearthlens.llm.unit_cache import UnitCache, split_texts, sum_per_text

#: Ids in one block, the unit that is transposed and compressed.
BLOCK_IDS = 65_536
#: A chunk, one row of a file, takes whole documents until it holds this many ids.
CHUNK_IDS = 4 * BLOCK_IDS
#: Texts are encoded in groups of about this many bytes.
PART_BYTES = 1 << 23
#: A space that begins a word. Byte-level BPE never merges across it.
WORD_START = re.compile(r" (?=\S)")
#: White space next to other white space or to an end of the text, or of a kind other than a blank or line
#: break; and a comma or full stop that ends a word and follows another sign.
ODD_TEXT = r"[ \n][ \n]|^[ \n]|[ \n]$|[^\pL\pN][,.][ \n]|^[,.][ \n]|[\t\v\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: The runs within which byte-level BPE merges: a published pattern that must match the vocabulary's own.
RUNS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_CHUNK = (
    "part int, chunk int, first_id long, n_ids long, plane_bits int, planes array<binary>, "
    "doc_ids array<long>, doc_lengths array<long>"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, plane_bits: int = 8) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids to ``path`` by ascending doc_id.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library; ``end_id`` follows each
    document. NULL counts as the empty text, whose only id is ``end_id``; rows that repeat a doc_id
    are all written, and a NULL doc_id comes first. An empty table gives no ids.

    Format: a folder of Parquet files as containers, one row per chunk of whole documents. Blocks of
    ``BLOCK_IDS`` ids (the last of a chunk may be shorter) are transposed into planes of
    ``plane_bits`` bits, 8 for byte planes or 1 for bit planes, and each plane is compressed with
    zstandard. Every row carries its index: part (ascending over the corpus), chunk, the number of
    ids of its part before it, and the ids and lengths of its documents. So any document is found
    and decoded from one row. Spark's committer publishes the files, so a repeated task leaves
    no double rows.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    chunks = ordered.mapInArrow(lambda batches: _chunks(batches, name, end_id, plane_bits), _CHUNK)
    chunks.write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: doc_id, start, n_tokens, ids_crc32.

    start is the number of ids before the document in the whole corpus. n_tokens and ids_crc32, the
    CRC-32 of the ids as little-endian 32-bit integers, include the end id.
    """
    return _with_start(spark, path, lambda batches: _decoded(batches, False), "n_tokens long, ids_crc32 long")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: doc_id, start and its ids."""
    return _with_start(spark, path, lambda batches: _decoded(batches, True), "ids array<int>")


def _with_start(spark: SparkSession, path: str, decode, columns: str) -> DataFrame:
    chunks = spark.read.schema(_CHUNK).parquet(path)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so the table is small however long the corpus is.
    offsets = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return (
        chunks.mapInArrow(decode, f"part int, doc_id long, start long, {columns}")
        .join(F.broadcast(offsets), "part")
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("part", "before")
    )


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """The compressed planes of ``ids``, block after block."""
    compress = zstandard.ZstdCompressor(level=3).compress
    planes = []
    for first in range(0, len(ids), BLOCK_IDS):
        block = ids[first : first + BLOCK_IDS].astype("<u4")
        bytes_of = block.view(np.uint8).reshape(len(block), 4).T
        if plane_bits == 1:
            bits = np.unpackbits(bytes_of[:, None, :], axis=1, bitorder="little")
            bytes_of = np.packbits(bits.reshape(32, len(block)), axis=1)
        planes += [compress(plane.tobytes()) for plane in bytes_of]
    return planes


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """The ids whose :func:`to_planes` are ``planes``."""
    decompress = zstandard.ZstdDecompressor().decompress
    count = 32 // plane_bits
    blocks = [np.empty(0, "<u4")]
    for number, first in enumerate(range(0, n_ids, BLOCK_IDS)):
        length = min(BLOCK_IDS, n_ids - first)
        own = np.stack([np.frombuffer(decompress(p), np.uint8) for p in planes[number * count : (number + 1) * count]])
        if plane_bits == 1:
            bits = np.unpackbits(own, axis=1, count=length).reshape(4, 8, length)
            own = np.packbits(bits, axis=1, bitorder="little")[:, 0, :]
        blocks.append(np.ascontiguousarray(own.T).view("<u4")[:, 0])
    return np.concatenate(blocks)


@lru_cache(maxsize=2)
def _bpe(name: str) -> UnitCache:
    """The tokenizer file ``name`` that Spark sent to this worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    merge = tokenizer.model.tokenize
    special = re.compile("|".join(re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()) or r"(?!)")

    def merged(run: str) -> bytes:
        return array("I", [token.id for token in merge(byte_letters(run))]).tobytes()

    short = lru_cache(maxsize=10_000)(merged)

    def encode(unit: str) -> bytes:
        text = unit[1:] if unit[:1] == "\n" else " " + unit
        if special.search(text):
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        runs = [text] if unit.isalpha() else RUNS.findall(text)
        if len(runs) == 1:
            return merged(text)
        # A word with a comma shares the ids of the word without it.
        return b"".join([cache[run[1:]] if run[0] == " " and run[1:].isalpha() else short(run) for run in runs])

    cache = UnitCache(encode)
    return cache


#: Byte-level vocabularies write every byte as one printable character.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(256 + i) for i, byte in enumerate(byte for byte in range(256) if byte not in _PRINTABLE)
}


def byte_letters(text: str) -> str:
    """``text`` as a byte-level vocabulary writes it."""
    return text.encode().decode("latin-1").translate(_BYTE_LETTERS)


def split_units(text: str) -> list[str]:
    """``text`` in units that are encoded independently of each other.

    A unit stands for a space and itself, or if it begins with a line break, for what follows that.
    """
    return WORD_START.split("\n" + text)


def _split_column(texts: pa.Array) -> pa.Array:
    """The units of texts without ``ODD_TEXT``; no word becomes a Python object.

    Signs at the end of a word are units of their own, so that the word is known with and without them.
    """
    for part, units in (("\n", " \n\n"), (", ", " \n, "), (". ", " \n. ")):
        texts = pc.replace_substring(texts, part, units)
    return pc.split_pattern(pc.binary_join_element_wise("\n", texts, ""), " ")


def encode_texts(texts: pa.Array, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and the number of ids of each; NULL counts as empty."""
    units = split_texts(pc.fill_null(texts, ""), ODD_TEXT, _split_column, split_units)
    ids, counts, _ = _bpe(name).look_up(units.flatten())
    return ids, sum_per_text(units, counts)


def _chunks(batches: Iterator[pa.RecordBatch], name: str, end_id: int, plane_bits: int) -> Iterator[pa.RecordBatch]:
    part, number, before, size = TaskContext.get().partitionId(), 0, 0, 0
    doc_ids: list[int] = []
    lengths: list[int] = []
    arrays: list[np.ndarray] = []

    def chunk() -> pa.RecordBatch:
        ids = np.concatenate(arrays)
        row = {
            "part": part, "chunk": number, "first_id": before, "n_ids": len(ids), "plane_bits": plane_bits,
            "planes": to_planes(ids, plane_bits), "doc_ids": doc_ids, "doc_lengths": lengths,
        }
        return pa.RecordBatch.from_pylist([row], _SCHEMA)

    for batch in in_parts(batches, PART_BYTES):
        ids, counts = encode_texts(batch["text"], name)
        ids = np.insert(ids, np.cumsum(counts), end_id)
        counts = counts + 1
        begins = np.cumsum(counts) - counts
        for doc_id, begin, count in zip(batch["doc_id"].to_pylist(), begins.tolist(), counts.tolist()):
            doc_ids.append(doc_id)
            lengths.append(count)
            arrays.append(ids[begin : begin + count])
            size += count
            if size >= CHUNK_IDS:
                yield chunk()
                number, before, size = number + 1, before + size, 0
                doc_ids, lengths, arrays = [], [], []
    if doc_ids:
        yield chunk()


_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("chunk", pa.int32()),
        ("first_id", pa.int64()),
        ("n_ids", pa.int64()),
        ("plane_bits", pa.int32()),
        ("planes", pa.list_(pa.binary())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
    ]
)


def _decoded(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            chunk = {name: batch[name][row].as_py() for name in batch.schema.names}
            ids = from_planes(chunk["planes"], chunk["n_ids"], chunk["plane_bits"])
            lengths = np.array(chunk["doc_lengths"], np.int64)
            begins = np.cumsum(lengths) - lengths
            part = pa.array(np.full(len(lengths), chunk["part"], np.int32))
            columns = {"part": part, "doc_id": pa.array(chunk["doc_ids"], pa.int64()), "start": pa.array(begins + chunk["first_id"])}
            if whole:
                offsets = pa.array(np.append(begins, len(ids)), pa.int32())
                columns["ids"] = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
            else:
                data = memoryview(ids).cast("B")
                columns["n_tokens"] = pa.array(lengths)
                columns["ids_crc32"] = pa.array([zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(begins.tolist(), lengths.tolist())], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)
