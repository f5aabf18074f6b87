"""Spelling variants: words that differ by one letter, found in a trie of letter counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.letters import in_parts
from hearthlens.llm.staging import staged

#: Texts are counted in groups of about this many bytes.
PART_BYTES = 1 << 23
#: Letters form a group if their codes end in the same five bits, so each of a to z has its own.
GROUPS = 32
#: Levels of the trie: the groups of these letters first, which split the words best, then all others.
_FIRST = "etaoinrslduchmpgbyfvkw"
_ORDER = list(dict.fromkeys([*(ord(letter) % GROUPS for letter in _FIRST), *range(GROUPS)]))
_PLACE = np.argsort(_ORDER)
#: Letters of one group that are told apart; words with more of them only meet more candidates.
MOST = 60
#: Levels above the subtrees that are searched by tasks, and words of a subtree for each task.
CUT = 4
#: Letters of one group that subtrees tell apart, so there are at most 8 ** 4 of them.
TOP = 7
BLOCK = 20_000
#: Words below which a node of the trie isn't split further.
LEAF = 8


def count_words(docs: DataFrame, letters: str = r"A-Za-z\x{C0}-\x{FF}", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """The words of ``docs`` (text) of at least ``min_length`` letters that occur ``min_count`` times: word and n.

    A word is a run of ``letters``, with A-Z in lower case. NULL has no words, and repeated rows count each
    time. An empty table gives an empty result. Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, PART_BYTES):
            spaced = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(batch["text"], "")), f"[^{letters}]+", " ")
            words = pc.split_pattern(spaced, " ").flatten()
            yield pa.RecordBatch.from_struct_array(words.filter(pc.greater_equal(pc.utf8_length(words), min_length)).value_counts()).rename_columns(["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The spelling that each of ``words`` (word, n) is a variant of, if any.

    Two words are near if exactly one letter has to be inserted, deleted or replaced. A word's form is
    the near word that occurs most often (ties: the first in code point order), if that is at
    least ``ratio`` times as often as the word itself. Returns word, n, form, root (following forms to the last; the word
    itself if it has none), n_near (near words) and form_n. Words should be distinct; NULL has no
    near words. An empty table gives an empty result. Other columns are ignored.

    A word leads through a trie by how many letters it has of each group. Near words have at most one letter
    too many and one too few, so a depth-first search that may spend one of each finds them all,
    and few others, which are then compared letter by letter. The first ``CUT`` levels of the trie
    deal the words to tasks: a word is sent to every subtree it can reach, and a subtree of more
    than ``BLOCK`` words is shared out among several tasks.
    """
    words = staged(words.select("word", F.col("n").cast("long").alias("n")), "words")
    reached = words.filter("word IS NOT NULL").mapInArrow(_reach, "word string, n long, home long, subtrees array<long>")
    reached = staged(reached, "reached")
    blocks = reached.groupBy(F.col("home").alias("subtree")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    dealt = (
        reached.select("word", "n", "home", F.explode("subtrees").alias("subtree"))
        .join(F.broadcast(blocks), "subtree")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        .select("subtree", "block", "word", "n", ((F.col("home") == F.col("subtree")) & (F.col("block") == block)).alias("lives"))
    )
    found = dealt.groupBy("subtree", "block").applyInArrow(_near_words, "word string, n_near long, form_n long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    frequent = -F.col("best.col1") >= ratio * F.col("n")
    formed = staged(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.when(frequent, F.col("best.form")).alias("form"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.col1")).alias("form_n"),
        ),
        "formed",
    )
    return formed.join(_roots(formed), "word", "left").select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """The last form of every word that has one: word and root.

    Each round doubles the number of steps taken, and the rounds end when no root has a form of its own.
    """
    roots = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = staged(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words, and where each begins and how many it has."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    return codes, np.cumsum(lengths) - lengths, lengths


def _group_counts(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many letters of each group every word has, up to ``MOST``; one row per word."""
    places = np.repeat(np.arange(len(lengths)) * GROUPS, lengths) + _PLACE[codes % GROUPS]
    return np.minimum(np.bincount(places, minlength=len(lengths) * GROUPS), MOST).astype(np.int8).reshape(-1, GROUPS)


def _reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, the subtree where it lives and all subtrees where near words can live."""
    one = np.eye(CUT, dtype=np.int64)
    steps = np.unique(np.concatenate([np.zeros((1, CUT), np.int64), one, -one, (one[:, None] - one).reshape(-1, CUT)]), axis=0)
    place = (TOP + 3) ** np.arange(CUT)
    for batch in batches:
        codes, _, lengths = _letters(batch["word"])
        counts = np.minimum(_group_counts(codes, lengths)[:, :CUT], TOP).astype(np.int64)
        reached = counts[:, None, :] + steps
        inside = (reached >= 0).all(axis=2)
        ends = np.concatenate([[0], np.cumsum(inside.sum(axis=1))])
        subtrees = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((reached @ place)[inside]))
        yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(counts @ place), subtrees], ["word", "n", "home", "subtrees"])


def search(tree: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row of ``words`` and a row of ``tree`` with at most one letter too many and one too few.

    Both hold letter counts; the rows of ``tree`` are sorted, so each node of the trie is a stretch of them. All
    words that reach a node go on together, with what they have spent.
    """
    none = np.zeros(len(words), np.int8)
    waiting = [(0, 0, len(tree), np.arange(len(words)), none, none)]
    while waiting:
        level, first, last, who, over, under = waiting.pop()
        if last - first <= LEAF or level == GROUPS:
            step = max(1, 32_768 // (last - first))
            for low in range(0, len(who), step):
                part = slice(low, low + step)
                more = words[who[part], None, level:] - tree[None, first:last, level:]
                surplus = np.maximum(more, 0).sum(axis=2, dtype=np.int16) + over[part, None]
                deficit = surplus - over[part, None] - more.sum(axis=2, dtype=np.int16) + under[part, None]
                found, leaf = np.nonzero((surplus <= 1) & (deficit <= 1))
                yield who[part][found], leaf + first
            continue
        column, own = tree[first:last, level], words[who, level]
        values, begins = np.unique(column, return_index=True)
        for value, begin, end in zip(values, begins, [*begins[1:], last - first]):
            spent = own - value
            more, less = over + (spent > 0) * spent, under - (spent < 0) * spent
            able = np.flatnonzero((more <= 1) & (less <= 1))
            if len(able):
                waiting.append((level + 1, first + int(begin), first + int(end), who[able], more[able], less[able]))


def one_letter_apart(codes: np.ndarray, begins: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b``, given by number, differ by exactly one letter inserted, deleted or replaced."""
    swap = lengths[a] > lengths[b]
    short, long = np.where(swap, b, a), np.where(swap, a, b)
    out = np.zeros(len(a), bool)
    order = np.argsort(lengths[long], kind="stable")
    low = 0
    while low < len(order):
        # Words of similar length are compared as one table of at most about 4 million letters.
        high = min(len(order), low + 200_000)
        while (high - low) * lengths[long[order[high - 1]]] > 1 << 22 and high - low > 1:
            high = low + (high - low) // 2
        pairs = order[low:high]
        s, t = short[pairs], long[pairs]
        place = np.arange(lengths[t].max())
        within = place < lengths[s][:, None]
        letters = codes[np.minimum(begins[s][:, None] + place, len(codes) - 1)]
        same = (letters == codes[np.minimum(begins[t][:, None] + place, len(codes) - 1)]) | ~within
        shifted = (letters == codes[np.minimum(begins[t][:, None] + place + 1, len(codes) - 1)]) | ~within
        replaced = (~same).sum(axis=1) == 1
        inserted = (np.logical_and.accumulate(same, axis=1) | shifted).all(axis=1)
        out[pairs] = np.where(lengths[s] == lengths[t], replaced, (lengths[t] == lengths[s] + 1) & inserted)
        low = high
    return out


def _near_words(table: pa.Table) -> pa.Table:
    """For each word of one part of the trie, how many near words live there and the most frequent of them."""
    table = table.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    words = table["word"].combine_chunks()
    codes, begins, lengths = _letters(words)
    counts = _group_counts(codes, lengths)
    living = np.flatnonzero(table["lives"].to_numpy())
    living = living[np.lexsort(counts[living].T[::-1])]
    near, first = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for own, other in search(counts[living], counts) if len(living) else ():
        other = living[other]
        close = one_letter_apart(codes, begins, lengths, own, other)
        near += np.bincount(own[close], minlength=len(words))
        np.minimum.at(first, own[close], other[close])
    some = np.flatnonzero(near)
    forms = table.take(pa.array(first[some]))
    return pa.table({"word": words.take(pa.array(some)), "n_near": near[some], "form_n": forms["n"], "form": forms["word"]})
