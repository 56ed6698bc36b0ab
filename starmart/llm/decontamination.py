"""Find benchmark passages in documents, also with small edits.

By the q-gram lemma, a passage of m characters that occurs with at most k edits
shares at least m - q + 1 - k * q of its q-grams with the place where it occurs,
and these lie on neighbouring diagonals (position in the text less position in
the passage). Shared q-grams are therefore counted in overlapping bands of
diagonals. Bands that reach the bound are verified by aligning the passage
within the band. With edits, short passages would turn up in any text, so they must
occur unchanged and as whole words.

Benchmarks are searched in blocks of bounded size: each block becomes an index
that every task holds, and each pass reads all documents. A pass is stored before
the next block is read, so only one index exists at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table, stored

#: Characters in a q-gram, and edits allowed for every hundred characters of a passage.
Q, EDIT_PERCENT = 8, 10
#: Shorter passages must occur unchanged. Clean texts hold such phrases too, so they don't make a text a leak.
MIN_CHARS = 32
#: Characters of benchmark text in an index.
BLOCK_CHARS = 8_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


def normal_form(text: str | None) -> bytes:
    """Lower-case UTF-8 text with single spaces, in which passages are searched."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").split())


def grams(text: bytes) -> np.ndarray:
    """The q-gram at every position as one number."""
    if len(text) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(text) - Q + 1, "<u8", text, strides=(1,))


def best_alignment(passage: bytes, window: bytes, width: int, budget: int | None = None) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into part of ``window``, and where that part ends.

    The alignment may start at any of the first ``width`` positions and stays
    within ``width`` diagonals. It is given up once it must take more than ``budget`` edits.
    """
    text = np.full(len(passage) + width, -1, np.int16)
    known = np.frombuffer(window[: len(text)], np.uint8)
    text[: len(known)] = known
    steps = np.arange(width)
    # costs[d]: fewest edits for the passage so far, ended at text position (passage position + d).
    costs = np.zeros(width, np.int64)
    for i, char in enumerate(passage):
        replaced = costs + (text[i : i + width] != char)
        np.minimum(replaced[:-1], costs[1:] + 1, out=replaced[:-1])
        costs = np.minimum.accumulate(replaced - steps) + steps
        if budget is not None and i % 8 == 0 and costs.min() > budget:
            return budget + 1, 0
    end = int(costs.argmin())
    return int(costs[end]), len(passage) + end


class PassageIndex:
    """Positions of all q-grams of some passages."""

    def __init__(self, item_ids: list, passages: list[bytes]):
        self.item_ids, self.passages = item_ids, passages
        lengths = np.array([len(p) for p in passages], np.int64)
        self.edits = np.minimum(lengths * EDIT_PERCENT // 100, (lengths - Q) // Q)
        self.needed = lengths - Q + 1 - self.edits * Q
        keys = [grams(p) for p in passages]
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.item = np.repeat(np.arange(len(passages)), [len(k) for k in keys])[order]
        self.offset = np.concatenate([np.arange(len(k)) for k in keys])[order]
        self.keys, self.first, self.count = np.unique(np.concatenate(keys)[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys * _MIX >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """(passage number, start, end, edits) of every passage in ``text``; its best place if there are several."""
        found = grams(text)
        places = np.nonzero(self.filter[found * _MIX >> np.uint64(64 - _FILTER_BITS)])[0]
        if len(places) < self.needed.min():
            return []
        slot = np.minimum(np.searchsorted(self.keys, found[places]), len(self.keys) - 1)
        known = self.keys[slot] == found[places]
        places, slot = places[known], slot[known]
        repeats = self.count[slot]
        posting = np.repeat(self.first[slot] - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
        item = self.item[posting]
        diagonal = np.repeat(places, repeats) - self.offset[posting] + len(text)
        # Bands are two budgets wide and start every budget, so any run of a budget's diagonals lies in one of them.
        half = self.edits[item] + 1
        item, band = np.concatenate([item, item]), diagonal // half
        keys = item * (1 << 40) + np.concatenate([band, band - 1]) + 1
        # Counting by a short hash first never misses a full band, and leaves few hits to sort.
        bits = np.uint64(64 - max(12, len(keys).bit_length() + 2))
        cell = (keys.astype(np.uint64) * _MIX >> bits).astype(np.int64)
        keys = keys[np.bincount(cell)[cell] >= self.needed[item]] if len(keys) else keys
        keys, hits = np.unique(keys, return_counts=True)
        best: dict[int, tuple[int, int, int]] = {}
        for key in keys[hits >= self.needed[keys >> 40]].tolist():
            number, band_start = key >> 40, (key & (1 << 40) - 1) - 1
            budget = int(self.edits[number])
            if number in best and best[number][2] == 0:
                continue
            if (place := text.find(self.passages[number])) >= 0:
                best[number] = (place, place + len(self.passages[number]), 0)
                continue
            start = band_start * (budget + 1) - len(text)
            pad = max(0, -start)
            window = b"\xff" * pad + text[max(0, start) : start + len(self.passages[number]) + 2 * budget + 2]
            edits, end = best_alignment(self.passages[number], window, 2 * budget + 2, budget)
            if edits <= budget and edits < best.get(number, (0, 0, budget + 1))[2]:
                stop = min(start + end, len(text))
                best[number] = (max(0, stop - len(self.passages[number])), stop, edits)
        return [(number, *place) for number, place in sorted(best.items())]


class PhraseIndex:
    """Short passages, found where they occur unchanged as whole words."""

    def __init__(self, item_ids: list, passages: list[bytes]):
        self.item_ids, self.phrases = item_ids, ahocorasick.Automaton()
        for number, passage in enumerate(passages):
            # One character per byte, so that places are counted in bytes.
            phrase = f" {passage.decode('latin-1')} "
            self.phrases.add_word(phrase, (len(passage), [*self.phrases.get(phrase, (0, []))[1], number]))
        self.phrases.make_automaton()

    def find(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """(passage number, start, end, 0) of every passage in ``text``; its first place if there are several."""
        first: dict[int, tuple[int, int, int]] = {}
        for last, (length, numbers) in self.phrases.iter(f" {text.decode('latin-1')} "):
            for number in numbers:
                first.setdefault(number, (last - 1 - length, last - 1, 0))
        return [(number, *place) for number, place in sorted(first.items())]


FOUND = "doc_id long, item_id string, start long, end long, edits long"


def search_block(
    docs: DataFrame, indexes: Broadcast[list[PassageIndex | PhraseIndex]], id_col: str, text_col: str
) -> DataFrame:
    """Passages of one block's indexes in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                form = normal_form(text.as_py())
                for index in indexes.value:
                    rows += [(doc_id, index.item_ids[number], *place) for number, *place in index.find(form)]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "start", "end", "edits"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, FOUND)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 1
) -> DataFrame:
    """Rows of doc_id, item_id, start, end (bytes of the normal form) and edits for every passage in every document.

    Case and the kind of white space do not matter. Null and empty texts hold no
    passages; benchmark texts that are null or have under ``min_chars`` bytes are not searched.
    Repeated rows on either side are reported each. Empty tables give no rows.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null")
    size = items.agg(F.sum(F.char_length("text"))).head()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        known = [(row["item_id"], normal_form(row["text"])) for row in part]
        short = [(item, passage) for item, passage in known if max(1, min_chars) <= len(passage) < MIN_CHARS]
        long = [(item, passage) for item, passage in known if len(passage) >= max(MIN_CHARS, min_chars)]
        indexes = [kind(*map(list, zip(*part))) for kind, part in ((PhraseIndex, short), (PassageIndex, long)) if part]
        if not indexes:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(indexes)
        matches = search_block(docs, shared, id_col, text_col)
        if blocks > 1:
            matches = stored(matches, "block-matches")
            shared.destroy()
        found.append(matches)
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], FOUND)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage of ``MIN_CHARS`` bytes or more, unchanged.

    Texts are told apart by a checksum, so rows without an id are judged too.
    """
    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text").where("text is not null")
    leaks = stored(find_passages(keyed, benchmark, "text_key", min_chars=MIN_CHARS), "leaks").select(F.col("doc_id").alias("leak")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    return rows.join(leaks, F.col("text_key") == F.col("leak"), "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
