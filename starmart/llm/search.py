"""Ranked lexical search: the best documents of a corpus for every item of a query set.

A term of a document counts more the rarer it is in the corpus, the more often it
occurs in the document, and the shorter the document is. Length enters only through
the integer normaliser ``m``, so documents with equal ``m`` form a *stratum* in which
a term's contribution depends on its frequency alone.

1. One pass over the texts counts each document's terms and the occurrences of the
   searched terms. Totals give every term's weight and every document's ``m``.
2. The index deals documents by ``m``. A row holds a piece of one stratum: its
   documents and, for every term, the postings in runs of equal frequency.
3. A search computes one impact per frequency of a stratum. The largest impacts give
   an upper bound of the scores in it. Strata are visited in order of these bounds,
   and those that cannot reach an item's best documents so far are skipped.

Every task returns its best documents per item, so results, not postings, are
shuffled. Large query sets are searched in blocks of items.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import read_table, stored

#: A term: letters and digits of ASCII, and every character beyond it.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents returned per item.
BEST = 10
#: Part of the normaliser that grows with a document's length, in percent.
LENGTH_PERCENT = 90
#: About how many terms of items are searched in one pass over the corpus, and how many are scored at once.
BLOCK_TERMS, SCORED_TERMS = 400_000, 16_000
#: Most documents in a piece of a stratum, and the postings that a task holds before it searches them.
PIECE_DOCUMENTS, HELD_POSTINGS = 512, 4_000_000
#: Stands for a missing id during a search.
NO_ID = -(2**63)

_LETTERS = (string.digits + string.ascii_letters).encode()
#: Lower-cases A to Z and turns every other ASCII character outside terms into a space.
_FOLDED = bytes(c if c > 127 else ord(chr(c).lower()) if c in _LETTERS else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()


def item_terms(items: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item_id, term) for the distinct terms of every item; ``NO_ID`` stands for a missing id."""
    lower = F.translate(F.col(text_col).cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    found = F.regexp_extract_all(lower, F.lit(f"({TERM})"))
    item_id = F.coalesce(F.col(item_col).cast("long"), F.lit(NO_ID)).alias("item_id")
    return items.select(item_id, F.explode(found).alias("term")).distinct()


def counted_terms(docs: DataFrame, number: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Documents that hold terms: doc_id, n (terms with repeats), and the numbered terms with their frequencies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, terms, tfs = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms_of(text.as_py())
                if words:
                    counts = Counter(map(number.get, words))
                    counts.pop(None, None)
                    ids.append(doc_id), sizes.append(len(words))
                    terms.append(np.fromiter(counts.keys(), np.int32, len(counts)))
                    tfs.append(np.fromiter(counts.values(), np.int32, len(counts)))
            lists = pa.list_(pa.int32())
            arrays = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, lists), pa.array(tfs, lists)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n", "terms", "tfs"])

    chosen = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    return chosen.mapInArrow(run, "doc_id long, n long, terms array<int>, tfs array<int>")


def document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each numbered term. Each task sends one count per term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "df"])

    found = np.zeros(n_terms, np.int64)
    for row in counted.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        found[row[0]] = row[1]
    return found


def stratified_index(counted: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """The index of ``counted``: one row per piece of a stratum.

    ``term``, ``tf`` and ``size`` describe runs of postings, by term and then by
    falling frequency; ``place`` holds the postings, as positions in ``doc_ids``.
    """

    def piece(m: int, ids: list, terms: list, tfs: list) -> pa.RecordBatch:
        term, tf = np.concatenate(terms), np.concatenate(tfs)
        place = np.repeat(np.arange(len(ids), dtype=np.int32), [len(t) for t in terms])
        order = np.lexsort((place, -tf, term))
        term, tf, place = term[order], tf[order], place[order]
        first = np.nonzero(np.append(True, (np.diff(term) != 0) | (np.diff(tf) != 0)))[0] if len(term) else np.zeros(0, int)
        row = {"m": m, "doc_ids": ids, "term": term[first], "tf": tf[first],
               "size": np.diff(np.append(first, len(term))), "place": place}
        return pa.RecordBatch.from_pylist([row], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, terms, tfs = None, [], [], []
        for batch in batches:
            columns = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3)
            for m, doc_id, some_terms, some_tfs in zip(*columns):
                if ids and (m != current or len(ids) == PIECE_DOCUMENTS):
                    yield piece(current, ids, terms, tfs)
                    ids, terms, tfs = [], [], []
                current = m
                ids.append(doc_id)
                terms.append(some_terms.values.to_numpy()), tfs.append(some_tfs.values.to_numpy())
        if ids:
            yield piece(current, ids, terms, tfs)

    numbers = pa.list_(pa.int32())
    schema = pa.schema([("m", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("term", numbers), ("tf", numbers),
                        ("size", numbers), ("place", numbers)])
    # As a decimal, the product cannot overflow.
    grown = F.expr(f"(cast(n as decimal(38,0)) * {LENGTH_PERCENT} * {n_docs}) div {max(n_terms, 1)}")
    measured = counted.select((100 - LENGTH_PERCENT + grown).alias("m"), "doc_id", "terms", "tfs")
    # A stratum may hold most documents, so ids split it over tasks.
    dealt = measured.repartitionByRange("m", "doc_id", F.xxhash64("terms", "tfs")).sortWithinPartitions("m", "doc_id")
    return dealt.mapInArrow(
        run, "m long, doc_ids array<long>, term array<int>, tf array<int>, size array<int>, place array<int>"
    )


@dataclass
class Piece:
    """A piece of a stratum, ready for scoring."""

    doc_ids: np.ndarray
    place: np.ndarray
    impact: np.ndarray
    terms: np.ndarray
    start: np.ndarray
    best: np.ndarray

    @staticmethod
    def of(m: int, doc_ids: np.ndarray, term: np.ndarray, tf: np.ndarray, size: np.ndarray, place: np.ndarray) -> "Piece":
        levels, level = np.unique(tf.astype(np.int64), return_inverse=True)
        impact = (10**9 * levels // (1000 * levels + 8 * m))[level]
        terms, first = np.unique(term, return_index=True)
        start = np.append(np.append(0, np.cumsum(size))[first], len(place)).astype(np.int64)
        # The first run of a term has its largest frequency.
        return Piece(doc_ids, place, np.repeat(impact, size).astype(float), terms, start, impact[first].astype(float))


@dataclass
class Items:
    """Some items with their weighted terms, and the best documents found for them so far."""

    item: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    found: np.ndarray = field(default_factory=lambda: np.zeros((3, 0), np.int64))

    def __post_init__(self) -> None:
        self.ids, self.first = np.unique(self.item, return_index=True)
        self.owner = np.searchsorted(self.ids, self.item)
        self.needed = np.ones(len(self.ids))

    def bounds(self, piece: Piece) -> np.ndarray:
        """The highest score that a document of ``piece`` could have, for each item."""
        at = np.searchsorted(piece.terms, self.term).clip(max=max(len(piece.terms) - 1, 0))
        best = np.where(piece.terms[at] == self.term, piece.best[at], 0) if len(piece.terms) else np.zeros(len(self.term))
        return np.add.reduceat(self.weight * best, self.first)

    def visit(self, piece: Piece, bounds: np.ndarray) -> None:
        """Score the piece for the items whose bound may still reach their best documents."""
        chosen = bounds >= self.needed
        used = np.nonzero(chosen[self.owner] & np.isin(self.term, piece.terms))[0]
        if not len(used):
            return
        at = np.searchsorted(piece.terms, self.term[used])
        count = piece.start[at + 1] - piece.start[at]
        before = np.cumsum(count) - count
        posting = np.arange(count.sum()) + np.repeat(piece.start[at] - before, count)
        row = np.cumsum(chosen) - 1
        cell = np.repeat(row[self.owner[used]] * len(piece.doc_ids), count) + piece.place[posting]
        gain = np.repeat(self.weight[used], count) * piece.impact[posting]
        # Sums of whole numbers below 2 ** 53 are exact.
        scores = np.bincount(cell, gain, chosen.sum() * len(piece.doc_ids)).reshape(-1, len(piece.doc_ids))
        item, place = np.nonzero(scores >= self.needed[chosen][:, None])
        if len(item):
            owner = np.nonzero(chosen)[0][item]
            self.keep(np.stack([owner, scores[item, place].astype(np.int64), piece.doc_ids[place]]))

    def keep(self, more: np.ndarray) -> None:
        """Add (item, score, document) columns and keep the best of each item."""
        found = np.concatenate([self.found, more], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, rank < BEST]
        full = found[:, rank == BEST - 1]
        self.needed[full[0]] = full[1]


def best_documents(index: DataFrame, item: np.ndarray, term: np.ndarray, weight: np.ndarray) -> DataFrame:
    """The best documents of each task: item (a number), score, doc_id. The arrays are sorted by item."""
    cuts = np.unique(np.searchsorted(item, item[::SCORED_TERMS]))
    slices = [slice(a, b) for a, b in zip(cuts, np.append(cuts[1:], len(item)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, postings = [Items(item[s], term[s], weight[s]) for s in slices], [], 0

        def search() -> None:
            for part in parts:
                bounds = [part.bounds(piece) for piece in held]
                for at in sorted(range(len(held)), key=lambda i: -bounds[i].sum()):
                    part.visit(held[at], bounds[at])
            held.clear()

        for batch in batches:
            for row in range(len(batch)):
                lists = [batch.column(c)[row].values.to_numpy() for c in range(1, 6)]
                held.append(Piece.of(batch.column(0)[row].as_py(), *lists))
                postings += len(lists[-1])
                if postings >= HELD_POSTINGS:
                    search()
                    postings = 0
        search()
        for part in parts:
            columns = [pa.array(part.ids[part.found[0]]), pa.array(part.found[1]), pa.array(part.found[2])]
            yield pa.RecordBatch.from_arrays(columns, names=["item", "score", "doc_id"])

    return index.mapInArrow(run, "item long, score long, doc_id long")


def ranked_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``BEST`` highest-scoring documents of each item: item_id, rank from 1, doc_id, score.

    Equal scores rank by ascending id, missing ids first. Documents without terms,
    null texts among them, are never found and count nowhere; rows that repeat an id
    are documents of their own. Rows of ``items`` that repeat an id, or have none,
    are one item. Items that match nothing have no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    wanted = stored(item_terms(items, item_col, item_text_col), "item-terms")
    blocks = max(1, math.ceil(wanted.count() / BLOCK_TERMS))
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        pairs = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if not pairs:
            continue
        names, term = np.unique([pair["term"] for pair in pairs], return_inverse=True)
        item = np.array([pair["item_id"] for pair in pairs], np.int64)
        counted = counted_terms(docs, {name.encode(): i for i, name in enumerate(names.tolist())}, id_col, text_col)
        counted = stored(counted, "term-counts")
        n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).head()
        df = document_frequencies(counted, len(names)).tolist()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df], float)
        order = np.lexsort((term, item))
        index = stratified_index(counted, n_docs, n_terms)
        best = best_documents(index, item[order], term[order], weights[term[order]])
        # At most BEST rows per item and task.
        order_of_item = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        placed = best.withColumn("rank", F.row_number().over(order_of_item)).where(F.col("rank") <= BEST)
        no_id = F.lit(NO_ID)
        ranked = ranked.union(placed.select(F.nullif("item", no_id), "rank", F.nullif("doc_id", no_id), "score"))
    return ranked


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every item of the benchmark table."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
