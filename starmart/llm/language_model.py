"""Score texts with a hidden Markov language model trained on the corpus.

Word counts cover the whole corpus. The model itself works on a bounded set of
*symbols*: each of the most frequent words is one, the other repeated words are
grouped by their last letters, and one symbol stands for words seen once or never.
Latent states, such as languages or registers, emit symbols; a symbol emits its
words in proportion to their counts. The probability of a text is therefore exact
and covers every word, while the model stays small enough for every task.

Documents are kept in batches. A batch lists its distinct words once, so counting
and looking up words moves one row per batch and word, not one per token.
Baum-Welch steps compute expected counts in every partition and add them up. The
recursions run through whole texts, one token of every text at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table, stored

#: Latent states and Baum-Welch steps.
STATES, STEPS = 6, 6
#: Words with a symbol of their own, and groups of other words by ending.
OWN_WORDS, ENDINGS = 4096, 512
RARE = OWN_WORDS + ENDINGS
SYMBOLS = RARE + 1
#: Tokens in a batch of documents, and tokens that the recursions hold in memory at a time (one text at least).
BATCH_TOKENS, HELD_TOKENS = 2_000_000, 500_000
#: Tokens between two scalings in the recursions. Even the rarest symbols leave products of so many chances within range.
SCALED = 8
#: Added to counts in the base score.
BASE_PRIOR = 0.1

#: No word holds white space, so this one stands for the end of a text.
END = b"\n"

BATCHES = "batch long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, distinct long, slots binary, words binary, counts binary, endings binary"


def squeeze(numbers: np.ndarray) -> bytes:
    """``numbers`` as compressed bytes. The high bytes of small numbers are alike, so they stand together."""
    size = numbers.dtype.itemsize
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, size).T), codec="zstd", asbytes=True)


def unsqueeze(data: bytes, kind: str, n: int) -> np.ndarray:
    """The ``n`` numbers of type ``kind`` that ``squeeze`` wrote."""
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, n * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, n).T).view(kind).reshape(n)


def distinct_words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending groups of the distinct words of ``text``, and each token's place among them."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    tokens.append(END)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    words, first, slots = np.unique(hashes, return_index=True, return_inverse=True)
    return words, np.array([zlib.crc32(tokens[i][-2:]) % ENDINGS for i in first], "<u2"), slots.astype("<u4")


def batch_documents(docs: DataFrame) -> DataFrame:
    """Batches of ``docs`` (doc_id, held_out, text): token slots, and the distinct words behind the slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId() << 32, 0
        ids, held, texts, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            words, endings, slots = map(np.concatenate, zip(*texts))
            lengths, distinct = np.array([(len(text[2]), len(text[0])) for text in texts]).T
            slots += np.repeat((np.cumsum(distinct) - distinct).astype("<u4"), lengths)
            words, first, place = np.unique(words, return_index=True, return_inverse=True)
            # Frequent words come first: most slots are then small numbers, which take less room.
            order = np.argsort(-np.bincount(place[slots]), kind="stable")
            rank = np.empty(len(order), "<u4")
            rank[order] = np.arange(len(order))
            slots = rank[place[slots]]
            learned = np.repeat(~np.array(held, bool), lengths)
            row = {
                "batch": part + made,
                "doc_ids": ids,
                "held_out": held,
                "lengths": lengths.tolist(),
                "distinct": len(words),
                "slots": squeeze(slots),
                "words": words[order].tobytes(),
                "counts": squeeze(np.bincount(slots[learned], minlength=len(words)).astype("<i8")),
                "endings": squeeze(endings[first[order]]),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                # Words are kept as numbers: a batch of them as Python strings would take ten times the memory.
                ids.append(doc_id), held.append(out), texts.append(distinct_words(text.as_py()))
                size += len(texts[-1][2])
                if size >= BATCH_TOKENS:
                    yield close()
                    ids, held, texts, size, made = [], [], [], 0, made + 1
        if ids:
            yield close()

    binary = [(name, pa.binary()) for name in ("slots", "words", "counts", "endings")]
    schema = pa.schema([("batch", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                        ("lengths", pa.list_(pa.int64())), ("distinct", pa.int64()), *binary])
    return docs.select("doc_id", "held_out", "text").mapInArrow(run, BATCHES)


def list_words(batches: DataFrame) -> DataFrame:
    """One row per batch and distinct word: the word's slot, its ending, and its training tokens in the batch (``own``)."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["batch", "slot", "word", "own", "ending"]
        for row in (rows_.slice(i, 1) for rows_ in rows for i in range(len(rows_))):
            batch, words, counts, endings = (row.column(i)[0].as_py() for i in range(4))
            words = np.frombuffer(words, "<i8")
            columns = [np.full(len(words), batch), np.arange(len(words), dtype=np.int32), words,
                       unsqueeze(counts, "<i8", len(words)), unsqueeze(endings, "<u2", len(words)).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return batches.select("batch", "words", "counts", "endings").mapInArrow(
        run, "batch long, slot int, word long, own long, ending int"
    )


@dataclass
class Vocabulary:
    """Corpus totals of training tokens.

    ``counts`` has a row (word, n) per distinct word, and ``own`` a row (word,
    symbol, n) per frequent one. ``totals`` has the tokens of each symbol.
    """

    tokens: int
    words: int
    counts: DataFrame
    own: DataFrame
    totals: np.ndarray
    unseen: float


def build_vocabulary(listed: DataFrame) -> Vocabulary:
    """Totals over all training tokens; only bounded summaries leave the executors."""
    summed = listed.where("own > 0").groupBy("word").agg(F.sum("own").alias("n"), F.min("ending").alias("ending"))
    words = stored(summed, "lm-words")
    once, twice = F.sum((F.col("n") == 1).cast("long")), F.sum((F.col("n") == 2).cast("long"))
    total = words.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"), once.alias("once"), twice.alias("twice")).head()
    top = words.where("n > 1").orderBy(F.desc("n"), "word").limit(OWN_WORDS).select("word", "n").collect()
    rows = [(r["word"], i, r["n"]) for i, r in enumerate(top)]
    own = stored(listed.sparkSession.createDataFrame(rows, "word long, symbol int, n long"), "own-words")
    totals = np.zeros(SYMBOLS)
    totals[: len(top)] = [r["n"] for r in top]
    rest = words.where("n > 1").join(F.broadcast(own.select("word")), "word", "left_anti")
    for row in rest.groupBy("ending").agg(F.sum("n").alias("n")).collect():
        totals[OWN_WORDS + row["ending"]] = row["n"]
    totals[RARE] = total["once"] or 0
    # Words seen once foretell how often new words come; words seen twice how often those seen once come again.
    unseen = totals[RARE] / max(totals[RARE] + 2 * (total["twice"] or 0), 1)
    return Vocabulary(total["n"] or 0, total["v"], words.select("word", "n"), own, totals, unseen if totals[RARE] else 1.0)


CODED = "doc_ids array<long>, held_out array<boolean>, lengths array<long>, symbols binary, known array<long>, base array<double>, within array<double>"


def code_symbols(batches: DataFrame, listed: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Batches as symbols, with each document's known tokens, base score, and log10 chance of its words given the symbols."""
    n, v, unseen, totals = (getattr(vocabulary, x) for x in ("tokens", "words", "unseen", "totals"))
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())),
                        ("symbols", pa.binary()), ("known", pa.list_(pa.int64())), ("base", pa.list_(pa.float64())),
                        ("within", pa.list_(pa.float64()))])

    def code(batch: pa.Table, words: pa.Table) -> pa.Table:
        # Most words of a batch are in no other one, so its own counts are their totals. ``words`` lists the others.
        distinct = batch["distinct"][0].as_py()
        counts, ending = (unsqueeze(batch[name][0].as_py(), kind, distinct).astype(np.int64) for name, kind in (("counts", "<i8"), ("endings", "<u2")))
        own, codes, places = np.full(len(counts), -1), words["code"].to_numpy(), words["slot"].to_numpy()
        frequent = codes < 0
        own[places[frequent]] = -1 - codes[frequent]
        counts[places] = np.where(frequent, totals[np.where(frequent, -1 - codes, 0)], codes)
        symbol = np.where(own >= 0, own, np.where(counts > 1, OWN_WORDS + ending, RARE))
        base = np.log10((counts + BASE_PRIOR) / (n + BASE_PRIOR * (v + 1)))
        grouped = counts / np.maximum(totals[OWN_WORDS + ending], 1)
        rare = np.where(counts == 1, (1 - unseen) / max(totals[RARE], 1), unseen)
        within = np.log10(np.where(own >= 0, 1.0, np.where(counts > 1, grouped, np.maximum(rare, 1e-300))))
        row = {name: batch[name][0].as_py() for name in ("doc_ids", "held_out", "lengths")}
        slots = unsqueeze(batch["slots"][0].as_py(), "<u4", sum(row["lengths"]))
        starts = np.cumsum(row["lengths"]) - row["lengths"]
        row["symbols"] = squeeze(symbol[slots].astype("<u2"))
        row["known"] = np.add.reduceat((counts > 0).astype(np.int64)[slots], starts)
        row["base"], row["within"] = np.add.reduceat(base[slots], starts), np.add.reduceat(within[slots], starts)
        return pa.Table.from_pylist([row], schema=schema)

    # Frequent words are in nearly every batch, so only the others are joined by a shuffle. A code is a total or, below zero, a symbol.
    own = F.broadcast(vocabulary.own)
    frequent = listed.join(own, "word").select("batch", "slot", (-1 - F.col("symbol")).cast("long").alias("code"))
    others = listed.select("batch", "slot", "word", "own").join(own, "word", "left_anti").join(vocabulary.counts, "word")
    named = frequent.union(others.where("n <> own").select("batch", "slot", F.col("n").alias("code")))
    whole = batches.select("batch", "doc_ids", "held_out", "lengths", "distinct", "slots", "counts", "endings")
    pairs = whole.groupBy("batch").cogroup(named.groupBy("batch"))
    return pairs.applyInArrow(code, CODED)


def texts_together(symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of like length, about ``HELD_TOKENS`` tokens at a time: their places, symbols and lengths."""
    first, order = np.cumsum(lengths) - lengths, np.argsort(lengths, kind="stable")
    groups = np.cumsum(lengths[order]) // HELD_TOKENS
    for texts in np.split(order, np.flatnonzero(np.diff(groups)) + 1):
        n = lengths[texts]
        yield texts, symbols[np.arange(n.sum()) + np.repeat(first[texts] - (np.cumsum(n) - n), n)], n


@dataclass
class HiddenMarkovModel:
    """Chances of a text's first state, of state changes, and of symbols by state."""

    start: np.ndarray
    change: np.ndarray
    emit: np.ndarray

    def forward(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple:
        """Forward recursion, all texts side by side, scaled at every ``SCALED``-th token.

        Tokens are laid out by their position in the text, longest text first, so
        each step reads one block. Returns the texts' order, the blocks' starts and
        sizes, and by place the symbols, their chances by state and the states'
        scaled chances; then the scales by position, and what is left of each
        text's chance at its end.
        """
        order, rank = np.argsort(-lengths, kind="stable"), np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths))
        sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        blocks = np.cumsum(sizes) - sizes
        position = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        laid = np.empty_like(symbols)
        laid[blocks[position] + np.repeat(rank, lengths)] = symbols
        emit = np.take(self.emit, laid, axis=1)
        states, scales = np.empty_like(emit), {}
        now, change = None, np.ascontiguousarray(self.change.T)
        for step, (low, n) in enumerate(zip(blocks.tolist(), sizes.tolist())):
            before = self.start[:, None] if now is None else change @ now[:, :n]
            now = np.multiply(before, emit[:, low : low + n], out=states[:, low : low + n])
            if step % SCALED == SCALED - 1:
                scales[step] = now.sum(axis=0)
                now /= scales[step]
        left = states[:, blocks[lengths[order] - 1] + np.arange(len(order))].sum(axis=0)
        return order, blocks, sizes, laid, emit, states, scales, left

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected first states, state changes and emissions of whole texts."""
        _, blocks, sizes, laid, emit, states, scales, left = self.forward(symbols, lengths)
        changes, back = np.zeros((STATES, STATES)), np.ones((STATES, 1)) / left
        for step in range(len(blocks) - 1, -1, -1):
            low, n = blocks[step], sizes[step]
            behind = back[:, :n]
            states[:, low : low + n] *= behind
            if step:
                ahead = emit[:, low : low + n] * behind
                if step in scales:
                    ahead /= scales[step]
                previous = blocks[step - 1]
                changes += states[:, previous : previous + n] @ ahead.T
                np.matmul(self.change, ahead, out=behind)
        emissions = np.array([np.bincount(laid, weights, SYMBOLS) for weights in states])
        return states[:, : len(lengths)].sum(axis=1), changes * self.change, emissions

    def log10_likelihood(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Exact log10 chance of each text's symbols."""
        order, *_, scales, left = self.forward(symbols, lengths)
        total, found = np.log10(left), np.empty(len(lengths))
        for scale in scales.values():
            total[: len(scale)] += np.log10(scale)
        found[order] = total
        return found


def _texts(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, lengths and held-out marks of one batch of coded documents."""
    lengths = np.array(row["lengths"][0].as_py())
    symbols = unsqueeze(row["symbols"][0].as_py(), "<u2", lengths.sum()).astype(np.int64)
    return symbols, lengths, np.array(row["held_out"][0].as_py(), bool)


def train(coded: DataFrame, overall: np.ndarray) -> HiddenMarkovModel:
    """Baum-Welch over every training text, from a fixed starting point with states that tend to stay.

    ``overall`` has the training tokens of each symbol.
    """
    shapes = [(STATES,), (STATES, STATES), (STATES, SYMBOLS)]
    ends = np.cumsum([math.prod(shape) for shape in shapes])

    def one_step(model: HiddenMarkovModel) -> list[np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(ends[-1])
            for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
                symbols, lengths, held = _texts(row)
                if not held.all():
                    for _, some, n in texts_together(symbols[~np.repeat(held, lengths)], lengths[~held]):
                        totals += np.concatenate([counts.ravel() for counts in model.expected_counts(some, n)])
            used = np.nonzero(totals)[0]
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["cell", "n"])

        counts = coded.select("symbols", "lengths", "held_out").mapInArrow(run, "cell long, n double")
        # One row per model parameter, whatever the size of the corpus.
        summed = counts.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        totals = np.zeros(ends[-1])
        totals[summed["cell"]] = summed["n"]
        return [part.reshape(shape) for part, shape in zip(np.split(totals, ends[:-1]), shapes)]

    present = overall > 0
    present[RARE] = True
    overall = (overall + 0.5) * present / ((overall + 0.5) * present).sum()
    noise = np.exp(np.random.default_rng(7).normal(0, 1, (STATES, SYMBOLS)))
    emit = overall * noise
    change = np.full((STATES, STATES), 0.1 / max(STATES - 1, 1))
    np.fill_diagonal(change, 0.9)
    model = HiddenMarkovModel(np.full(STATES, 1 / STATES), change, emit / emit.sum(axis=1, keepdims=True))
    for _ in range(STEPS):
        starts, changes, emissions = one_step(model)
        # The overall distribution keeps symbols possible in states that have not met them.
        start, change, emit = starts + 0.1, changes + 0.1, emissions + 10 * overall
        model = HiddenMarkovModel(
            start / start.sum(), change / change.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True)
        )
    return model


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of ``docs`` (doc_id, held_out, text), learned from those not held out.

    Returns per row doc_id, held_out, n_tokens (the end counts), n_known (tokens
    seen in training), train_tokens, base_score (smoothed word counts alone) and
    score (the hidden Markov model). Null and empty texts consist of the end
    alone. Repeated rows count and score each. An empty table gives no rows;
    without training texts every word is new.
    """
    chosen = docs.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    batches = stored(batch_documents(chosen), "lm-batches")
    listed = list_words(batches)
    vocabulary = build_vocabulary(listed)
    coded = stored(code_symbols(batches, listed, vocabulary), "lm-symbols")
    model, train_tokens = train(coded, vocabulary.totals), vocabulary.tokens

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in rows for i in range(len(batch))):
            symbols, lengths, held = _texts(row)
            score = row["within"][0].values.to_numpy().copy()
            for texts, some, n in texts_together(symbols, lengths):
                score[texts] += model.log10_likelihood(some, n)
            columns = [row["doc_ids"][0].values, pa.array(held), pa.array(lengths), row["known"][0].values,
                       pa.array(np.full(len(lengths), train_tokens)), row["base"][0].values, pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in SCORES.split(", ")])

    return coded.mapInArrow(run, SCORES)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents table; a tenth of it is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"))
