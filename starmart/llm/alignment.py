"""Alignment of two tokenizers' tokens over a corpus.

Both tokenizers cut the same bytes. The offsets at which tokens of both end cut a
text into *groups*: the shortest runs of tokens that cover the same bytes on either
side. They are found by galloping intersection: each entry of the shorter list of
ends is searched in the longer one by growing steps and then by halving. The ranks
of common ends slice the groups, and their differences are the numbers of tokens
that overlap in each group.

The last tokens of a group end together and count as *linked*. How often two ids are
linked over the whole corpus tells which token of one vocabulary stands for a token
of the other. These counts are read by the tasks in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table, stored
from starmart.llm.words import WordEncoder, byte_level_tokens

#: Words whose ids a Python worker remembers for each tokenizer, about 200 bytes each.
CACHED_WORDS = 300_000
#: Documents that a task aligns at a time, and those whose links it looks up at a time.
BATCH, LOOKED_UP = 200, 1000
#: Rows of the table of id pairs that a task holds at a time, 17 bytes each.
TABLE_PAIRS = 4_000_000


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentence-piece tokenizer (B) that both cut a text after a leading space.

    Neither merges across single spaces and line feeds, so words are encoded once each
    and remembered. Texts with other white space are encoded whole.
    """

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        # Names of special tokens inside texts are plain text.
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a_bytes = byte_level_tokens(self.a)
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self.a_words = WordEncoder(self.a_ids, self.a_bytes, "<i4", CACHED_WORDS)
        self.b_words = WordEncoder(self.b_ids, self.b_bytes, "<i4", CACHED_WORDS)

    def a_ids(self, text: str) -> list[int]:
        return self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def b_ids(self, text: str) -> list[int]:
        # The tokenizer adds a space of its own.
        return self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers for each text; none for null and empty texts and where their bytes differ from the text."""
        # B writes spaces as this character, so it can't tell one from the other.
        plain = [None if text and "\u2581" in text else text for text in texts]
        found = []
        for text, a, b in zip(texts, self.a_words.encode(plain, " "), self.b_words.encode(plain, " ")):
            if a is None or b is None:
                a, b = self.whole(text) if text else (b"", b"")
            found.append((np.frombuffer(a, np.int32), np.frombuffer(b, np.int32)))
        return found

    def whole(self, text: str) -> tuple[bytes, bytes]:
        """Ids of both tokenizers for a text; none if their bytes differ from it."""
        text = " " + text
        a, b = self.a_ids(text), self.b_ids(text)
        same = text.encode("utf-8", "replace") == b"".join(self.a_bytes[i] for i in a) == b"".join(self.b_bytes[i] for i in b)
        return (np.array(a, np.int32).tobytes(), np.array(b, np.int32).tobytes()) if same else (b"", b"")


def gallop(longer: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rank of the first entry of ``longer`` that is not below each entry of ``wanted``.

    All searches advance together. Each starts in proportion to its own rank, steps
    back and then forth by doubling steps, and halves the range that is left.
    """
    n = len(longer)
    low = np.arange(len(wanted)) * n // max(len(wanted), 1)
    step = 1
    while len(late := np.nonzero((low > 0) & (longer[low - 1] >= wanted))[0]):
        low[late] = np.maximum(low[late] - step, 0)
        step *= 2
    high, step = low.copy(), 1
    while len(early := np.nonzero((high < n) & (longer[np.minimum(high, n - 1)] < wanted))[0]):
        low[early] = high[early] + 1
        high[early] = np.minimum(high[early] + step, n)
        step *= 2
    while len(left := np.nonzero(low < high)[0]):
        middle = (low[left] + high[left]) // 2
        below = longer[middle] < wanted[left]
        low[left[below]] = middle[below] + 1
        high[left[~below]] = middle[~below]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many entries of ``a`` and of ``b``, both rising, lie up to each entry that they share."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    rank = gallop(b, a)
    shared = np.nonzero((rank < len(b)) & (b[np.minimum(rank, len(b) - 1)] == a))[0] if len(a) else rank
    return shared + 1, rank[shared] + 1


_PAIRS: dict[tuple[str, str], TokenizerPair] = {}


def _pair(byte_level: str, pieces: str) -> TokenizerPair:
    """One pair of tokenizers per Python worker, kept between tasks."""
    if (byte_level, pieces) not in _PAIRS:
        _PAIRS[byte_level, pieces] = TokenizerPair(byte_level, pieces)
    return _PAIRS[byte_level, pieces]


def _chosen(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def _lists(column: tuple[np.ndarray, ...]) -> pa.ListArray:
    """A column of lists of 32-bit numbers."""
    offsets = np.cumsum([0, *map(len, column)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(column), pa.int32()))


def _aligning(byte_level: str, pieces: str) -> Callable:
    """A task that turns doc_id and text into the columns of ``aligned_tokens``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(byte_level, pieces)
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                tokens = pair.encode(part.column(1).to_pylist())
                stops = [common_ends(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])) for a, b in tokens]
                arrays = [part.column(0), *map(_lists, [*zip(*tokens), *zip(*stops)])]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "a", "b", "a_stops", "b_stops"])

    return run


def aligned_tokens(
    docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens and groups of every document: doc_id, a, b (ids), a_stops, b_stops.

    Group ``g`` holds the tokens from ``stops[g - 1]`` (0 for the first) up to
    ``stops[g]`` on each side. Both tokenizers see the text after a leading space.
    Texts that are null or empty, or that a tokenizer can't give back byte for byte,
    have no tokens. Every row is a document of its own, whatever its id. Other columns
    are ignored.
    """

    return _chosen(docs, id_col, text_col).mapInArrow(_aligning(byte_level, pieces), "doc_id long, a array<int>, b array<int>, a_stops array<int>, b_stops array<int>")


def decimal_digits(n: int) -> np.ndarray:
    """The digits of 0 to n - 1 as rows of bytes, filled up with zero bytes, and a free last byte."""
    width = len(str(n)) + 1
    return np.array([str(i) for i in range(n)], f"S{width}").view(np.uint8).reshape(n, width)


def written_groups(a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray, digits: np.ndarray) -> bytes:
    """Groups as text, as in ``1,2|3;4|5,6``: ids of A, then of B; empty without tokens."""
    a_at = np.arange(len(a)) + np.repeat(np.append(0, b_stops)[:-1], np.diff(a_stops, prepend=0))
    b_at = np.arange(len(b)) + np.repeat(a_stops, np.diff(b_stops, prepend=0))
    ids = np.empty(len(a) + len(b), np.int64)
    ids[a_at], ids[b_at] = a, b
    text = digits[ids]
    text[:, -1] = ord(",")
    text[a_at[a_stops - 1], -1] = ord("|")
    text[b_at[b_stops - 1], -1] = ord(";")
    return text.tobytes().translate(None, b"\0")[:-1]


DIGEST = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


def _digesting(vocabulary: int) -> Callable:
    """A task that turns the columns of ``aligned_tokens`` into those of ``DIGEST``.

    ``links`` holds the linked ids as 64-bit numbers, A's above B's.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = decimal_digits(vocabulary)
        for batch in batches:
            hashes, links, counts = [], [], []
            for row in range(len(batch)):
                a, b, a_stops, b_stops = (batch.column(i)[row].values.to_numpy() for i in range(1, 5))
                counts.append((len(a), len(b), len(a_stops)))
                text = written_groups(a, b, a_stops, b_stops, digits)
                hashes.append(hashlib.sha256(text).hexdigest() if text else "")
                links.append((a[a_stops - 1].astype(np.int64) << 32 | b[b_stops - 1]).tobytes())
            sizes = np.array(counts, np.int64).reshape(-1, 3)
            arrays = [batch.column(0), *(pa.array(sizes[:, i]) for i in range(3)), pa.array(hashes, pa.string()), pa.array(links, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return run


def group_digests(docs: DataFrame, byte_level: str, pieces: str, id_col: str, text_col: str) -> DataFrame:
    """Token and group counts, a hash of the written groups, and the linked ids of each document.

    Tasks align and digest a few documents at a time, so tokens never leave them.
    """
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    vocabulary = max(Tokenizer.from_file(byte_level).get_vocab_size(), SentencePieceProcessor(model_file=pieces).get_piece_size())
    align, digest = _aligning(byte_level, pieces), _digesting(vocabulary)
    return _chosen(docs, id_col, text_col).mapInArrow(lambda batches: digest(align(batches)), DIGEST)


def link_counts(digests: DataFrame) -> DataFrame:
    """(link, n, best): how often two ids are linked in all documents, and whether no other id is linked to B's as often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, counts = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], names=["link", "n"])

    found = digests.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    found = stored(found.withColumn("b", F.col("link").bitwiseAND(2**32 - 1)), "link-counts")
    highest = found.groupBy("b").agg(F.max("n").alias("highest"))
    return found.join(highest, "b").select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def _adding(link: np.ndarray, n: np.ndarray, best: np.ndarray) -> Callable:
    """A task that adds the counts of some links (in rising order) to ``n_best`` and ``count_sum``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, LOOKED_UP) for whole in batches for i in range(0, len(whole), LOOKED_UP)):
            columns = dict(zip(batch.schema.names, batch.columns))
            texts = columns["links"].to_pylist()
            links = np.frombuffer(b"".join(texts), np.int64)
            at = np.minimum(np.searchsorted(link, links), len(link) - 1)
            known = link[at] == links
            stops = np.cumsum([len(text) // 8 for text in texts])
            for name, values in (("n_best", best[at] & known), ("count_sum", np.where(known, n[at], 0))):
                sums = np.append(0, np.cumsum(values, dtype=np.int64))
                added = np.diff(sums[stops], prepend=0)
                columns[name] = pa.array(columns[name].to_numpy() + added)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def with_link_counts(digests: DataFrame) -> DataFrame:
    """``digests`` with ``n_best`` (links that are the best of their B id) and ``count_sum`` (corpus-wide counts of its links).

    The counts reach the tasks in blocks of about ``TABLE_PAIRS`` rows, one pass over
    the digests for each.
    """
    table = stored(link_counts(digests), "ranked-links")
    rows = digests.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    blocks = math.ceil(table.count() / TABLE_PAIRS)
    for block in range(blocks):
        part = table.where(F.pmod(F.xxhash64("link"), F.lit(blocks)) == block).sort("link").toArrow()
        link, n, best = (part.column(i).to_numpy() for i in range(3))
        if len(link):
            rows = stored(rows, "partly-counted-links") if block else rows
            rows = rows.mapInArrow(_adding(link, n, best), rows.schema)
    return rows


def alignment_digests(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    See ``aligned_tokens`` for texts without tokens; they have zeros and an empty hash.
    """
    digests = stored(group_digests(docs, byte_level, pieces, id_col, text_col), "token-groups")
    # No token is empty, so each shared end links exactly one token of either side.
    return with_link_counts(digests).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the two tokenizers in ``TOKENIZER_DIR`` over the documents table."""
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return alignment_digests(read_table(spark, folder, "documents"), *(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in names))
