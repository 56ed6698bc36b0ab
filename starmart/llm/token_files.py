"""Token-id files: frequency-ranked ids in byte-aligned variable-length codes.

A file set is a Parquet folder of blocks in ascending document order. A block
holds whole documents: their ids and token counts, a control stream with two
bits per token (the length of its code, 1 to 4 bytes), and a data stream with
the codes. Codes are ranks: the most frequent token of the corpus has rank 0,
so most tokens take one byte. ``ranks`` beside the blocks maps ranks to token
ids. Both streams decode with numpy table lookups, a whole block at a time.

Parquet carries the blocks because Spark commits its files atomically: a lost
executor leaves no partial output, and any store that Spark writes will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table, shared_path, small_table
from starmart.llm.words import WordEncoder, byte_level_tokens

#: Id appended to every document.
END_ID = 0
#: Tokens after which a block is closed; it always holds whole documents.
BLOCK_TOKENS = 1 << 18
#: Words whose ids a Python worker remembers, about 250 bytes each. Only words that come back are kept beyond that.
CACHED_WORDS = 300_000
#: Bytes of the texts that are encoded together (one text at least).
TEXT_BYTES = 8_000_000


class Encoder:
    """A byte-level tokenizer with its default settings: names of special tokens inside texts become those tokens."""

    def __init__(self, path: str, width: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.width = Tokenizer.from_file(path), width
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordEncoder(self.ids, byte_level_tokens(self.tokenizer), width, CACHED_WORDS)
        self.line_feed = len(self.ids("\n")) * np.dtype(width).itemsize

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian integers."""
        plain = [None if text and any(name in text for name in self.special) else text for text in texts]
        found = self.words.encode(plain, "\n")
        return [
            np.array(self.ids(text or ""), self.width).tobytes() if ids is None else ids[self.line_feed :]
            for text, ids in zip(texts, found)
        ]


_ENCODERS: dict[tuple[str, str], Encoder] = {}


def _encoder(path: str, width: str) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    if (path, width) not in _ENCODERS:
        _ENCODERS[path, width] = Encoder(path, width)
    return _ENCODERS[path, width]


def tokenize(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """doc_id and ids with the end id, and the ids' integer type: 16 bits if the vocabulary allows, else 32."""
    from tokenizers import Tokenizer

    width = "<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer, width), np.array([END_ID], dtype=width).tobytes()
        for batch in batches:
            written = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64)
            cuts = (np.flatnonzero(np.diff(written // TEXT_BYTES)) + 1).tolist()
            for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, stop - start)
                ids = [x + end for x in encoder.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])
            # Workers outlive their tasks, and would hold on to this memory while others need it.
            pa.default_memory_pool().release_unused()

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, ids binary"), width


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of ``ranks``. Four lengths share a control byte, the first in its low bits."""
    length = 1 + (ranks > 0xFF).astype(np.int8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    stop = np.cumsum(length, dtype=np.int64)
    data, start, rest = np.empty(int(length.sum(dtype=np.int64)), np.uint8), stop - length, ranks
    while len(rest):
        data[start] = rest.astype(np.uint8)
        longer = np.flatnonzero(rest > 0xFF)
        start, rest = start[longer] + 1, rest[longer] >> 8
    codes = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    codes[: len(ranks)] = length - 1
    quads = codes.reshape(-1, 4)
    return (quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6).astype(np.uint8).tobytes(), data.tobytes()


#: The four code lengths that each control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1
#: Bits that a code of 0 to 4 bytes keeps of the four bytes at its start.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack`` wrote."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    start = np.cumsum(length) - length
    raw = np.frombuffer(data + b"\0\0\0", np.uint8).astype(np.uint32)
    four = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    return four[start] & MASKS[length]


BLOCK = "part int, block int, first long, doc_ids array<long>, n_tokens array<long>, control binary, data binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the file set to ``path``, in ascending order of id.

    Null and empty texts hold the end id alone. Rows with a null id come first;
    rows that repeat an id stand side by side. An empty table gives a file set
    without blocks.
    """
    spark = docs.sparkSession
    tokens, width = tokenize(docs, tokenizer, id_col, text_col)
    raw = shared_path(spark, "token-ids")
    tokens.write.option("compression", "zstd").parquet(raw)
    tokens = spark.read.schema("doc_id long, ids binary").parquet(raw)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=width)
            # Counting takes eight bytes for each id, so it goes piece by piece.
            for start in range(0, len(ids), BLOCK_TOKENS):
                seen = np.bincount(ids[start : start + BLOCK_TOKENS])
                total = np.pad(total, (0, max(0, len(seen) - len(total))))
                total[: len(seen)] += seen
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    # One row per vocabulary entry: bounded by the tokenizer, not by the corpus.
    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = [row["id"] for row in sorted(counts.collect(), key=lambda row: (-row["n"], row["id"]))]
    ranks = spark.range(1).select(F.lit(np.array(by_rank, dtype="<u4").tobytes()).alias("ids"))
    ranks.write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, size = [], [], 0

        def close() -> pa.RecordBatch:
            control, data = pack(rank_of[np.concatenate(held)])
            row = {"part": part, "block": block, "first": first, "doc_ids": doc_ids,
                   "n_tokens": [len(x) for x in held], "control": control, "data": data}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                held.append(np.frombuffer(ids, dtype=width))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield close()
                    doc_ids, held, block, first, size = [], [], block + 1, first + size, 0
        if held:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                        ("control", pa.binary()), ("data", pa.binary())])
    order = ["doc_id", F.crc32("ids")]
    ordered = tokens.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, BLOCK).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: doc_id, start (tokens of all documents before it), and token ids as little-endian 32-bit integers."""
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    ids = np.frombuffer(spark.read.parquet(f"{path}/ranks").head()["ids"], dtype="<u4")
    # One row per written part: as many as the write had tasks, not documents.
    tokens = F.sum(F.expr("aggregate(n_tokens, 0L, (a, x) -> a + x)")).alias("tokens")
    parts, before = [], 0
    for row in sorted(blocks.groupBy("part").agg(tokens).collect()):
        parts.append({"part": row["part"], "part_start": before})
        before += row["tokens"]
    starts = small_table(spark, parts, "part int, part_start bigint")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, doc_ids, n_tokens, control, data = (batch.column(i)[row] for i in range(5))
                sizes = n_tokens.values.to_numpy()
                stop = np.cumsum(sizes)
                tokens = ids[unpack(control.as_py(), data.as_py(), int(stop[-1]))]
                texts = [tokens[a:b].tobytes() for a, b in zip(stop - sizes, stop)]
                columns = [doc_ids.values, pa.array(stop - sizes + first.as_py()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])

    placed = blocks.join(F.broadcast(starts), "part").select(
        (F.col("first") + F.col("part_start")).alias("first"), "doc_ids", "n_tokens", "control", "data"
    )
    return placed.mapInArrow(decode, "doc_id long, start long, ids binary")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_and_index(docs: DataFrame, path: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to ``path``; return what they hold: doc_id, start, n_tokens, ids_crc32."""
    write_token_files(docs, path, tokenizer or default_tokenizer())
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of the documents table, indexed by document."""
    return encode_and_index(read_table(spark, folder, "documents"), shared_path(spark, "token-files"))
