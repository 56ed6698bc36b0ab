"""Token files: exact round trips through the codes and the files."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.common import shared_path
from starmart.llm.token_files import Encoder, default_tokenizer, encode_and_index, pack, read_token_files, unpack, write_token_files

ODD = ["", None, " ", "a", "a  b", "a \n b", "line one\nline two", "\n\n", "tab\tand space", "it's  'quoted' 12 34!",
       "<|endoftext|> ends", "x <|endoftext|> y", "line\n<|endoftext|>\nx<|endoftext|>y", "nul \0 byte", "é è ß", "word " * 3000, " lead", "trail ", "a\x1cb \x85 c", "don't 's 's"]


@pytest.fixture(scope="module")
def tokenizer():
    default = Tokenizer.from_file(default_tokenizer())
    return lambda text: default.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 3, 4, 1000])
def test_codes_round_trip(n):
    ranks = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32) >> np.arange(n, dtype=np.uint32) % 32
    assert (unpack(*pack(ranks), n) == ranks).all()


def test_pieces_equal_whole_texts(tokenizer, spark, small_dir):
    texts = [t or "" for t in ODD] + [r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    encoded = Encoder(default_tokenizer(), "<u4").encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoded] == [tokenizer(t) for t in texts]


def test_repeated_words_are_looked_up_once_for_many_texts(tokenizer):
    class Counted(dict):
        looked_up = 0

        def get(self, word, default=None):
            self.looked_up += 1
            return super().get(word, default)

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    encoder = Encoder(default_tokenizer(), "<u4")
    encoder.words.known = Counted()
    texts = ["the cat sat on the mat\nthe end", None, "", "on  the mat", "the mat"] * 100
    encoded = encoder.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoded] == [tokenizer(t) for t in texts]
    assert encoder.words.known.looked_up <= 2 * len(encoder.words.known)


def test_full_word_memory_drops_rare_words_and_keeps_frequent_ones(tokenizer):
    encoder = Encoder(default_tokenizer(), "<u4")
    encoder.words.cached = 50
    for i in range(40):
        texts = [f"the cat sat on\nthe mat near rare{i}a rare{i}b rare{i}c"]
        if i > 1:
            assert {"cat", "mat", "near"} <= set(encoder.words.known)
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [tokenizer(t) for t in texts]
        assert len(encoder.words.known) < 60


def test_files_hold_all_documents_in_order(spark, tokenizer):
    rows = [(i * 3 % 17, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", None), (4, "again", "y"), (4, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    out = sorted(encode_and_index(docs, shared_path(spark, "test-tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in out] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in out] == np.cumsum([0] + [r.n_tokens for r in out])[:-1].tolist()
    want = sorted(zlib.crc32(np.array(tokenizer(t) + [0], "<u4").tobytes()) for _, t, _ in rows)
    assert sorted(r.ids_crc32 for r in out) == want


def test_empty_table(spark):
    path = shared_path(spark, "test-tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, default_tokenizer())
    assert read_token_files(spark, path).count() == 0 and os.environ["TOKENIZER_DIR"]
