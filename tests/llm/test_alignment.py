"""Token alignment: groups and counts against plain loops over both tokenizers' output, and odd texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starmart.llm import alignment
from starmart.llm.words import byte_level_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, a string, links int, n long"
NAMES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def brute_force(texts):
    a_side, b_side = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_side.encode_special_tokens = True
    letters = byte_level_tokens(a_side)
    linked, rows = [], []
    for text in texts:
        a, b = (a_side.encode(" " + text, add_special_tokens=False), b_side.encode(text)) if text else (None, [])
        a = a.ids if a else []
        a_bytes = [letters[i] for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(b_side.id_to_piece, b))]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            rows.append([0, 0, 0, 0, ""]), linked.append([])
            continue
        groups, links, i, j, x, y, from_a, from_b = [], [], 0, 0, 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if x <= y:
                x, i = x + len(a_bytes[i]), i + 1
            else:
                y, j = y + len(b_bytes[j]), j + 1
            if x == y:
                groups.append(",".join(map(str, a[from_a:i])) + "|" + ",".join(map(str, b[from_b:j])))
                links.append((a[i - 1], b[j - 1]))
                from_a, from_b = i, j
        rows.append([len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()])
        linked.append(links)
    counts, highest = Counter(link for links in linked for link in links), Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [tuple(row[:4]) + (sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), row[4])
            for row, links in zip(rows, linked)]


def corpus():
    rng = random.Random(6)
    words = ["the", "tokenizer's", "naïve", "日本語", "übergroße", "x=1;", "1234567", "¼", "é", "internationalisation", "<s>", "<|endoftext|>", "🙂"]
    texts = [rng.choice([" ", " ", "\n", "  "]).join(rng.choices(words, k=rng.choice([1, 4, 30]))) for _ in range(120)]
    texts += ["", None, " ", "\n", "\n\n", " a", "a ", "a\tb", "a b", "a\0b", "under▁score", "▁", "</s>", "a \n b", "\r\n"]
    return texts + ["again and again"] * 40 + ["long text " * 60_000 + "end", "x" * 50_000]


def test_digests_equal_plain_loops(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x", 0, None) for i, t in enumerate(texts)], SCHEMA)
    found = {row.doc_id: tuple(row[name] for name in NAMES) for row in alignment.alignment_digests(docs, *FILES).collect()}
    expected = brute_force(texts)
    assert {i: row for i, row in found.items() if row != expected[i]} == {} and len(found) == len(texts)


def test_counts_read_in_blocks_and_odd_rows(spark, monkeypatch):
    texts = corpus()[:60] + [None, ""]
    docs = spark.createDataFrame([(7 if i % 2 else None, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    monkeypatch.setattr(alignment, "TABLE_PAIRS", 20)
    found = sorted(tuple(row[name] for name in NAMES) for row in alignment.alignment_digests(docs, *FILES).collect())
    assert found == sorted(brute_force(texts))
    assert alignment.alignment_digests(docs.limit(0), *FILES).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_common_ends(seed):
    rng = random.Random(seed)
    a, b = (np.array(sorted(rng.sample(range(1, 400), rng.randrange(0, 200)))) for _ in range(2))
    a_stops, b_stops = alignment.common_ends(a.astype(int), b.astype(int))
    shared = sorted(set(a.tolist()) & set(b.tolist()))
    assert [a[i - 1] for i in a_stops] == shared == [b[i - 1] for i in b_stops]
