"""Ranked search: results against a plain scoring of every document, and odd rows."""

import math
import random
import re
from collections import Counter

import pytest

from starmart.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, query in wanted.items():
        scored = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in query if c[t])
            scored += [(-score, doc is not None, doc or 0, doc)] if score else []
        out |= {(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:10], 1)}
    return out


def frames(spark, docs, items):
    return (spark.createDataFrame([(i, t, 0, "x", None) for i, t in docs], "doc_id long, text string, m int, item_id string, n int"),
            spark.createDataFrame([(i, t, 1.5, "y") for i, t in items], "item_id long, text string, score double, doc_id string"))


def found(spark, docs, items):
    return [tuple(row) for row in search.ranked_documents(*frames(spark, docs, items)).collect()]


@pytest.fixture
def many_blocks(monkeypatch):
    for name, value in [("BLOCK_TERMS", 150), ("SCORED_TERMS", 20), ("PIECE_DOCUMENTS", 7), ("HELD_POSTINGS", 500)]:
        monkeypatch.setattr(search, name, value)


def corpus():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["É", "naïve", "Ω", "x_y", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([1, 3, 20, 80]))) for i in range(500)]
    docs += [(1000 + i, "W1 w2 copied text w40") for i in range(200)] + [(2000, "w7 " * 150_000 + "w250"), (2001, ""), (2002, None)]
    return docs, [(i, text(12)) for i in range(40)] + [(50, "nowhere"), (51, None), (52, "!?"), (53, "w40 copied W40")]


def test_ranks_equal_a_plain_scoring(spark):
    docs, items = corpus()
    rows = found(spark, docs, items)
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(docs, items)


def test_blocks_and_pieces_do_not_change_results(spark, many_blocks):
    docs, items = corpus()
    assert set(found(spark, docs, items)) == brute_force(docs, items)


def test_odd_rows(spark):
    docs = [(5, "one two"), (5, "one two"), (None, "one two"), (6, "three"), (7, "\x7f{}")]
    items = [(1, "one"), (1, "Three"), (None, "two"), (None, "six")]
    rows = found(spark, docs, items)
    # Repeated rows and rows without an id are documents of their own, and rank in the order of their ids.
    assert [row[2] for row in sorted(rows[i] for i in range(len(rows)) if rows[i][0] == 1)] == [6, None, 5, 5]
    assert [row[2] for row in sorted((r for r in rows if r[0] is None), key=lambda r: r[1])] == [None, 5, 5]
    assert set(rows) == brute_force(docs, items)
    assert found(spark, docs[:0], items) == [] and found(spark, docs, items[:0]) == []
    assert found(spark, [(1, None)], items) == []
