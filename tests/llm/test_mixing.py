"""Mixing: targets, the dual's solution, and copies near the targets."""

import math
from collections import defaultdict

import pytest

from starmart.llm.mixing import balance, mixed_documents, source_mix, token_targets

SCHEMA = "doc_id long, text string, source string, size int, copies string"


def test_targets_share_all_tokens_within_the_limit():
    targets = token_targets({"b": 100, "a": 10, None: 300, "c": 0})
    # By weight 5, 2, 1 (c), 5 (null): a and c stop at 3 times their size, then b and null share 380 as 2 to 5.
    assert targets == pytest.approx({"a": 30, "b": 380 * 2 / 7, "c": 0, None: 380 * 5 / 7})
    assert token_targets({}) == {}


def test_multipliers_solve_the_dual(spark):
    rows = [("a", 10, 1.0), ("a", 30, 0.5), ("a", 0, 2.0), (None, 7, 1.0), (None, 5, 3.0), ("b", 4, 1.0)] * 3
    targets = {"a": 200.0, None: 11.0, "b": 12.0}
    found = balance(spark.createDataFrame(rows, "source string, size long, base double"), targets)
    for source, target in targets.items():
        assert sum(n * base * math.exp(found[source]) for s, n, base in rows if s == source) == pytest.approx(target)


def test_very_long_text_and_ties(spark):
    docs = spark.createDataFrame([(i, "word " * (200_000 if i == 0 else 10), "a", 1, "x") for i in range(50)], SCHEMA)
    mixed = mixed_documents(docs)
    # One source is its own target, so every document is taken once.
    assert sorted(r.doc_id for r in mixed.select("doc_id").collect()) == list(range(50))


def test_taken_words_meet_the_targets(spark, small_dir, data_root):
    rows = source_mix(spark, f"{data_root}/sf0.01").collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source_size, r.target] += r.taken
    assert len(rows) == 1000
    for (size, target), words in taken.items():
        assert abs(words - target) <= 0.05 * target


def test_odd_rows(spark):
    rows = [(i, "one two three " * (i % 5 + 1), "a" if i % 3 else None, 1, "x") for i in range(300)]
    rows += [(None, None, "b", None, None), (None, "", "b", 0, ""), (5, "w", None, 1, "r"), (5, "w", None, 1, "r")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixed_documents(docs).collect()))
    assert mixed_documents(docs.limit(0)).count() == 0
