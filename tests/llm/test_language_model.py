"""Language model: exact likelihoods, base scores by their formula, better scores than word counts alone."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import GroupedData

from starmart.llm import language_model
from starmart.llm.language_model import STATES, SYMBOLS, HiddenMarkovModel, score_texts

SCHEMA = "doc_id long, held_out boolean, text string, n double, word string"


def random_model(seed):
    rng = np.random.default_rng(seed)
    rows = [rng.random((n, m)) for n, m in ((1, STATES), (STATES, STATES), (STATES, SYMBOLS))]
    start, change, emit = (r / r.sum(axis=1, keepdims=True) for r in rows)
    return HiddenMarkovModel(start[0], change, emit)


def test_likelihood_equals_step_by_step_recursion():
    model, rng = random_model(1), np.random.default_rng(2)
    lengths = np.array([1, 63, 64, 65, 200, 1])
    symbols = rng.integers(0, SYMBOLS, lengths.sum())
    want, low = [], 0
    for n in lengths:
        state, total = model.start, 0.0
        for t, symbol in enumerate(symbols[low : low + n]):
            state = (state @ model.change if t else state) * model.emit[:, symbol]
            total += math.log10(state.sum())
            state = state / state.sum()
        want.append(total)
        low += n
    assert model.log10_likelihood(symbols, lengths) == pytest.approx(want)


def test_stored_batches_are_small_and_keep_every_word(spark):
    # Made-up words with frequencies as in natural text.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 400) % 50_000) for _ in range(200)]
    docs = spark.createDataFrame([(i, i % 10 == 0, text) for i, text in enumerate(texts)], "doc_id long, held_out boolean, text string")
    batches = language_model.batch_documents(docs.coalesce(1))
    (row,) = batches.collect()
    tokens = sum(row["lengths"])
    assert tokens == 200 * 401 and len(row["slots"]) < 2 * tokens
    learned = Counter(word for i, text in enumerate(texts) if i % 10 for word in [*text.split(), "\n"])
    listed = language_model.list_words(batches).where("own > 0").collect()
    assert sorted(r["own"] for r in listed) == sorted(learned.values())


def test_training_steps_raise_the_likelihood():
    model, rng = random_model(3), np.random.default_rng(4)
    symbols = np.concatenate([rng.integers(0, 50, 500) + 1000 * k for k in range(3)])
    lengths = np.array([500, 500, 500])
    scores = []
    for _ in range(4):
        scores.append(model.log10_likelihood(symbols, lengths).sum())
        starts, changes, emissions = model.expected_counts(symbols, lengths)
        assert emissions.sum() == pytest.approx(1500) and starts.sum() == pytest.approx(3)
        normal = [x / x.sum(axis=1, keepdims=True) for x in (changes + 1e-6, emissions + 1e-9)]
        model = HiddenMarkovModel(starts / starts.sum(), *normal)
    assert scores == sorted(scores)


def test_expected_counts_equal_recursion_over_whole_texts():
    model, rng = random_model(6), np.random.default_rng(7)
    # A common factor keeps the products within range and cancels out.
    emit = model.emit * SYMBOLS
    lengths = np.array([200, 1, 64, 65, 130])
    symbols = rng.integers(0, SYMBOLS, lengths.sum())
    starts, changes, emissions, low = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, SYMBOLS)), 0
    for n in lengths:
        text = symbols[low : low + n]
        low += n
        forward, back = [model.start * emit[:, text[0]]], [np.ones(STATES)]
        for symbol in text[1:]:
            forward.append(forward[-1] @ model.change * emit[:, symbol])
        for symbol in text[:0:-1]:
            back.insert(0, model.change @ (emit[:, symbol] * back[0]))
        total = forward[-1].sum()
        starts += forward[0] * back[0] / total
        for t, symbol in enumerate(text):
            emissions[:, symbol] += forward[t] * back[t] / total
            if t:
                changes += np.outer(forward[t - 1], emit[:, symbol] * back[t]) * model.change / total
    found = model.expected_counts(symbols, lengths)
    for counts, want in zip(found, (starts, changes, emissions)):
        assert counts == pytest.approx(want)
    assert found[1].sum() == pytest.approx((lengths - 1).sum())


def test_texts_together_covers_every_text_once(monkeypatch):
    monkeypatch.setattr(language_model, "HELD_TOKENS", 50)
    lengths = np.random.default_rng(8).integers(1, 120, 40)
    symbols = np.repeat(np.arange(40), lengths)
    groups = list(language_model.texts_together(symbols, lengths))
    assert len(groups) > 5 and sorted(np.concatenate([texts for texts, _, _ in groups])) == list(range(40))
    for texts, some, n in groups:
        assert (some == np.repeat(texts, lengths[texts])).all() and (n == lengths[texts]).all()


def test_long_texts_of_very_rare_symbols_stay_within_range():
    model = random_model(9)
    model.emit[:, :10] = 1e-20
    score = model.log10_likelihood(np.arange(5000) % 10, np.array([4990, 10]))
    assert score == pytest.approx([-20 * 4990, -20 * 10])
    assert model.expected_counts(np.arange(5000) % 10, np.array([4990, 10]))[2].sum() == pytest.approx(5000)


def test_only_words_of_several_batches_are_sent_to_them(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BATCH_TOKENS", 50)
    monkeypatch.setattr(language_model, "OWN_WORDS", 1)
    sent = []
    cogroup = GroupedData.cogroup
    monkeypatch.setattr(GroupedData, "cogroup", lambda self, other: sent.append(other._df) or cogroup(self, other))
    rows = [(i, False, " ".join(f"w{i}x{j}" for j in range(60)) + " both" * (i < 2), None, None) for i in range(4)]
    out = score_texts(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert all(r.n_known == r.n_tokens for r in out) and len(out) == 4
    # The end of a text is in each of the four batches and "both" in two of them.
    assert sent[0].count() == 4 + 2


def test_scores_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BATCH_TOKENS", 500)
    monkeypatch.setattr(language_model, "HELD_TOKENS", 200)
    rng = random.Random(5)
    tongues = [[f"{end}{i}{end}" for i in range(60)] for end in ("ab", "xy", "ou")]
    texts = [" ".join(rng.choices(rng.choice(tongues), k=rng.randrange(5, 60))) for _ in range(200)]
    texts += [None, "", " \n", "NEW words Ab1AB", "long " * 3000, "é è é"]
    rows = [(i if i else None, i % 5 == 0, t, 0.5, "w") for i, t in enumerate(texts)] + [(7, None, "twice", None, None)] * 2
    out = score_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    counts = Counter()
    tokens = lambda text: [*(text or "").encode().lower().split(), b"\n"]
    for _, held, text, _, _ in rows:
        if not held:
            counts.update(tokens(text))
    total = sum(counts.values())
    want = Counter()
    for doc_id, held, text, _, _ in rows:
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens(text))
        want[doc_id, bool(held), len(tokens(text)), sum(t in counts for t in tokens(text)), total, round(base, 6)] += 1
    assert Counter((*tuple(r)[:5], round(r.base_score, 6)) for r in out) == want
    held_out = [r for r in out if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in out)


def test_empty_table_and_no_training_texts(spark):
    docs = spark.createDataFrame([(1, True, "some words", None, None)], SCHEMA)
    assert score_texts(docs.limit(0)).count() == 0
    (row,) = score_texts(docs).collect()
    assert row.n_known == 0 and row.train_tokens == 0 and math.isfinite(row.score)
