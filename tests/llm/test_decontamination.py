"""Decontamination: exact and edited passages, clean texts, odd rows."""

import random

from starmart.llm import decontamination
from starmart.llm.decontamination import EDIT_PERCENT, MIN_CHARS, Q, best_alignment, clean_documents, find_passages

DOCS, ITEMS = "doc_id long, text string, item_id long, start string", "item_id long, text string, doc_id string"


def prose(rng, n):
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def distance(passage, text):
    """Fewest edits that turn the passage into a part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(passage, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_equals_full_table():
    rng = random.Random(3)
    for _ in range(40):
        passage = prose(rng, 12)
        text = list(passage)
        for _ in range(rng.randrange(6)):
            spot = rng.randrange(len(text))
            text[spot : spot + rng.randrange(2)] = rng.choice(["", "q", "zz"])
        text = "".join(text)
        assert best_alignment(passage.encode(), b"\xff" * 12 + text.encode(), 24)[0] == distance(passage, text)


def test_planted_passages_are_found(spark):
    rng = random.Random(1)
    items = [prose(rng, 30) for _ in range(20)]
    rows, planted = [], {}
    for i in range(120):
        text = prose(rng, 150)
        if i % 3 == 0:
            passage = list(items[i % 20])
            for _ in range(i % 4 * len(passage) // 50):
                passage[rng.randrange(len(passage))] = "x"
            planted[i] = i % 20
            text = f"{text[:200]} {''.join(passage).upper() if i % 2 else ''.join(passage)}\n {text[200:]}"
        rows.append((i, text, 7, "s"))
    rows += [(500, items[0], 0, ""), (501, items[1][: len(items[1]) // 2], 0, ""), (None, items[2], None, None), (502, None, None, None), (503, "", 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)] + [(90, None, ""), (91, "", ""), (92, "a" * (MIN_CHARS - 1), "")], ITEMS)
    found = find_passages(docs, benchmark).collect()
    assert {r.doc_id: int(r.item_id) for r in found} == planted | {500: 0, None: 2}
    clean = clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - set(planted) - {500, None}


def test_search_in_blocks_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 150)
    rng = random.Random(9)
    items = [prose(rng, 9)[:50] + "z" for _ in range(8)]
    texts = []
    for i in range(32):
        passage = list(items[i % 8])
        for _ in range(i // 4):
            passage[rng.randrange(len(passage))] = rng.choice(["", "q", "zz"])
        texts.append(f"{prose(rng, 8)} {''.join(passage)} {prose(rng, 8)}")
    texts.append("word " * 100_000 + items[3])
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    found = find_passages(docs, spark.createDataFrame([(i, t, "") for i, t in enumerate(items)], ITEMS)).collect()
    want = {(32, 3)}
    for i, text in enumerate(texts[:32]):
        for j, item in enumerate(items):
            budget = min(len(item) * EDIT_PERCENT // 100, (len(item) - Q) // Q)
            if distance(item, " ".join(text.split())) <= budget:
                want.add((i, j))
    assert 16 < len(want) < 32
    assert sorted((r.doc_id, int(r.item_id)) for r in found) == sorted(want)


def test_short_passages_occur_unchanged_as_whole_words(spark):
    items = [(1, "Deep blue  sea", ""), (2, "yes", ""), (3, "yes", ""), (4, "café au lait", ""), (5, "sea", ""), (6, " ", "")]
    texts = ["the deep\nBLUE sea.", "a deep blue sea", "yesterday", "Yes", "un CAFÉ au lait", "é yes sea sea", "", None]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(items, ITEMS)
    found = [tuple(r) for r in find_passages(docs, benchmark).collect()]
    assert sorted(found) == [
        (1, "1", 2, 15, 0), (1, "5", 12, 15, 0), (3, "2", 0, 3, 0), (3, "3", 0, 3, 0),
        (4, "4", 3, 16, 0), (5, "2", 3, 6, 0), (5, "3", 3, 6, 0), (5, "5", 7, 10, 0),
    ]
    assert clean_documents(docs, benchmark).count() == len(texts)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some text", 0, "")], DOCS), spark.createDataFrame([], ITEMS)
    assert find_passages(docs, items).count() == 0 and clean_documents(docs, items).count() == 1
    assert clean_documents(docs.limit(0), items).count() == 0
