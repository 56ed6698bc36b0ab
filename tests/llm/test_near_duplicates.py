"""Near duplicates: groups against a comparison of all pairs, and odd rows."""

import random
from itertools import combinations

from starmart.llm.near_duplicates import near_duplicates, one_of_each_group

SCHEMA = "doc_id long, text string, source string, class_id string, kept int"


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets, root = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def edited(words, n, rng):
    words = list(words)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"e{rng.random()}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    bases = [[f"w{rng.randrange(3000)}" for _ in range(120)] for _ in range(4)]
    texts = [edited(rng.choice(bases), rng.choice([0, 1, 2, 4, 6, 9]), rng) for _ in range(260)]
    passage = " ".join(f"shared{i}" for i in range(60))
    texts += [passage + " " + " ".join(f"own{k}x{i}" for i in range(60)) for k in range(60)]
    texts += ["", None, " \t\n", "A b", "a B", "a b c", "a b c d e", "a b c d e f", "word " * 50000, "word " * 40]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    out = near_duplicates(spark.createDataFrame([(i, t, "s", "x", 1) for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (None, "one two three four five six"),
            (None, "other"), (2, "OTHER"), (3, "one text"), (3, "another text"), (4, None)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    out = sorted(map(str, near_duplicates(docs).select("doc_id", "component_id", "kept").collect()))
    assert len(out) == len(rows) and out == sorted(map(str, near_duplicates(docs).select("doc_id", "component_id", "kept").collect()))
    assert near_duplicates(docs.limit(0)).count() == 0
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and {1, 2, 3, 4} == {r.doc_id for r in kept.collect() if r.doc_id}
    assert kept.where("doc_id = 1").count() == 1


def test_odd_ids_lose_no_text_and_keep_no_copies(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("one", "two", "three"))
    rows = [(1, one), (2, one), (2, two), (None, three), (None, three), (None, one), (None, "")]
    docs = spark.createDataFrame([(i, text, "s", None, 0) for i, text in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in one_of_each_group(docs).collect()]
    assert len(kept) == 4 and set(kept) == {(1, one), (2, two), (None, three), (None, "")}


def test_one_text_and_one_group_with_most_rows(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base)] * 1500 + [edited(base, 1, rng) for _ in range(150)]
    texts += [" ".join(f"x{rng.random()}" for _ in range(20)) for _ in range(1200)]
    docs = spark.createDataFrame([(i, t, "s", None, 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {i: 0 if i < 1650 else i for i in range(len(texts))}
