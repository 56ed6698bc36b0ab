"""SimHash groups: fingerprints and links against a comparison of all pairs, and odd rows."""

import random
from itertools import combinations

import xxhash

from starmart.llm.fingerprints import fingerprint, linked_fingerprints, similar_fingerprints

SCHEMA = "doc_id long, text string, fingerprint string, component_id int, copies int, root string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints):
    root = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    texts = []
    for _ in range(300):
        words = list(base)
        for place in rng.sample(range(400), rng.choice([0, 1, 1, 2, 5])):
            words[place] = f"e{rng.randrange(50)}"
        texts.append(" ".join(words))
    texts += ["", None, " \n", "One two", "one  TWO", "a", "É é", "é É", "long " * 70_000, "same words twice same words twice"]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x", 0, 0, "y") for i, t in enumerate(texts)], SCHEMA)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = {i: (f"{prints[i]:016x}", root) for i, root in groups(prints).items()}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in similar_fingerprints(docs).collect()} == expected
    assert len({root for _, root in expected.values()}) < len(set(prints.values()))


def test_every_pair_within_two_bits_is_linked(spark):
    rng = random.Random(8)
    values = {0, 2**64 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        values |= {value} | {value ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 1, 2, 2, 3, 4)}
    signed = {v - (v >> 63 << 64): v for v in values}
    found = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    close = {(a, b) for a, b in combinations(sorted(signed), 2) if (signed[a] ^ signed[b]).bit_count() <= 2}
    assert len(found) == len(close) and {(r.a, r.b) for r in found} == close


def test_odd_rows(spark):
    rows = [(None, "some text of its own"), (7, "some text of its own"), (7, "some text of its own"), (None, "only here"), (3, None)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], SCHEMA)
    found = sorted(str((r.doc_id, r.component_id)) for r in similar_fingerprints(docs).collect())
    assert found == ["(3, 3)", "(7, 7)", "(7, 7)", "(None, 7)", "(None, None)"]
    assert similar_fingerprints(docs.limit(0)).collect() == []
    assert fingerprint("a b") == fingerprint("A\tB") != fingerprint("b a")
