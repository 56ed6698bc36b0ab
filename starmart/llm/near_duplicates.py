"""Near-duplicate documents: banded MinHash candidates, Bayesian pruning, exact verification.

A document is the set of its five-word shingles. Documents are linked when the
sets' Jaccard similarity is at least 0.75, and linked documents form groups.

1. Texts with equal sets become one *class*; copies are never compared again.
2. Every class gets a MinHash signature. Classes that agree on all hashes of a
   band are candidates.
3. Within each band bucket the most central class is the hub, and the others are
   compared with it. That links nearly every member of a group of near copies
   without listing its pairs.
4. Classes of a bucket that are still in different groups are then compared with
   one another, so no link depends on the choice of the hub.

A comparison reads the signatures in batches and stops as soon as the posterior
chance of a similarity of 0.75 falls below ``MISS``. Pairs that survive are
verified on their full sets. All comparisons happen inside join conditions, so
pruned pairs are never materialised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table, stored, words_of
from starmart.operators.skew import attach

#: Words in a shingle, and the similarity in percent from which documents are linked.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 75
#: Bands and hashes per band. A pair at the threshold misses all bands with a chance of about 4 in 100,000.
BANDS, BAND_HASHES = 38, 5
#: Hashes per signature, and the batches in which comparisons read them (16 hashes a word).
HASHES, BATCH_WORDS = 192, 4
#: Chance at which a batch may drop a pair that is similar enough.
MISS = 1e-4

_MULTIPLIERS = np.random.default_rng(2024).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles; one for the whole text if it has fewer words; none without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k : k + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Smallest value of each of ``HASHES`` hash functions over a set, read in pieces of bounded size."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[start : start + 4096] * _MULTIPLIERS[:, None]).min(axis=1))
    return least


def posterior_limits(similar: float = SIMILAR_PERCENT / 100, miss: float = MISS) -> list[int]:
    """Most differing bits after each batch with which a pair may still be similar enough.

    Four bits stand for each hash. Sets of similarity s agree on a hash with chance
    s; otherwise each bit differs with chance one half. The prior of s is uniform.
    """
    grid = (np.arange(400) + 0.5) / 400
    chances = np.outer(1 - grid, np.array([1, 4, 6, 4, 1]) / 16)
    chances[:, 0] += grid
    limits = []
    for n in range(16 * BATCH_WORDS, HASHES + 1, 16 * BATCH_WORDS):
        # Chance of each number of differing bits among n hashes, for each similarity.
        bits = np.fft.irfft(np.fft.rfft(chances, 1024) ** n, 1024).clip(0)
        posterior = bits[grid >= similar].sum(axis=0) / (bits.sum(axis=0) + 1e-12)
        expected = int(2 * (1 - similar) * n)
        limits.append(expected + int(np.argmax(posterior[expected:] < miss)) - 1)
    return limits


def document_signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id (equal for equal sets, null for the empty set), set size, sketch, bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = np.arange(0, 64, 4, dtype=np.uint64)
        for batch in batches:
            ids, classes, sizes, sketches, bands = batch.column(0), [], [], [], []
            for text in batch.column(1):
                members = shingles(text.as_py())
                sizes.append(len(members))
                if not len(members):
                    classes.append(None), sketches.append([]), bands.append([])
                    continue
                least = signature(members)
                classes.append(xxhash.xxh64_intdigest(members.tobytes()) - 2**63)
                nibbles = (least >> np.uint64(60)) ^ (least >> np.uint64(33) & np.uint64(15))
                sketches.append(np.bitwise_or.reduce(nibbles.reshape(-1, 16) << shifts, axis=1).view(np.int64))
                rows = least[: BANDS * BAND_HASHES].reshape(BANDS, -1)
                bands.append([xxhash.xxh64_intdigest(row.tobytes(), seed=i) - 2**63 for i, row in enumerate(rows)])
            arrays = [ids, pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()),
                      pa.array(sketches, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "class_id", "n_shingles", "sketch", "bands"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(
        run, "doc_id long, class_id long, n_shingles long, sketch array<long>, bands array<long>"
    )


def may_be_similar(a: str, b: str) -> Column:
    """Whether set sizes and signature batches of aliases ``a`` and ``b`` leave a chance of enough similarity."""
    sizes = f"100 * least({a}.n_shingles, {b}.n_shingles) >= {SIMILAR_PERCENT} * greatest({a}.n_shingles, {b}.n_shingles)"
    tests, differing = [sizes], []
    for batch, limit in enumerate(posterior_limits()):
        words = range(batch * BATCH_WORDS, (batch + 1) * BATCH_WORDS)
        differing += [f"bit_count({a}.sketch[{word}] ^ {b}.sketch[{word}])" for word in words]
        tests.append(f"{' + '.join(differing)} <= {limit}")
    return F.expr(" and ".join(tests))


def is_similar(a: str, b: str) -> Column:
    """Whether the full sets ``members`` of aliases ``a`` and ``b`` are similar enough."""
    shared = f"size(array_intersect({a}.members, {b}.members))"
    both = f"(size({a}.members) + size({b}.members))"
    return F.expr(f"{100 + SIMILAR_PERCENT} * {shared} >= {SIMILAR_PERCENT} * {both}")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    x, y = sets.alias("x"), sets.alias("y")
    first = pairs.join(x, F.col("a") == F.col("x.class_id"))
    return first.join(y, (F.col("b") == F.col("y.class_id")) & is_similar("x", "y")).select("a", "b")


def groups_of(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that can be reached.

    Each round points every node's larger neighbours, then its smaller ones, to
    the smallest node it knows. Rounds grow with the logarithm of the longest
    chain; every round is written to the shared folder.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        small_least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(small_least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(small.union(small_least.select("a", F.col("root").alias("b"))).where("a <> b").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def class_groups(classes: DataFrame, sets_of) -> DataFrame:
    """(node, root) of all classes that are linked to another.

    ``classes`` has class_id, n_shingles, sketch and bands; ``sets_of`` maps a
    DataFrame of class_id to the classes' full sets (class_id, members).
    """
    banded = classes.select("class_id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("sharers")).where("sharers > 1")
    buckets = stored(banded.join(shared, "bucket"), "buckets")
    central = buckets.groupBy("class_id").agg(F.sum("sharers").alias("degree"))
    active = stored(classes.drop("bands").join(central, "class_id"), "candidates")
    sets = stored(sets_of(active.select("class_id")), "shingle-sets")

    member = buckets.join(active.select("class_id", "degree"), "class_id")
    hubs = member.groupBy("bucket").agg(F.max(F.struct("degree", "class_id")).alias("hub"))
    spokes = buckets.join(hubs, "bucket").select(F.col("class_id").alias("b"), F.col("hub.class_id").alias("a"))
    x, y = active.alias("x"), active.alias("y")
    spokes = spokes.where("a <> b").distinct().join(x, F.col("a") == F.col("x.class_id")).join(
        y, (F.col("b") == F.col("y.class_id")) & may_be_similar("x", "y")
    )
    links = stored(verified(spokes.select("a", "b"), sets), "hub-links")
    roots = groups_of(links)

    placed = active.join(roots, F.col("class_id") == F.col("node"), "left").select(
        "class_id", "n_shingles", "sketch", F.coalesce("root", "class_id").alias("root")
    )
    spread = buckets.join(placed, "class_id")
    mixed = spread.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    open_members = stored(spread.join(mixed.select("bucket"), "bucket").join(sets, "class_id"), "open-buckets")
    x, y = open_members.alias("x"), open_members.alias("y")
    apart = F.expr("x.bucket = y.bucket and x.class_id < y.class_id and x.root <> y.root")
    rest = x.join(y, apart & may_be_similar("x", "y") & is_similar("x", "y"))
    more = stored(rest.select(F.col("x.class_id").alias("a"), F.col("y.class_id").alias("b")).distinct(), "other-links")
    if more.isEmpty():
        return roots
    return groups_of(more.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id of its group) and kept.

    Texts without words, null ones too, are linked with nothing. Rows that repeat
    an id are documents of their own. Null ids never name a group unless all its
    ids are null; then component_id is null and kept is false, as it is for every
    row without an id. An empty table gives no rows.
    """
    signed = stored(document_signatures(docs, id_col, text_col), "signatures")
    has_class = signed.where("class_id is not null")
    firsts = has_class.groupBy("class_id").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    # Equal sets have equal columns, so any row of a class describes it. The join on
    # ids as well deals the copies of one text over all tasks.
    wanted = firsts.select(F.col("class_id").alias("c"), "first_id")
    same = (F.col("class_id") == F.col("c")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    described = has_class.join(wanted, same, "left_semi").dropDuplicates(["class_id"])
    classes = described.select("class_id", "n_shingles", "sketch", "bands")

    def sets_of(wanted: DataFrame) -> DataFrame:
        named = firsts.join(wanted, "class_id")
        texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        chosen = texts.join(named, F.col("doc_id").eqNullSafe(F.col("first_id"))).select("class_id", "text")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = [shingles(text.as_py()) for text in batch.column(1)]
                keys = [xxhash.xxh64_intdigest(s.tobytes()) - 2**63 for s in sets]
                # Rows that repeat an id may hold other texts.
                own = [i for i, key in enumerate(batch.column(0).to_pylist()) if key == keys[i]]
                arrays = [pa.array([keys[i] for i in own], pa.int64()),
                          pa.array([sets[i].view(np.int64) for i in own], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["class_id", "members"])

        return chosen.mapInArrow(run, "class_id long, members array<long>").dropDuplicates(["class_id"])

    roots = class_groups(classes, sets_of)
    placed = firsts.join(roots, F.col("class_id") == F.col("node"), "left").select(
        "class_id", "first_id", "copies", F.coalesce("root", "class_id").alias("root")
    )
    placed = stored(placed, "placed-classes")
    lowest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("classes"))
    named = attach(placed, lowest, "root", "classes").select("class_id", "copies", "component_id")
    documents = attach(signed.select("doc_id", "n_shingles", "class_id"), stored(named, "class-groups"), "class_id", "copies")
    component = F.when(F.col("class_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return documents.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents in the documents table."""
    return near_duplicates(read_table(spark, folder, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text) without the documents that repeat another.

    Every group keeps its row with the smallest id, or one without an id if none has
    any; rows that repeat that id and text are dropped too. Different texts under one
    id are documents of their own. Rows with neither an id nor words are kept.
    """
    # An id may be missing or name several texts, so documents go by id and text.
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("key"), "doc_id", "text")
    found = stored(near_duplicates(keyed, "key"), "near-duplicates").withColumnRenamed("doc_id", "key")
    ids = keyed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    members = stored(found.select("key", "component_id").distinct().join(ids, "key"), "group-members")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = members.groupBy("component_id").agg(F.min(order)["key"].alias("first"))
    dropped = members.join(first, F.col("key") == F.col("first"), "left_anti").select(F.col("key").alias("drop_key"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), "doc_id", "text")
    left = rows.join(dropped, F.col("key") == F.col("drop_key"), "left_anti")
    if not members.where("n > 1").isEmpty():
        wordless = F.col("doc_id").isNull() & (F.size(words_of(F.col("text"))) == 0)
        left = left.where(wordless).union(left.where(~wordless).dropDuplicates(["doc_id", "text"]))
    return left.select("row.*")
