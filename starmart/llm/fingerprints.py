"""Near-duplicate documents by SimHash fingerprints, searched with tables of distances to reference fingerprints.

A document's fingerprint has 64 bits. Fingerprints that differ in at most
``LINK_BITS`` bits are linked, and linked fingerprints form groups.

Every distinct fingerprint gets a row in a distance table: its Hamming distances
to ``REFERENCES`` random references, measured on each quarter of the fingerprint
apart. By the triangle inequality no such distance can change by more bits than
the fingerprints differ in. So for two linked fingerprints

* at least two quarters are equal, and with them all distances of those quarters:
  a join on the distances of each pair of quarters meets every linked pair;
* no distance differs by more than ``LINK_BITS``: the join drops all other pairs
  by their largest difference, and compares fingerprints only for the rest.

Copies share a fingerprint and are never compared. A fingerprint has at most 2,080
others within two bits, so links grow with the fingerprints, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table, stored
from starmart.llm.near_duplicates import groups_of
from starmart.operators.skew import attach

#: Words in a shingle, and the seed of the shingles' hashes.
SHINGLE_WORDS, SEED = 3, 42
#: Most differing bits of linked fingerprints.
LINK_BITS = 2
#: References per quarter. Eight distances of up to 16 fill the bytes of one 64-bit number.
REFERENCES = 8

_REFERENCES = np.random.default_rng(64).integers(-(2**63), 2**63, REFERENCES, dtype=np.int64)
_QUARTERS = range(4)


def fingerprint(text: str | None) -> int:
    """The fingerprint of a text, unsigned; 0 for null and for texts without words.

    A bit is set if it is set in the hashes of more than half of the shingles,
    repeated ones included. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    body = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(SHINGLE_WORDS, len(words))
    last = (stops[width - 1 :] - 1).tolist()
    first = [0, *stops[: len(last) - 1].tolist()]
    hashes = np.fromiter((xxhash.xxh64_intdigest(body[a:b], SEED) for a, b in zip(first, last)), "<u8", len(last))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint, as a signed 64-bit number, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=["doc_id", "fingerprint"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, fingerprint long")


def quarter_distances(quarter: int) -> Column:
    """Distances of one quarter of ``fingerprint`` to the references, one in each byte of a 64-bit number."""
    part = F.shiftrightunsigned("fingerprint", 16 * quarter).bitwiseAND(0xFFFF)
    packed = F.lit(0).cast("long")
    for place, reference in enumerate(_REFERENCES.tolist()):
        distance = F.bit_count(part.bitwiseXOR(reference >> 16 * quarter & 0xFFFF)).cast("long")
        packed = packed.bitwiseOR(F.shiftleft(distance, 8 * place))
    return packed


def no_distance_apart(a: str, b: str) -> Column:
    """Whether no entry of the distance tables of aliases ``a`` and ``b`` differs by more than ``LINK_BITS``."""
    entry = "(shiftright({side}.near{quarter}, {shift}) & 255)"
    tests = [
        f"abs({entry} - {entry.replace('side', 'other')}) <= {LINK_BITS}".format(
            side=a, other=b, quarter=quarter, shift=8 * place
        )
        for quarter in _QUARTERS
        for place in range(REFERENCES)
    ]
    return F.expr(" and ".join(tests))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values in ``fingerprint`` that differ in at most ``LINK_BITS`` bits."""
    table = prints.select("fingerprint", *[quarter_distances(q).alias(f"near{q}") for q in _QUARTERS])
    keys = [F.struct(F.lit(4 * p + q).alias("quarters"), F.col(f"near{p}").alias("first"), F.col(f"near{q}").alias("second"))
            for p, q in combinations(_QUARTERS, 2)]
    keyed = table.select("*", F.inline(F.array(*keys)))
    x, y = keyed.alias("x"), keyed.alias("y")
    same = F.expr("x.quarters = y.quarters and x.first = y.first and x.second = y.second and x.fingerprint < y.fingerprint")
    verified = F.expr(f"bit_count(x.fingerprint ^ y.fingerprint) <= {LINK_BITS}")
    found = x.join(y, same & no_distance_apart("x", "y") & verified)
    return found.select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b")).distinct()


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest id of its group.

    Texts without words, null ones too, have fingerprint zero and are linked like
    any other. Rows that repeat an id are documents of their own. Null ids name a
    group only if it has no other. An empty table gives no rows; other columns are
    ignored.
    """
    signed = stored(document_fingerprints(docs, id_col, text_col), "fingerprints")
    distinct = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct, "distinct-fingerprints")
    roots = groups_of(linked_fingerprints(distinct))
    placed = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", "copies", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("members"))
    named = stored(attach(placed.drop("first_id"), groups, "root", "members").drop("root"), "fingerprint-groups")
    return attach(signed, named, "fingerprint", "copies").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and their groups for the documents table."""
    return similar_fingerprints(read_table(spark, folder, "documents"))
