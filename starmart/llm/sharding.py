"""Deal documents into training shards on a consistent-hash ring with bounded loads.

The ring has ``CELLS`` equal arcs. Every shard owns several virtual nodes on it,
and a document belongs to the first node clockwise from the hash of its id.
Shards have fixed capacities; documents that meet a full shard continue
clockwise to the next node whose shard has room. Capacities differ by at most
one document and add up to the number of documents, so the shards end up level
while most documents stay where plain consistent hashing puts them.

Only the number of documents per arc, at most ``CELLS`` small rows, is planned
outside the executors; documents themselves are ranked within their arc.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import read_table, small_table, stored

#: Arcs of the ring.
CELLS = 4096
#: Virtual nodes of each shard.
NODES_PER_SHARD = 64


def ring_nodes(shards: int, nodes_per_shard: int = NODES_PER_SHARD) -> list[tuple[int, int]]:
    """(arc, shard) of every virtual node in clockwise order. A shard's nodes never depend on the others."""
    nodes = []
    for shard in range(shards):
        for node in range(nodes_per_shard):
            digest = hashlib.sha256(f"shard {shard} node {node}".encode()).digest()
            nodes.append((int.from_bytes(digest[:8], "big") % CELLS, shard))
    return sorted(nodes)


def plan_overflow(counts: dict[int, int], shards: int, nodes_per_shard: int = NODES_PER_SHARD) -> list[dict]:
    """Split each arc's documents over shards: rows of arc, first rank, past-the-last rank, shard and first slot.

    Arcs are served in order. Each fills the shard of its next node clockwise and
    passes what does not fit to the next node whose shard still has room.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    nodes = [node for node in ring_nodes(shards, nodes_per_shard) if room[node[1]]]
    plan = []
    for cell in sorted(counts):
        start, left = 0, counts[cell]
        while left:
            _, shard = nodes[bisect.bisect_left(nodes, (cell, -1)) % len(nodes)]
            taken = min(left, room[shard] - filled[shard])
            plan.append({"cell": cell, "first": start, "past": start + taken, "shard": shard, "base": filled[shard]})
            filled[shard] += taken
            start, left = start + taken, left - taken
            if filled[shard] == room[shard]:
                nodes = [node for node in nodes if node[1] != shard]
    return plan


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, size in bytes plus one, text checksum, shard and slot within the shard.

    Shard sizes differ by at most one document; slots of a shard run from 0
    without gaps. A null text has size 1 and the checksum of the empty text.
    Null ids hash like any other value. Repeated rows are separate documents:
    they are counted before they are dealt, so a key with many rows needs no
    single task to hold them. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")
    grouped = stored(
        keyed.groupBy("doc_id", "size", "text_crc32").agg(F.count(F.lit(1)).alias("copies")).withColumn("cell", cell),
        "shard-keys",
    )
    counts = {row["cell"]: row["n"] for row in grouped.groupBy("cell").agg(F.sum("copies").alias("n")).collect()}
    plan = small_table(
        docs.sparkSession,
        plan_overflow(counts, shards),
        "cell int, first bigint, past bigint, shard int, base bigint",
    )
    within = Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")
    ranked = grouped.withColumn("before", F.sum("copies").over(within) - F.col("copies"))
    each = ranked.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    placed = each.withColumn("rank", F.col("before") + F.col("copy")).join(F.broadcast(plan), "cell")
    return placed.where("rank >= first and rank < past").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Deal the documents table into ``shards`` shards whose document counts differ by at most one."""
    dealt = assign_shards(read_table(spark, folder, "documents"), shards)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
