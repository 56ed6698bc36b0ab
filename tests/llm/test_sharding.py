"""Sharding: level shards, gapless slots, limited movement."""

import zlib
from collections import Counter

from starmart.llm.sharding import assign_shards, document_shards, plan_overflow, ring_nodes

SCHEMA = "doc_id long, text string, shard string, copies int"


def test_odd_rows_are_dealt_level_and_gapless(spark):
    rows = [(i, f"text {i}" * (i % 7), "x", 1) for i in range(200)]
    rows += [(None, None, None, None)] * 90 + [(7, "again", "y", 2)] * 50 + [(8, "", None, 3)]
    out = assign_shards(spark.createDataFrame(rows, SCHEMA), 16).collect()
    assert Counter((r.doc_id, r.size) for r in out) == Counter((r[0], len((r[1] or "").encode()) + 1) for r in rows)
    assert Counter(r.text_crc32 for r in out) == Counter(zlib.crc32((r[1] or "").encode()) for r in rows)
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_empty_table_and_few_rows(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA), 4).count() == 0
    assert assign_shards(spark.createDataFrame([(1, "a", "", 0)], SCHEMA), 4).count() == 1


def test_overflow_goes_to_the_next_node_with_room():
    nodes = ring_nodes(3)
    cell = nodes[0][0]
    plan = plan_overflow({cell: 10}, 3)
    assert [p["past"] - p["first"] for p in plan] == [[4, 3, 3][p["shard"]] for p in plan]
    assert [p["shard"] for p in plan] == list(dict.fromkeys(shard for _, shard in nodes))


def test_one_more_shard_moves_a_minority(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "string(id) text")
    before = {r.doc_id: r.shard for r in assign_shards(docs, 16).collect()}
    after = {r.doc_id: r.shard for r in assign_shards(docs, 17).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.45 * len(before)


def test_job_covers_the_table(spark, small_dir):
    assert document_shards(spark, small_dir).count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
