"""The pipeline end to end, and its stages on odd rows."""

import random

import corpus_pipeline


def test_run_over_a_table(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and out.count() > 20


def test_each_stage_drops_what_it_should(spark, small_dir):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    prose = [" ".join(word() for _ in range(120)) for _ in range(12)]
    passage = spark.read.parquet(f"{small_dir}/benchmark.parquet").orderBy("item_id").head()["text"]
    texts = dict(enumerate(prose))
    texts |= {20: "too short to keep", 21: None, 22: "again and again " * 40}
    texts |= {30: prose[0], 31: prose[1] + " with an ending", 40: f"{prose[2][:300]} {passage} {prose[3][:300]}"}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    good = set(range(12))
    kept = {
        "quality rules": good | {30, 31, 40},
        "near duplicates": good | {40},
        "benchmark decontamination": good,
        "source mix": good,
        "token files": good,
    }
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.stored(stage(spark, docs, small_dir), "stage")
        assert sorted(r.doc_id for r in after.select("doc_id").collect()) == sorted(kept[name]), name
        docs = after


def test_stages_keep_columns_and_take_odd_rows(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/documents.parquet").limit(60)
    odd = table.limit(1).selectExpr("cast(null as bigint) doc_id", "cast(null as string) text", "cast(null as string) lang",
                                    "cast(null as string) source", "cast(null as bigint) n_chars")
    for docs in (table.union(table.limit(5)).union(odd).selectExpr("*", "1 copies", "'x' row", "2 text_key"), table.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            after, before = stage(spark, docs, small_dir), docs.count()
            if name != "token files":
                assert after.columns == docs.columns, name
                docs = spark.createDataFrame(after.collect(), docs.schema)
            assert after.count() <= before * (3 if name == "source mix" else 1), name
