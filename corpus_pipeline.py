"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` lists the stages in order. Each takes the session, the documents its
predecessor kept and the folder of the input tables, and returns a DataFrame;
all but the last return the columns of the documents table. ``run`` writes each
stage's result to the shared folder before the next one reads it, so a lost
executor never sets the pipeline back by more than a stage.

Null and empty texts fail the quality rules. Repeated rows pass the rules
together, and deduplication keeps one of them. An empty table passes through
every stage. Extra columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import decontamination, mixing, near_duplicates, quality_rules, token_files
from starmart.llm.common import read_table, shared_path, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repeat themselves, or consist of their host's boilerplate."""
    return quality_rules.accepted_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, edited ones included."""
    return decontamination.clean_documents(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return their index: doc_id, start, n_tokens, ids_crc32."""
    return token_files.encode_and_index(docs, shared_path(spark, "corpus-tokens"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
