"""Helpers shared by the text operators: table access, shared scratch folders and small lookup tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder that every executor reaches."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{folder.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back: later steps neither recompute it nor lose it."""
    path = shared_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """A DataFrame of a few rows held in the plan itself. ``schema`` is a DDL column list."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))


def trimmed(text: Column) -> Column:
    """``text`` without white space at its ends."""
    return F.trim(text, F.lit(SPACES))


def words_of(text: Column) -> Column:
    """Array of the words of ``text``; empty for null and for text without words."""
    body = trimmed(F.coalesce(text, F.lit("")))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, r"[\x20\x09-\x0D]+"))
