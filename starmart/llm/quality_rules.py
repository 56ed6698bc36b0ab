"""Quality rules: repeated content inside a text, and lines that a host repeats across documents.

A document fails the base rules when it is short or repeats itself. Beyond
that, lines are hashed and counted over the documents of their host (the
``source`` column). A line found in too many of them is boilerplate and does not
count as content; a document that keeps too little content is rejected.

A line is boilerplate only if the documents that share it differ otherwise.
Copies of one document share all their lines too, and removing those would
remove the document itself; such copies are left to deduplication. Documents
are told apart by their own text: the lines that few others hold and that are no
edited versions of shared lines. Documents without own text are told apart by which
shared lines they are made of, an edited line standing for its original, so that
near copies count as one and pages put together from different lines do not.

Everything here is SQL expressions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import SPACES, read_table, stored, words_of

#: Fewer words than this fail.
MIN_WORDS = 50
#: Share of words, in percent, that may lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate in this many documents of a host, however large the host is. Copies count once.
LINE_DOCUMENTS = 10
#: Smallest window hashes kept of a line. One changed word breaks three windows, so an edited line keeps one of four.
LINE_WINDOWS = 4
#: Share of its words that a document must keep once boilerplate lines are removed.
MIN_KEPT = 0.3

#: Positions of windows are kept in the low bits of their hashes, so that sorting brings equal windows together.
#: They take as many bits as the number of words needs.
_POSITION = "(shiftleft(1L, length(bin(size(words)))) - 1)"
#: Smallest hashes of a document's shared lines that tell it apart. Near copies, whose lines differ little, mostly agree on all.
OUTLINE_HASHES = 3

# Windows in order of hash, then position; null for fewer than three words.
_WINDOWS = f"""
    if(size(words) < 3, cast(array() as array<bigint>),
       sort_array(transform(sequence(0, size(words) - 3),
           i -> (xxhash64(words[i], words[i + 1], words[i + 2]) & ~{_POSITION}) | i)))
"""


def _same_window(other: str) -> str:
    """Whether window ``x`` and the one at index ``other`` have equal hashes and equal words."""
    here, there = f"cast(x & {_POSITION} as int)", f"cast(windows[{other}] & {_POSITION} as int)"
    equal = " and ".join(f"words[{here} + {k}] = words[{there} + {k}]" for k in range(3))
    return f"((x ^ windows[{other}]) <= {_POSITION} and (x ^ windows[{other}]) >= 0 and {equal})"


# Positions of windows found twice or more, ascending.
_REPEATED = f"""
    sort_array(filter(transform(windows, (x, j) -> if(
        (j > 0 and {_same_window('greatest(j - 1, 0)')})
        or (j < size(windows) - 1 and {_same_window('least(j + 1, size(windows) - 1)')}),
        x & {_POSITION}, -1L)), p -> p >= 0))
"""
# The smallest hashes of three-word windows of a line; the hash of the whole line if it has fewer words.
_LINE_WINDOWS = f"""
    transform(transform(distinct_lines, line -> split(lower(trim('{SPACES}' from line)), '[\\\\x20\\\\x09-\\\\x0D]+')), w ->
        if(size(w) < 3, array(xxhash64(array_join(w, ' '))),
           slice(array_sort(transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2]))), 1, {LINE_WINDOWS})))
"""
# Each repeated window covers the words up to the next one, three at most.
_COVERED = """
    aggregate(transform(repeated, (p, j) -> if(j = size(repeated) - 1, 3L, least(3L, repeated[least(j + 1, size(repeated) - 1)] - p))),
              0L, (a, b) -> a + b)
"""


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: word and symbol counts, repetition inside the text, and its distinct lines.

    ``text_key`` identifies the text. Null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"), text.alias("text"))
    words = base.withColumn("words", words_of(F.col("text"))).withColumn(
        "lines", F.expr(f"filter(split(text, '\\n'), line -> trim('{SPACES}' from line) <> '')")
    )
    windows = words.withColumn("windows", F.expr(_WINDOWS)).withColumn("distinct_lines", F.array_distinct("lines"))
    repeated = windows.withColumn("repeated", F.expr(_REPEATED))
    return repeated.select(
        "doc_id",
        "host",
        F.xxhash64("text").alias("text_key"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size("distinct_lines")).cast("long").alias("n_dup_lines"),
        F.expr(_COVERED).alias("n_repeat_words"),
        F.zip_with(
            "distinct_lines",
            F.expr(_LINE_WINDOWS),
            lambda line, windows: F.struct(
                F.xxhash64(F.lower(F.trim(line, F.lit(SPACES)))).alias("line"),
                F.size(words_of(line)).alias("words"),
                windows.alias("windows"),
            ),
        ).alias("lines"),
    )


def boilerplate_lines(features: DataFrame) -> DataFrame:
    """(host, line) of the lines that too many otherwise different documents of a host share."""
    texts = features.select("host", "text_key", "lines").dropDuplicates(["host", "text_key"])
    lines = texts.select("host", F.xxhash64("host", "text_key").alias("text"), F.explode("lines").alias("l")).select(
        "host", "text", F.xxhash64("host", "l.line").alias("key"), "l.line", "l.windows"
    )
    counted = lines.groupBy("key").agg(
        F.count(F.lit(1)).alias("texts"), F.first("host").alias("host"), F.first("line").alias("line"), F.first("windows").alias("windows")
    )
    frequent = stored(counted.where(F.col("texts") >= LINE_DOCUMENTS), "frequent-lines")

    # Own text: lines that share neither their words nor a window with a frequent line of the host.
    known = frequent.select(F.explode("windows").alias("w"), "host", "key").select(F.xxhash64("host", "w").alias("known"), "key")
    known = known.groupBy("known").agg(F.min("key").alias("original"))
    windows = lines.join(frequent, "key", "left_anti").select("host", "text", "key", F.explode("windows").alias("window"))
    others = (
        windows.join(known, F.xxhash64("host", "window") == F.col("known"), "left")
        .groupBy("text", "key")
        .agg(F.min("original").alias("shared"), F.min("window").alias("window"))
        .select("text", "shared", F.when(F.col("shared").isNull(), F.col("window")).alias("own"))
    )
    holders = lines.select("text", "key").join(frequent.select("key"), "key")
    outline = [F.min(F.when(F.col("shared").isNotNull(), F.xxhash64("shared", F.lit(i)))) for i in range(OUTLINE_HASHES)]
    apart = others.union(holders.select("text", F.col("key").alias("shared"), F.lit(None).cast("long"))).groupBy("text").agg(
        F.coalesce(F.min("own"), F.xxhash64(*outline)).alias("own")
    )
    distinct = holders.join(apart, "text").select("key", "own").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("documents"))
    found = distinct.where(F.col("documents") >= LINE_DOCUMENTS)
    return found.join(frequent.select("key", "host", "line"), "key").select("host", "line")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The features of every document with ``base_failed``, ``boilerplate_words`` and the verdict ``kept``.

    Null and empty texts have no words and fail. Null is a host of its own.
    Repeated rows get the same verdict each. An empty table gives no rows.
    """
    features = stored(text_features(docs, id_col, text_col, host_col), "quality-features")
    boilerplate = boilerplate_lines(features)
    lines = features.select("host", "text_key", F.explode("lines").alias("l")).select("host", "text_key", "l.line", "l.words")
    matched = lines.join(
        boilerplate.select(F.col("host").alias("h"), F.col("line").alias("found")),
        (F.col("line") == F.col("found")) & F.col("host").eqNullSafe(F.col("h")),
    )
    removed = (
        matched.groupBy("host", "text_key", "line")
        .agg(F.max("words").alias("words"))
        .groupBy(F.col("host").alias("h"), F.col("text_key").alias("k"))
        .agg(F.sum("words").alias("removed"))
    )
    joined = features.join(removed, (F.col("text_key") == F.col("k")) & F.col("host").eqNullSafe(F.col("h")), "left")
    line_words = F.aggregate("lines", F.lit(0), lambda total, line: total + line["words"])
    boilerplate_words = F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = line_words - boilerplate_words < MIN_KEPT * line_words
    return joined.select(
        *features.columns[:-1],
        boilerplate_words.alias("boilerplate_words"),
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
    )


def accepted_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    # Texts are judged without ids, which would be stored for nothing.
    texts = docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text"), F.col(host_col).alias("host"))
    rejected = judge(texts, "id", "text", "host").where(~F.col("kept")).select("host", "text_key").distinct()
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(host_col).cast("string").alias("h"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("k"),
    )
    same = (F.col("k") == F.col("text_key")) & F.col("h").eqNullSafe(F.col("host"))
    return rows.join(rejected, same, "left_anti").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of the documents table."""
    return judge(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "boilerplate_words",
    )
