"""Mix sources to target weights by entropy balancing.

Each source gets a token target. Among all document rates that meet the
targets, entropy balancing takes those closest to the given base rates in
relative entropy. They are the base rates times ``exp(multiplier of the
source)``; Newton steps on the convex dual find the multipliers. Documents of a
source and a base rate enter the dual by their tokens alone, so one aggregate
reads the documents and the steps work on its rows. Rates then become whole copies: every
document gets the whole part, and one more copy goes to documents drawn by a
hash of their id, up to the cut that brings the source's tokens nearest its target.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import read_table, small_table, stored, words_of

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source, and no document, is taken more often than this.
MAX_REPEATS = 3
#: Hash cells that documents are drawn by, and independent draws among which each source takes the nearest.
CELLS, DRAWS = 4096, 8


def token_targets(sizes: dict[str | None, int], weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> dict:
    """Share the tokens of all sources by weight; what a source cannot take is shared again among the others.

    Sources are ordered by code point, null last. No target exceeds
    ``max_repeats`` times its source's size.
    """
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = dict(zip(order, itertools.cycle(weights)))
    targets, left, open_sources = {}, float(sum(sizes.values())), list(order)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > max_repeats * sizes[s]]
        for source in full or open_sources:
            targets[source] = float(max_repeats * sizes[source]) if full else unit * weight[source]
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if full and s not in full]
    return targets


def balance(sized: DataFrame, targets: dict, tolerance: float = 1e-9, max_steps: int = 50) -> dict:
    """Dual multipliers per source, by Newton steps over ``sized`` (source, size, base).

    The dual is the sum over documents of size * base * exp(multiplier) less the
    sum of multiplier * target; sources share no documents, so its Hessian is
    diagonal and equals the tokens taken now.
    """
    spark = sized.sparkSession
    tokens = stored(sized.groupBy("source", "base").agg(F.sum("size").alias("size")), "mix-tokens")
    multiplier = {source: 0.0 for source, target in targets.items() if target > 0}
    for _ in range(max_steps):
        now = small_table(
            spark, [{"source": s, "multiplier": m} for s, m in multiplier.items()], "source string, multiplier double"
        )
        taken = (
            tokens.join(F.broadcast(now), tokens["source"].eqNullSafe(now["source"]))
            .groupBy(tokens["source"])
            .agg(F.sum(F.col("size") * F.col("base") * F.exp("multiplier")).alias("tokens"))
            .collect()
        )
        worst = 0.0
        for row in taken:
            step = (targets[row["source"]] - row["tokens"]) / row["tokens"]
            multiplier[row["source"]] += step
            worst = max(worst, abs(step))
        if worst < tolerance:
            break
    return multiplier


def _cell(draw: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", draw), F.lit(CELLS)).cast("int")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as a struct column ``row``, with doc_id, size, source_size, target and copies.

    Size is the number of words; null and empty texts have size 0 and get as many
    copies as the others of their source. Null is a source of its own. Rows that
    repeat an id share one draw. An empty table gives no rows. Sources without
    any words keep each document once.
    """
    spark = docs.sparkSession
    columns = [
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        F.size(words_of(F.col(text_col))).cast("long").alias("size"),
    ]
    sized = stored(docs.select(*columns).withColumn("base", F.lit(1.0)), "mix-sizes")
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = token_targets(totals)
    multipliers = balance(sized, targets)
    plan = []
    for source, size in totals.items():
        rate = min(math.exp(multipliers.get(source, 0.0)), MAX_REPEATS)
        whole = math.floor(rate + 1e-9)
        extra = max(targets[source] - whole * size, 0.0)
        plan.append({"source": source, "source_size": size, "target": targets[source], "whole": whole, "extra": extra})
    rates = small_table(spark, plan, "source string, source_size bigint, target double, whole int, extra double")

    drawn = sized.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(DRAWS - 1))))
    cells = drawn.groupBy("source", "draw", _cell(F.col("draw")).alias("cell")).agg(F.sum("size").alias("size"))
    upto = Window.partitionBy("source", "draw").orderBy("cell")
    sums = cells.withColumn("sum", F.sum("size").over(upto))
    wanted = rates.select(F.col("source").alias("name"), "extra")
    gaps = sums.join(F.broadcast(wanted), sums["source"].eqNullSafe(wanted["name"]))
    first = F.struct(F.col("extra").alias("gap"), F.lit(0).alias("draw"), F.lit(-1).alias("cell"))
    here = F.struct(F.abs(F.col("sum") - F.col("extra")).alias("gap"), "draw", "cell")
    cuts = gaps.groupBy("source").agg(F.min(F.least(first, here)).alias("cut"))
    chosen = {r["source"]: (r["cut"]["draw"], r["cut"]["cell"]) for r in cuts.collect()}
    final = small_table(
        spark,
        [{**p, "draw": chosen[p["source"]][0], "cut": chosen[p["source"]][1]} for p in plan],
        "source string, source_size bigint, target double, whole int, draw int, cut int",
    )
    rows = docs.select(F.struct("*").alias("row"), *columns)
    joined = rows.join(F.broadcast(final), rows["source"].eqNullSafe(final["source"]))
    copies = F.col("whole") + (_cell(F.col("draw")) <= F.col("cut")).cast("int")
    return joined.select("row", "doc_id", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as the mix takes it."""
    repeated = mix(docs).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of the documents table takes."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
