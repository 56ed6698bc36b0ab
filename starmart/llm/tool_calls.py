"""Link tool calls in conversations to their results, order them, validate arguments, write canonical JSON.

Calls and results carry an identifier; a join links them. Arguments may name the
result of another call (``{"$result": "call id"}`` as a value), so a call comes
after those it depends on: its ``step`` is one more than the largest step among
them. Steps are found by joins, one round per step, over conversations of any
length. Canonical JSON has sorted keys and no optional white space.

Everything here is SQL expressions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored

#: How a value names the result of another call.
REFERENCE = r'"\$result"\s*:\s*"([^"\\]+)"'


def argument_errors(name: Column, arguments: Column, schemas: Mapping[str, Mapping[str, str]]) -> Column:
    """What is wrong with ``arguments`` (variant) of tool ``name``; an empty array if nothing is.

    ``schemas`` maps tool names to parameters and their SQL types; a type that ends
    in ``?`` marks an optional parameter. References stand for any type.
    """
    nothing = F.array().cast("array<string>")
    found = F.when(arguments.isNull(), F.array(F.lit("arguments are not a JSON object")))
    for tool, parameters in schemas.items():
        problems = []
        for parameter, kind in parameters.items():
            path = f"$.{parameter}"
            value = F.try_variant_get(arguments, path, "variant")
            missing = value.isNull() | F.is_variant_null(value)
            referred = F.try_variant_get(arguments, f"{path}['$result']", "string").isNotNull()
            wrong = ~missing & ~referred & F.try_variant_get(arguments, path, kind.rstrip("?")).isNull()
            problems.append(F.when(wrong, F.lit(f"{parameter} is not {kind.rstrip('?')}")))
            if not kind.endswith("?"):
                problems.append(F.when(missing, F.lit(f"{parameter} is missing")))
        found = found.when(name == tool, F.array_compact(F.array(*problems)) if problems else nothing)
    return found.otherwise(F.array(F.lit("unknown tool")))


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) for ``calls`` with the array ``needs`` of call ids they depend on.

    Needs that name no call of the conversation do not delay a call. Calls that
    need one another have no order; their step is null.
    """
    nodes = calls.select("conv_id", "call_id").distinct()
    edges = calls.select("conv_id", "call_id", F.explode("needs").alias("needed")).distinct()
    known = nodes.select(F.col("conv_id").alias("c"), F.col("call_id").alias("k"))
    edges = stored(
        edges.join(known, (F.col("needed") == F.col("k")) & F.col("conv_id").eqNullSafe(F.col("c"))).select(
            "conv_id", "call_id", "needed"
        ),
        "call-needs",
    )
    waiting = nodes.join(edges.select(F.col("conv_id").alias("c"), F.col("call_id").alias("k")).distinct(),
                         (F.col("call_id") == F.col("k")) & F.col("conv_id").eqNullSafe(F.col("c")), "left")
    done = stored(waiting.where("k is null").select("conv_id", "call_id", F.lit(0).alias("step")), "call-steps")
    step = 0
    while not edges.isEmpty():
        step += 1
        ready = done.select(F.col("conv_id").alias("c"), F.col("call_id").alias("k"), "step")
        state = edges.join(ready, (F.col("needed") == F.col("k")) & F.col("conv_id").eqNullSafe(F.col("c")), "left")
        open_calls = state.groupBy("conv_id", "call_id").agg(F.count_if(F.col("k").isNull()).alias("left"))
        next_calls = stored(open_calls.where("left = 0").select("conv_id", "call_id", F.lit(step).alias("step")), "call-steps")
        if next_calls.isEmpty():
            stuck = edges.select("conv_id", "call_id", F.lit(None).cast("int").alias("step")).distinct()
            return done.union(stuck)
        done = done.union(next_calls)
        gone = next_calls.select(F.col("conv_id").alias("c"), F.col("call_id").alias("k"))
        edges = stored(
            edges.join(gone, (F.col("call_id") == F.col("k")) & F.col("conv_id").eqNullSafe(F.col("c")), "left_anti"), "call-needs"
        )
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row per call and its result, and per result without a call.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text);
    ``results`` has conv_id, turn, call_id and content. The row gives the turns,
    the ``step`` in dependency order, ``status`` (linked, no result, no call, or
    result before call), ``errors`` in the arguments and ``record``, the canonical
    JSON of call and result.

    Repeated calls and results with the same identifier count once, the earliest;
    ties go to the smaller text. A null identifier links with nothing. Text that is
    no JSON object is an error, and is left out of the record. Empty tables give
    no rows.
    """
    key = ["conv_id", "call_id"]
    arguments = F.try_parse_json(F.col("arguments"))
    first = F.min_by(F.struct("turn", "name", "arguments"), F.struct("turn", "name", "arguments"))
    unnamed = calls.where("call_id is null").select(*key, "turn", "name", "arguments")
    once = calls.where("call_id is not null").groupBy(*key).agg(first.alias("c")).select(*key, "c.*").union(unnamed)
    parsed = once.withColumn("json", F.when(F.schema_of_variant(arguments).startswith("OBJECT"), arguments))
    checked = parsed.select(
        *key, "turn", "name", "json",
        argument_errors(F.col("name"), F.col("json"), schemas).alias("errors"),
        F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(REFERENCE), F.lit(1))).alias("needs"),
    )
    steps = call_steps(checked.where("call_id is not null")).select(F.col("conv_id").alias("sc"), F.col("call_id").alias("sk"), "step")
    ordered = checked.join(steps, (F.col("call_id") == F.col("sk")) & F.col("conv_id").eqNullSafe(F.col("sc")), "left")

    reply = F.min(F.struct(F.col("turn").alias("result_turn"), "content"))
    lone = results.where("call_id is null").select(*key, F.struct(F.col("turn").alias("result_turn"), "content").alias("r"))
    replies = results.where("call_id is not null").groupBy(*key).agg(reply.alias("r")).union(lone)
    replies = replies.select(F.col("conv_id").alias("rc"), F.col("call_id").alias("rk"), "r.*", F.lit(True).alias("answered"))
    both = ordered.withColumn("called", F.lit(True)).join(
        replies, (F.col("call_id") == F.col("rk")) & F.col("conv_id").eqNullSafe(F.col("rc")), "full"
    )
    status = (
        F.when(F.col("called").isNull(), "no call")
        .when(F.col("answered").isNull(), "no result")
        .when(F.col("result_turn") < F.col("turn"), "result before call")
        .otherwise("linked")
    )
    # Fields stand in alphabetical order, as do the keys of a parsed object.
    record = F.to_json(F.struct(F.col("json").alias("arguments"), F.coalesce("call_id", "rk").alias("id"), "name",
                                F.col("content").alias("result")))
    return both.select(
        F.coalesce("conv_id", "rc").alias("conv_id"), F.coalesce("call_id", "rk").alias("call_id"),
        F.col("turn").alias("call_turn"), "result_turn", "step", "name", status.alias("status"), "errors", record.alias("record"),
    )
