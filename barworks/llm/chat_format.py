"""Turns tool calls and their results into chat messages for training.

Calls are joined to their results by identifier, put in an order in which
every call follows the one it builds on, checked against the tools' argument
schemas and written as canonical JSON: sorted keys, no spaces, no nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.columns import written

CALL = ["conv_id", "call_id"]
# JSON types and the names that Spark gives them in a variant.
TYPES = {"string": ["STRING"], "integer": ["BIGINT"], "boolean": ["BOOLEAN"], "array": ["ARRAY"], "object": ["OBJECT"],
         "number": ["BIGINT", "DECIMAL", "DOUBLE"]}


def _fault(tools: dict[str, dict[str, dict[str, str]]]) -> Column:
    """Why a call's arguments break its tool's schema; null if they don't."""
    parsed = F.try_parse_json("arguments")
    fault = F.when(parsed.isNull() | ~F.schema_of_variant(parsed).startswith("OBJECT"), "arguments are not an object")
    known = F.lit(False)
    for name, schema in tools.items():
        known = known | (F.col("name") == name)
        for need, fields in schema.items():
            for field, kind in fields.items():
                value = F.try_variant_get(parsed, f"$['{field}']", "variant")
                this = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
                absent = value.isNull() | (this == "VOID")
                if need == "required":
                    fault = fault.when((F.col("name") == name) & absent, f"{field} is missing")
                fault = fault.when((F.col("name") == name) & ~absent & ~this.isin(TYPES[kind]), f"{field} is not {kind}")
    return F.when(~F.coalesce(known, F.lit(False)), "unknown tool").otherwise(fault)


def _depths(calls: DataFrame) -> DataFrame:
    """How many calls each call builds on, one after the other; null where
    they form a circle.

    In each pass a call takes over how far its predecessor has come, so the
    distance covered doubles and a chain of n calls needs log n passes."""
    nodes = calls.select(*CALL, F.col("after").alias("up"))
    known = calls.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("found"))
    state = (nodes.join(known, ["conv_id", "up"], "left")
             .select(*CALL, F.when(F.col("found"), F.col("up")).alias("up"),
                     F.coalesce(F.col("found"), F.lit(False)).cast("long").alias("depth")))
    state, reach, most = written(state, "calls"), 1, calls.count()
    while reach <= most and not state.filter("up IS NOT NULL").isEmpty():
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"),
                             F.col("depth").alias("more"))
        state = written(state.join(above, ["conv_id", "up"], "left").select(
            *CALL, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "calls")
        reach *= 2
    return state.select(*CALL, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict[str, dict[str, str]]]) -> DataFrame:
    """One row for each call, with the chat messages of the call and its result.

    ``calls`` has conv_id, call_id, turn, name, arguments (JSON text) and
    after, the id of the call it builds on or null; ``results`` has conv_id,
    call_id and content.  ``tools`` maps a tool's name to its "required" and
    "optional" fields and their JSON types.

    Sorting by conv_id, depth, turn and call_id puts each call behind the one
    it builds on.  Depth is null for calls that build on each other in a
    circle; a predecessor that does not exist is ignored.  ``status`` is "ok",
    "no result" or what is wrong with the arguments; the messages are written
    all the same, with arguments that are not JSON as plain text.  Of calls
    with one id in a conversation the earliest counts, and of results the
    least text; rows without a conversation or an id are left out, as are
    results without a call.  Other columns are ignored."""
    usable = "conv_id IS NOT NULL AND call_id IS NOT NULL"
    first = F.struct("turn", "name", "arguments", "after")
    calls = written(calls.filter(usable).groupBy(*CALL).agg(F.min(first).alias("c")).select(*CALL, "c.*"), "calls")
    results = results.filter(usable).groupBy(*CALL).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    linked = calls.join(results, CALL, "left").join(_depths(calls), CALL)
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct("arguments")))
    # Parts are put together in the order of their keys.
    function = F.concat(F.lit('{"arguments":'), arguments, F.lit(","),
                        F.expr("substr(to_json(struct(coalesce(name, '') AS name)), 2)"))
    call = F.concat(F.lit('{"role":"assistant","tool_calls":[{"function":'), function, F.lit(","),
                    F.expr("substr(to_json(struct(cast(call_id AS string) AS id, 'function' AS type)), 2)"), F.lit("]}"))
    answer = F.to_json(F.struct("content", F.lit("tool").alias("role"), F.col("call_id").cast("string").alias("tool_call_id")))
    return linked.select(
        *CALL, "turn", "depth", F.coalesce(_fault(tools), F.when(F.col("answered"), "ok").otherwise("no result")).alias("status"),
        call.alias("call_message"), F.when(F.col("answered"), answer).alias("result_message"))
