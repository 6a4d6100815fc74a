"""Linking tool calls with their results for chat training data, with built-in functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.plans.lineage import materialize

_PROPERTIES = "map<string,map<string,variant>>"
_SCHEMA = f"struct<properties:{_PROPERTIES},required:array<string>,additionalProperties:boolean>"
#: Keywords of a schema that are checked or only describe; arguments under any other one are not known to fit.
_OF_OBJECT = ("type", "properties", "required", "additionalProperties", "title", "description", "$schema")
_OF_PROPERTY = ("type", "enum", "title", "description", "default", "examples")
#: The names that a variant's type can begin with, for each type of JSON Schema.
_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
    "null": "VOID",
}


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Calls joined to their results, checked, and in an order in which each follows the call it builds on.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``after`` (the call_id whose
    result it uses, or null), ``name`` and ``arguments`` (JSON text);
    ``results`` has ``conv_id``, ``call_id``, ``turn`` and ``content``; ``tools``
    has ``name`` and ``parameters`` (a JSON Schema of an object: the types and
    allowed values of properties, required ones, and whether others are allowed).

    Returns one row per (conv_id, call_id) of either side: ``depth`` (0 for a
    call that builds on none; ordering by depth, turn, call_id puts every call
    after the one it uses), ``turn``, ``status`` and ``message``, canonical JSON with sorted keys and no
    white space, in which arguments that aren't JSON stay as text. The status is the first that applies of ``no_call`` (a result
    without a call), ``cyclic`` (it builds on itself, directly or not; depth is null), ``unknown_tool``,
    ``bad_arguments``, ``no_result``, ``unchecked`` (the schema asks for more than is checked here, such as nested properties) and ``linked``; ``problems`` lists what is wrong
    with the arguments. Of calls or results that share an id the earliest
    counts. Rows with a null conv_id or call_id link to nothing and are left out. Empty
    tables give an empty result.
    """
    calls = materialize(_earliest(calls, ["turn", "after", "name", "arguments"]), "calls")
    results = _earliest(results, ["turn", "content"]).withColumnRenamed("turn", "result_turn")
    tools = tools.filter("name IS NOT NULL").groupBy("name").agg(F.min("parameters").alias("parameters"))
    checked = calls.join(tools, "name", "left").withColumn("schema", F.from_json("parameters", _SCHEMA))
    checked = checked.withColumn("given", F.from_json("arguments", "map<string,variant>"))
    checked = checked.withColumn("problems", _problems()).withColumn("partly", _asks_for_more())
    checked = checked.join(_depths(calls), ["conv_id", "call_id"], "left")
    linked = checked.join(results, ["conv_id", "call_id"], "full")
    status = (
        F.when(F.col("is_call").isNull(), "no_call")
        .when(F.col("depth").isNull(), "cyclic")
        .when(F.col("schema").isNull(), "unknown_tool")
        .when(F.size("problems") > 0, "bad_arguments")
        .when(F.col("is_result").isNull(), "no_result")
        .when(F.col("partly"), "unchecked")
        .otherwise("linked")
    )
    # Fields in alphabetical order; the keys inside a variant are sorted by its format.
    message = F.to_json(
        F.struct(
            F.expr("coalesce(try_parse_json(arguments), CAST(arguments AS VARIANT))").alias("arguments"),
            F.col("call_id").alias("id"),
            F.col("name"),
            F.col("content").alias("result"),
        )
    )
    return linked.select(
        "conv_id",
        "call_id",
        "depth",
        F.coalesce("turn", "result_turn").alias("turn"),
        status.alias("status"),
        F.coalesce("problems", F.array().cast("array<string>")).alias("problems"),
        message.alias("message"),
    )


def _earliest(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per conversation and call id, aggregated before any shuffle."""
    kind = "is_result" if "content" in columns else "is_call"
    named = rows.filter("conv_id IS NOT NULL AND call_id IS NOT NULL")
    first = named.groupBy("conv_id", "call_id").agg(F.min(F.struct(*columns)).alias("first"))
    return first.select("conv_id", "call_id", "first.*", F.lit(True).alias(kind))


def _problems():
    """What keeps ``given`` from fitting ``schema``: one text for each fault, in alphabetical order."""
    missing = F.transform(
        F.array_except(F.coalesce("schema.required", F.array().cast("array<string>")), F.map_keys("given")),
        lambda key: F.concat(F.lit("missing "), key),
    )
    faults = F.transform(
        F.map_entries("given"),
        lambda entry: F.when(
            ~F.map_contains_key(_properties(), entry.key),
            F.when(~F.coalesce("schema.additionalProperties", F.lit(True)), F.concat(F.lit("unexpected "), entry.key)),
        )
        .when(~F.regexp(F.schema_of_variant(entry.value), _type_names(_properties()[entry.key])), F.concat(F.lit("wrong type "), entry.key))
        .when(~_allowed(entry.value, _properties()[entry.key]), F.concat(F.lit("value not allowed "), entry.key)),
    )
    return F.when(F.col("schema").isNull(), F.array().cast("array<string>")).otherwise(
        F.when(F.col("given").isNull(), F.array(F.lit("not an object"))).otherwise(
            F.array_sort(F.array_compact(F.concat(missing, faults)))
        )
    )


def _properties():
    return F.coalesce("schema.properties", F.from_json(F.lit("{}"), _PROPERTIES))


def _type_names(rules: Column) -> Column:
    """A pattern for the types that a property may have: one, any of a list, or all."""
    types = F.create_map(*(F.lit(x) for pair in _TYPES.items() for x in pair))
    named = F.coalesce(F.try_variant_get(rules["type"], "$", "array<string>"), F.array(F.try_variant_get(rules["type"], "$", "string")))
    return F.concat(F.lit("^("), F.array_join(F.transform(named, lambda t: F.coalesce(types[t], F.lit(".*"))), "|"), F.lit(")$"))


def _allowed(value: Column, rules: Column) -> Column:
    """Whether a value is among those that the property lists, if it lists any."""
    listed = F.try_variant_get(rules["enum"], "$", "array<variant>")
    return F.coalesce(F.exists(listed, lambda one: F.to_json(one) == F.to_json(value)), F.lit(True))


def _asks_for_more() -> Column:
    """Whether a schema holds keywords that :func:`_problems` doesn't look at."""
    top = F.map_keys(F.from_json("parameters", "map<string,variant>"))
    inner = F.flatten(F.transform(F.map_values(_properties()), F.map_keys))
    beyond = lambda keys, known: F.size(F.array_except(keys, F.array(*map(F.lit, known)))) > 0
    return F.coalesce(beyond(top, _OF_OBJECT) | beyond(inner, _OF_PROPERTY), F.lit(False))


def _depths(calls: DataFrame) -> DataFrame:
    """How many calls each call builds on in a row: (conv_id, call_id, depth), null in and behind a cycle.

    Every turn doubles how far a call looks back, so a chain of n calls takes
    log2(n) joins, however the calls of one conversation are spread. A call that
    builds on an unknown one starts at 0.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    back = calls.select("conv_id", "call_id", "after").join(known, ["conv_id", "after"], "left")
    back = materialize(
        back.select(
            "conv_id",
            "call_id",
            F.when(F.col("known"), F.col("after")).alias("back"),
            F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth"),
        ),
        "depths",
    )
    turns = math.ceil(math.log2(max(2, back.count()))) + 1
    for _ in range(turns):
        if back.filter("back IS NOT NULL").isEmpty():
            break
        earlier = back.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"), F.col("depth").alias("more"))
        open_ = back.filter("back IS NOT NULL").join(earlier, ["conv_id", "back"])
        open_ = open_.select("conv_id", "call_id", F.col("further").alias("back"), (F.col("depth") + F.col("more")).alias("depth"))
        back = materialize(back.filter("back IS NULL").unionByName(open_), "depths")
    return back.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))
