"""Links, order, checks and JSON of made-up tool calls."""

from __future__ import annotations

import json

from mrrkit.llm.toolcalls import link_tool_calls

CALLS = "conv_id long, call_id string, turn long, after string, name string, arguments string"
RESULTS = "conv_id long, call_id string, turn long, content string"
SCHEMA = {
    "type": "object",
    "properties": {"city": {"type": "string"}, "days": {"type": "integer"}, "extra": {"type": "object"}},
    "required": ["city"],
    "additionalProperties": False,
}


def test_links_orders_and_checks(spark):
    calls = [
        (1, "b", 1, "a", "weather", '{"days": 3, "city": "Ulm", "extra": {"z": 1.50, "a": [1, "é"]}}'),
        (1, "a", 5, None, "weather", '{"city": "Köln"}'),
        (1, "a", 9, "b", "weather", '{"city": "later copy"}'),
        (1, "c", 2, "b", "weather", '{"days": "3", "when": 1}'),
        (1, "d", 3, "gone", "weather", "[1]"),
        (1, "e", 3, None, "other", 'say "hi" to \n{them'),
        (1, "f", 3, "g", "weather", '{"city": "x"}'),
        (1, "g", 3, "f", "weather", '{"city": "x"}'),
        (2, "a", 1, None, "weather", '{"city": null}'),
        (None, "a", 1, None, "weather", "{}"),
        (1, None, 1, None, None, None),
        (3, "n", None, None, None, None),
    ]
    results = [(1, "b", 2, "sun"), (1, "b", 3, "second"), (1, "a", 6, None), (1, "z", 4, "orphan"), (1, None, 1, "x")]
    tools = [("weather", json.dumps(SCHEMA)), (None, None)]
    found = link_tool_calls(
        spark.createDataFrame(calls, CALLS),
        spark.createDataFrame(results, RESULTS),
        spark.createDataFrame(tools, "name string, parameters string"),
    )
    got = {(r.conv_id, r.call_id): r for r in found.collect()}
    assert {k: (r.status, r.depth) for k, r in got.items()} == {
        (1, "a"): ("linked", 0),
        (1, "b"): ("linked", 1),
        (1, "c"): ("bad_arguments", 2),
        (1, "d"): ("bad_arguments", 0),
        (1, "e"): ("unknown_tool", 0),
        (1, "f"): ("cyclic", None),
        (1, "g"): ("cyclic", None),
        (1, "z"): ("no_call", None),
        (2, "a"): ("bad_arguments", 0),
        (3, "n"): ("unknown_tool", 0),
    }
    assert got[1, "c"].problems == ["missing city", "unexpected when", "wrong type days"]
    assert got[1, "b"].message == (
        '{"arguments":{"city":"Ulm","days":3,"extra":{"a":[1,"é"],"z":1.5}},"id":"b","name":"weather","result":"sun"}'
    )
    assert json.loads(got[1, "e"].message)["arguments"] == 'say "hi" to \n{them'


def test_long_chains_and_empty_tables(spark):
    chain = [(1, str(i), 0, str(i - 1) if i else None, "t", "{}") for i in range(40)]
    empty = spark.createDataFrame([], RESULTS)
    tools = spark.createDataFrame([("t", "{}")], "name string, parameters string")
    rows = link_tool_calls(spark.createDataFrame(chain, CALLS), empty, tools).collect()
    assert all(r.depth == int(r.call_id) and r.status == "no_result" for r in rows) and len(rows) == 40
    assert link_tool_calls(spark.createDataFrame([], CALLS), empty, tools.limit(0)).count() == 0


def test_lists_of_types_allowed_values_and_schemas_beyond_the_check(spark):
    unit = {"type": ["string", "null"], "enum": ["C", "F", None]}
    nested = {"properties": {"at": {"type": "object", "properties": {"x": {"type": "number"}}}}}
    tools = [("weather", json.dumps({"properties": {"unit": unit, "days": {"enum": [1, "2"]}, "any": {}}})), ("map", json.dumps(nested))]
    tools.append(("either", json.dumps({"anyOf": [{"required": ["a"]}]})))
    given = {
        "fits": ("weather", {"unit": None, "days": 1, "any": [2]}, "linked", []),
        "type": ("weather", {"unit": 3}, "bad_arguments", ["wrong type unit"]),
        "value": ("weather", {"unit": "K", "days": "1"}, "bad_arguments", ["value not allowed days", "value not allowed unit"]),
        "nested": ("map", {"at": {"x": "far"}}, "unchecked", []),
        "choice": ("either", {}, "unchecked", []),
    }
    calls = [(1, key, 1, None, name, json.dumps(arguments)) for key, (name, arguments, _, _) in given.items()]
    found = link_tool_calls(
        spark.createDataFrame(calls, CALLS),
        spark.createDataFrame([(1, key, 2, "ok") for key in given], RESULTS),
        spark.createDataFrame(tools, "name string, parameters string"),
    )
    assert {r.call_id: (r.status, r.problems) for r in found.collect()} == {k: v[2:] for k, v in given.items()}
