"""Linking of tool calls on chats made up for the test."""

import json

import pytest

from tidewatch.llm import tool_calls as tc

MESSAGES = "conv_id long, turn long, role string, text string, tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string, step string"
SCHEMA = {"type": "object", "properties": {"city": {"type": "string"}, "days": {"type": "integer"}}, "required": ["city"],
          "additionalProperties": False}
TOOLS = [("weather", json.dumps(SCHEMA)), ("sum", "{}"), ("sum", None), (None, "{}")]


def test_links_orders_and_checks(spark):
    use = lambda i: json.dumps({"x": [{"$result": i}]})
    rows = [
        (1, 1, "assistant", None, [("c", "sum", use("b")), ("b", "sum", use("a")), ("a", "weather", '{"days": 2, "city":"Łódź"}')], None),
        (1, 2, "tool", "rain", None, "a"), (1, 2, "tool", "rain", None, "a"), (1, 3, "tool", "wet", None, "b"), (1, 4, "tool", None, None, "c"),
        (2, 1, "assistant", "", [("p", "sum", use("q")), ("q", "sum", use("p")), ("r", "sum", use("q")), ("s", "sum", use("gone"))], None),
        (2, 2, "tool", "x", None, "lost"), (2, 0, "tool", "early", None, "s"),
        (3, 1, "assistant", "", [("a", "weather", '{"days": "2", "town": 1}'), ("b", "weather", "not json"), ("c", "new", "{}"),
                                 (None, "sum", "{}"), ("d", "sum", '{"x": NaN}'), ("e", "sum", "[1]")], None),
        (None, 1, "assistant", "", [("a", "sum", "{}")], None), (4, None, "user", "hello " * 50_000, [], None),
    ]
    data = spark.createDataFrame([(*r, "x") for r in rows], MESSAGES)
    got = {(r.conv_id, r.call_id): r for r in tc.link_tool_calls(data, spark.createDataFrame(TOOLS, "name string, parameters string")).collect()}
    assert len(got) == 13
    assert [got[1, c].step for c in "abc"] == [0, 1, 2] and not any(got[1, c].problems for c in "abc")
    assert got[1, "a"].record == '{"arguments":{"city":"Łódź","days":2},"id":"a","name":"weather","result":"rain"}'
    assert json.loads(got[1, "c"].record)["result"] is None
    assert [got[2, c].step for c in "pqrs"] == [None, None, None, 0]
    assert got[2, "lost"].problems == ["call is missing"] and got[2, "lost"].record is None
    assert got[2, "s"].problems == ["result comes before the call"]
    assert got[3, "a"].problems[:3] == ["arguments: city is missing", "days: not of type integer", "arguments: town is unknown"]
    assert [got[3, c].problems[0] for c in "bcde"] == [
        "arguments: not JSON", "tool is unknown", "arguments: not JSON", "arguments: not of type object"]


def test_canonical_json_round_trip():
    value = {"b": [1, 2.5, None, True, {"z": "é\n ", "a": ""}], "a": -3}
    assert tc.parsed(tc.canonical(value)) == value
    assert tc.canonical(tc.parsed(json.dumps(value, indent=3))) == tc.canonical(value)
    for bad in ("", None, "{} x", '"\\ud800"', "[" * 100_000):
        with pytest.raises(ValueError):
            tc.parsed(bad)


def test_empty_table(spark):
    none = spark.createDataFrame([], MESSAGES)
    assert tc.link_tool_calls(none, spark.createDataFrame([], "name string, parameters string")).count() == 0
