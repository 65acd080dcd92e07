"""Calls and results are made up for the tests."""

from __future__ import annotations

import json

import pytest

from bazaar.llm import tool_calls
from bazaar.llm.tool_calls import canonical, link_calls, parse, schema_errors
from bazaar.operators.staging import stored

CALLS = "conv_id bigint, turn bigint, call_id string, name string, arguments string"
RESULTS = "conv_id bigint, turn bigint, call_id string, content string"
SCHEMAS = {"add": {"required": ["a"], "additionalProperties": False, "properties": {
    "a": {"type": "number", "minimum": 0}, "b": {"type": ["number", "null"]}, "unit": {"enum": ["m", "km"]},
    "list": {"type": "array", "items": {"type": "string"}}}}}


def linked(spark, calls, results):
    rows = link_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()
    return {(r.conv_id, r.call_id): r for r in rows}, rows


def needs(*ids: str) -> str:
    return json.dumps({"a": 1, "list": [{"$result": i} for i in ids]})


def test_steps_follow_the_longest_chain(spark):
    calls = [(1, 9, "a", "add", '{"a": 1}'), (1, 1, "b", "add", needs("a")), (1, 1, "c", "add", needs("a", "b")),
             (1, 1, "d", "add", needs("c", "a", "a")), (2, 1, "a", "add", needs("a")), (2, 1, "b", "add", needs("a")),
             (2, 1, "c", "add", needs("nobody"))]
    found, _ = linked(spark, calls, [(c[0], 10, c[2], "ok") for c in calls])
    assert {k: r.step for k, r in found.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): 3, (2, "a"): None, (2, "b"): None, (2, "c"): 0}
    assert found[2, "a"].errors == found[2, "b"].errors == ["circular reference"]
    assert found[2, "c"].errors == ["unknown call nobody"] and found[1, "d"].errors == []


def test_links_and_records(spark):
    calls = [(1, 1, "a", "add", '{"b": null, "a": 1.0}'), (1, 1, "a", "add", '{"b": null, "a": 1.0}'),
             (1, 5, "a", "other", None), (1, 1, "lonely", "add", '{"a": 2}'), (1, 1, None, "add", '{"a": 3}'),
             (None, None, None, None, None)]
    results = [(1, 2, "a", 'é "x"'), (1, 3, "a", "later"), (1, 2, "stray", None), (1, 2, None, "no id"), (2, 2, "a", "?")]
    found, rows = linked(spark, calls, results)
    assert found[1, "a"].record == '{"arguments":{"a":1,"b":null},"id":"a","name":"add","result":"é \\"x\\""}'
    assert found[1, "a"].status == "linked" and found[1, "a"].errors == []
    assert found[1, "lonely"].status == "no_result" and found[1, "lonely"].errors == ["no result"]
    assert found[1, "stray"].status == found[2, "a"].status == "no_call" and found[1, "stray"].step is None
    assert len(rows) == 7 and sum(r.call_id is None for r in rows) == 3


def test_empty_tables(spark):
    assert linked(spark, [], [])[1] == []


@pytest.mark.parametrize(("arguments", "errors"), [
    ('{"a": 1, "unit": "km", "list": ["x"]}', []),
    ('{"a": {"$result": "c"}}', []),
    ("{}", ["arguments.a: missing"]),
    ('{"a": -1, "c": 2}', ["arguments.a: out of range", "arguments.c: unknown"]),
    ('{"a": true}', ["arguments.a: not of type number"]),
    ('{"a": 1, "b": "x", "unit": "mile", "list": ["x", 1]}',
     ["arguments.b: not of type number or null", "arguments.unit: not an allowed value",
      "arguments.list[1]: not of type string"]),
])
def test_arguments_against_a_schema(arguments, errors):
    assert list(schema_errors(parse(arguments), SCHEMAS["add"])) == errors


@pytest.mark.parametrize("text", ["", "{", '{"a":1,"a":2}', "NaN", "[1e999]", '"\\ud800"', "{} x"])
def test_what_is_not_json(text):
    with pytest.raises(ValueError):
        parse(text)


def test_canonical_form_depends_on_the_value_only():
    assert canonical(parse('{ "b": [1.0, 1e2, 0.5], "a": "\\u00e9" }')) == '{"a":"é","b":[1,100,0.5]}'
    assert parse(canonical(parse('{"b": [1, {"c": "\\n"}]}'))) == {"b": [1, {"c": "\n"}]}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    """Made-up calls: a chain of 60, a call that needs its end and its middle, one after that, and a circle."""
    written = []
    monkeypatch.setattr(tool_calls, "stored", lambda df, name: written.append(name) or stored(df, name))
    rows = [(1, str(n), str(n - 1)) for n in range(1, 61)]
    rows += [(1, "both", "60"), (1, "both", "30"), (1, "last", "both"), (1, "x", "y"), (1, "y", "x"), (1, "z", "x"), (1, "z", "1")]
    found = tool_calls.steps(spark.createDataFrame(rows, "conv_id long, call_id string, needed string"))
    expected = {str(n): n for n in range(1, 61)} | {"both": 61, "last": 62, "x": None, "y": None, "z": None}
    assert {r.call_id: r.step for r in found.collect()} == expected
    assert len(written) < 20
