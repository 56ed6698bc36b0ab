"""Tool calls: links, order, validation and canonical JSON. All calls here are made up for the tests."""

import json

from starmart.llm.tool_calls import link_tool_calls

CALLS, RESULTS = "conv_id long, turn int, call_id string, name string, arguments string, status string", "conv_id long, turn int, call_id string, content string, step int"
TOOLS = {"add": {"a": "int", "b": "int", "note": "string?"}, "ping": {}}


def linked(spark, calls, results):
    frames = spark.createDataFrame([(*c, "x") for c in calls], CALLS), spark.createDataFrame([(*r, 0) for r in results], RESULTS)
    return {(r.conv_id, r.call_id): r for r in link_tool_calls(*frames, TOOLS).collect()}


def test_links_steps_and_records(spark):
    out = linked(
        spark,
        [(1, 1, "c1", "add", '{"b": 2, "a": 1}'), (1, 3, "c2", "add", '{"a": {"$result": "c1"}, "b": 5}'),
         (1, 5, "c3", "add", '{"b": {"$result":"c2"}, "a": {"$result": "c1"}}'), (2, 1, "c1", "ping", "{}"),
         (3, 1, "x", "add", '{"a": {"$result": "y"}, "b": 1}'), (3, 1, "y", "add", '{"a": {"$result": "x"}, "b": 1}')],
        [(1, 2, "c1", "3"), (1, 4, "c2", "8"), (2, 0, "c1", "early"), (2, 4, "lost", "nobody asked")],
    )
    assert [out[1, c].step for c in ("c1", "c2", "c3")] == [0, 1, 2] and out[3, "x"].step is None
    assert {k: r.status for k, r in out.items()} == {
        (1, "c1"): "linked", (1, "c2"): "linked", (1, "c3"): "no result", (2, "c1"): "result before call",
        (3, "x"): "no result", (3, "y"): "no result", (2, "lost"): "no call"}
    assert out[1, "c1"].record == '{"arguments":{"a":1,"b":2},"id":"c1","name":"add","result":"3"}'
    assert all(r.errors == [] for r in out.values() if r.status != "no call")
    for r in out.values():
        assert r.record == json.dumps(json.loads(r.record), sort_keys=True, separators=(",", ":"))


def test_arguments_are_validated(spark):
    given = {"ok": '{"a": 1, "b": 2}', "kind": '{"a": "one", "b": 2}', "gap": '{"b": null}', "bad": "{a", "list": "[1]", "none": None}
    out = linked(spark, [(1, 1, k, "add", v) for k, v in given.items()] + [(1, 1, "who", "sing", "{}")], [])
    errors = {k: r.errors for (_, k), r in out.items()}
    assert errors["ok"] == [] and errors["kind"] == ["a is not int"] and errors["gap"] == ["a is missing", "b is missing"]
    assert errors["bad"] == errors["list"] == errors["none"] == ["arguments are not a JSON object"]
    assert errors["who"] == ["unknown tool"]


def test_odd_rows(spark):
    calls = [(None, None, None, None, None)] * 2 + [(None, 1, "a", "ping", "{}"), (1, 1, "r", "ping", "{}"), (1, 1, "r", "ping", "{}")]
    frames = spark.createDataFrame([(*c, "x") for c in calls], CALLS), spark.createDataFrame([(None, 2, "a", "pong", 0)] * 2, RESULTS)
    out = link_tool_calls(*frames, TOOLS).collect()
    assert sorted((r.call_id or "", r.status) for r in out) == [("", "no result"), ("", "no result"), ("a", "linked"), ("r", "no result")]
    assert link_tool_calls(frames[0].limit(0), frames[1].limit(0), TOOLS).count() == 0


def test_missing_conversations_are_no_numbered_ones(spark):
    out = linked(spark, [(-1, 1, "c", "ping", "{}"), (None, 1, "d", "ping", "{}")], [(None, 2, "c", "pong"), (None, 2, "d", "pong")])
    assert {key: r.status for key, r in out.items()} == {(-1, "c"): "no result", (None, "c"): "no call", (None, "d"): "linked"}
