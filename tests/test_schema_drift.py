"""Schema drift against a plain reading of the same payloads.  The payloads are made up for the tests."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

from ridewire.operators.drift import payload_schema_drift, shape_fields
from ridewire.plans import batch

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def members(value: dict, path: tuple = ()):
    for name, inner in value.items():
        yield ".".join((*path, name)), NAMES[type(inner)]
        if isinstance(inner, dict):
            yield from members(inner, (*path, name))


def test_fields_and_types_of_mixed_payloads(spark):
    objects = [
        {"ride_id": "a", "point_idx": 1, "latitude": 40.75, "extra": {"a: BIGINT, b": None, "c.d": [{"hidden": 1}], "`q`": {"": True}}},
        {"ride_id": 7, "point_idx": 2.5, "extra": {}, "ARRAY": [1, [2], {"x": {"y": 1}}], "é>": {"<": "x"}, "after": 1e300},
        {"c": {"d": 1}, "c.d": 2, "n": 12345678901234567890123},
        {},
    ]
    texts = [json.dumps(o) for o in objects] + ['{"a":1,"a":"x"} trailing', "[1]", '"text"', "{broken", "", None]
    start = datetime(2024, 1, 1)
    rows = [(t if t is None else t.encode(), "test", i % 2, i, start + timedelta(seconds=i)) for i, t in enumerate(texts * 2)]
    rows += rows[:3] + [(b'{"other": 1}', "another topic", 0, 99, start)]
    messages = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
    expected = defaultdict(set)
    for i, value in enumerate((objects + [{"a": "x"}] + [{}] * 5) * 2):
        for field in members(value):
            expected[field].add(i)
    found = {(r.path, r.type): r for r in payload_schema_drift(messages).collect()}
    assert {f: r.messages for f, r in found.items()} == {f: len(held) for f, held in expected.items()}
    assert all((found[f].first_arrival, found[f].last_arrival) == tuple(start + timedelta(seconds=e(h)) for e in (min, max))
               for f, h in expected.items())
    assert {f for f, r in found.items() if r.documented} == {("ride_id", "string"), ("point_idx", "number"), ("latitude", "number")}


def test_shapes_without_members():
    assert shape_fields(["OBJECT<>"]) == []


def test_every_documented_field_is_sent(spark, sf001):
    rows = batch.payload_schema_drift(spark, sf001).collect()
    assert len({r.path for r in rows if r.documented}) == 9 and len({(r.path, r.type) for r in rows}) == len(rows)
