"""Payload readings: decoding, well-formedness, strict validation, permissive parse.

Checked two ways: fixed cases (each a small edit of one base payload) with
their expected verdicts, and a brute-force Python validator run over every
message of the stored topic tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewire.functions import payload
from ridewire.operators import ingest
from ridewire.plans import batch
from ridewire.schemas import MESSAGE

# A made-up ride point used as the base of every case.
BASE = (
    '{"ride_id":"r1","point_idx":1,"latitude":40.7512,"longitude":-73.9876,'
    '"meter_increment":0.25,"timestamp":"2020-07-01T08:00:00.12345-04:00","ride_status":"pickup"}'
)


def _edit(old: str, new: str) -> str:
    assert old in BASE
    return BASE.replace(old, new)


# (payload, well-formed, strict verdict) for the strict reading.
CASES = [
    (BASE, True, True),
    (BASE[:-1] + ',"meter_reading":3.5,"passenger_count":2}', True, True),
    (None, False, False),
    ("", False, False),
    (BASE[:30], False, False),
    ("hello", False, False),
    ("[" + BASE + "]", True, False),
    ("42", True, False),
    ("null", True, False),
    ("{}", True, False),
    (_edit('"latitude":40.7512,', ""), True, False),
    (_edit('"ride_id":"r1"', '"ride_id":null'), True, False),
    (_edit('"ride_id":"r1"', '"ride_id":7'), True, False),
    (_edit('"latitude":40.7512', '"latitude":"40.7512"'), True, False),
    (_edit('"point_idx":1', '"point_idx":1.5'), True, False),
    (_edit('"point_idx":1', '"point_idx":1.0'), True, True),
    (_edit('"point_idx":1', '"point_idx":1.2e1'), True, True),
    (_edit('"point_idx":1', '"point_idx":3000000000'), True, False),
    (_edit('"latitude":40.7512', '"latitude":40'), True, True),
    (_edit("2020-07-01T08:00:00.12345-04:00", "yesterday"), True, True),
    (_edit('"2020-07-01T08:00:00.12345-04:00"', "1593604800"), True, False),
    (BASE.replace('"', "'"), False, False),
    (BASE + " x", True, True),
    (BASE[:-1] + ',"ride_id":"r2"}', True, True),
    (_edit("40.7512", "NaN"), False, False),
    (_edit("0.25", "2.5e-1"), True, True),
    ("  \n\t", False, False),
    ('"just text"', True, False),
    ('{"a":"x\ty"}', False, False),
    ("{'a':1}", False, False),
    ('{"a":1 /* c */}', False, False),
]


def _messages(spark, payloads):
    rows = [
        (None, None if p is None else p.encode("utf-8"), "test", 0, i, None, 1)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, MESSAGE).withColumn(
        "timestamp", F.timestamp_micros(F.col("offset") * 1_000_000)
    )


def test_wellformed_and_strict_cases(spark):
    msgs = _messages(spark, [c[0] for c in CASES])
    well = {r.offset for r in ingest.filter_wellformed_json(msgs).collect()}
    valid_offsets = {
        r.offset
        for r in ingest.with_validation(msgs).where(F.col("reason").isNull()).select("offset").collect()
    }
    for i, (text, is_well, is_valid) in enumerate(CASES):
        assert (i in well) == is_well, (i, text)
        assert (i in valid_offsets) == is_valid, (i, text)


def test_strict_keeps_last_repeated_key_and_original_timestamp(spark):
    msgs = _messages(spark, [BASE[:-1] + ',"ride_id":"r2"}', _edit('"point_idx":1', '"point_idx":1.0')])
    rows = sorted(ingest.strict_ride_records(msgs).collect(), key=lambda r: r.rideId)
    assert [r.rideId for r in rows] == ["r1", "r2"]
    assert all(r.timestamp == "2020-07-01T08:00:00.12345-04:00" for r in rows)
    assert all(r.pointIdx == 1 for r in rows)
    assert rows[0].latitude == pytest.approx(float(np.float32(40.7512)))


def test_reject_reasons_in_order(spark):
    msgs = _messages(spark, [None, "", "   ", "{oops", "[1]", BASE])
    got = {r.offset: r.reason for r in ingest.payload_rejects(msgs).collect()}
    assert got == {0: "null", 1: "empty", 2: "empty", 3: "malformed", 4: "structure"}


def test_permissive_reading(spark):
    payloads = [
        BASE,
        _edit('"ride_id":"r1"', '"ride_id":7'),
        _edit('"point_idx":1', '"point_idx":1.0'),
        _edit('"latitude":40.7512', '"latitude":"40.7512"'),
        _edit('"2020-07-01T08:00:00.12345-04:00"', "1593604800"),
        BASE.replace('"', "'"),
        BASE + " trailing",
        "[1,2]",
        "junk",
        _edit("40.7512", "NaN"),
    ]
    rows = ingest.permissive_ride_records(_messages(spark, payloads)).collect()
    assert len(rows) == len(payloads)
    r = rows[0]
    assert r.ride_id == "r1" and r.point_idx == 1 and r.ride_status == "pickup"
    assert r.timestamp.isoformat().startswith("2020-07-01T12:00:00.123450")
    assert rows[1].ride_id == "7"
    assert rows[2].point_idx is None and rows[2].ride_id == "r1"
    assert rows[3].latitude is None and rows[3].longitude is not None
    assert rows[4].timestamp is not None and rows[4].timestamp.year == 2020
    assert rows[5].ride_id == "r1"
    assert rows[6].ride_id == "r1"
    assert all(v is None for v in rows[7]) and all(v is None for v in rows[8])
    assert math.isnan(rows[9].latitude)


def test_decode_replaces_invalid_sequences(spark):
    raw = [b"ab\xff\xfecd", b"\xe2\x82", b"ok\xe2\x82x", b"\xed\xa0\x80", b"", None]
    rows = [(None, v, "test", 0, i, None, 1) for i, v in enumerate(raw)]
    msgs = spark.createDataFrame(rows, MESSAGE)
    got = {r.offset: r.value_text for r in ingest.decode_payload(msgs).collect()}
    for i, v in enumerate(raw):
        assert got[i] == (None if v is None else v.decode("utf-8", "replace"))


# --- brute force over the stored topic -----------------------------------------

def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant, strict=True)


def _first_value(text):
    stripped = text.lstrip(" \t\n\r")
    if not stripped:
        return False, None
    try:
        value, _ = _DECODER.raw_decode(stripped)
    except ValueError:
        return False, None
    return True, value


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _python_reason(raw):
    if raw is None:
        return "null"
    text = bytes(raw).decode("utf-8", "replace")
    if text.strip(" \t\n\r") == "":
        return "empty"
    ok, value = _first_value(text)
    if not ok:
        return "malformed"
    if not isinstance(value, dict):
        return "structure"
    for f in ("ride_id", "timestamp", "ride_status"):
        if not isinstance(value.get(f), str):
            return "structure"
    for f in ("latitude", "longitude", "meter_increment"):
        if not _is_number(value.get(f)):
            return "structure"
    idx = value.get("point_idx")
    if not _is_number(idx):
        return "structure"
    if isinstance(idx, float) and (not math.isfinite(idx) or not idx.is_integer()):
        return "structure"
    if not (-(2**31) <= idx <= 2**31 - 1):
        return "structure"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reject_reasons_match_brute_force(spark, sf01, folder):
    base = os.path.join(os.path.dirname(sf01), folder)
    msgs = batch._messages(spark, base)
    checked = ingest.with_validation(msgs.where(F.col("topic") == "test"))
    pdf = checked.select("partition", "offset", "value", "reason").toPandas()
    expected = [_python_reason(v) for v in pdf["value"]]
    mismatched = [
        (p, o, bytes(v)[:80] if v is not None else None, r, e)
        for p, o, v, r, e in zip(pdf["partition"], pdf["offset"], pdf["value"], pdf["reason"], expected)
        if (None if r is None else r) != e
    ]
    assert not mismatched, mismatched[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wellformed_matches_brute_force(spark, sf01, folder):
    base = os.path.join(os.path.dirname(sf01), folder)
    msgs = batch._messages(spark, base)
    pdf = msgs.select("partition", "offset", "topic", "value", payload.is_wellformed(payload.utf8_text("value")).alias("ok")).toPandas()
    for v, ok in zip(pdf["value"], pdf["ok"]):
        expected = v is not None and _first_value(bytes(v).decode("utf-8", "replace"))[0]
        assert bool(ok) == expected, bytes(v)[:120] if v is not None else None


def test_strict_records_and_rejects_partition_the_topic(spark, sf01):
    msgs = batch._messages(spark, sf01)
    total = msgs.where(F.col("topic") == "test").count()
    assert ingest.strict_ride_records(msgs).count() + ingest.payload_rejects(msgs).count() == total


def _first_value_exact(text):
    """The first JSON value with numbers kept as exact decimals."""
    stripped = text.lstrip(" \t\n\r")
    decoder = json.JSONDecoder(parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_constant)
    return decoder.raw_decode(stripped)[0]


def _exact(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_over_the_topic(spark, sf01, folder):
    base = os.path.join(os.path.dirname(sf01), folder)
    raw = batch._messages(spark, base).select("partition", "offset", "topic", "key", "value").toPandas()
    decoded = batch.decode_payload(spark, base).toPandas()
    got = {(r.topic, r.partition, r.offset): (r.key_text, r.value_text) for r in decoded.itertuples()}
    for r in raw.itertuples():
        k, v = got[(r.topic, r.partition, r.offset)]
        assert k == (None if r.key is None else bytes(r.key).decode("utf-8", "replace"))
        assert v == (None if r.value is None else bytes(r.value).decode("utf-8", "replace"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reserialized_json_parses_to_the_first_value(spark, sf01, folder):
    base = os.path.join(os.path.dirname(sf01), folder)
    raw = batch._messages(spark, base).select("partition", "offset", "topic", "value").toPandas()
    out = batch.reserialize_json(spark, base).toPandas()
    texts = {}
    for r in raw.itertuples():
        if r.value is not None:
            texts.setdefault((r.partition, r.offset), []).append(bytes(r.value).decode("utf-8", "replace"))
    expected_rows = sum(1 for r in raw.itertuples() if r.value is not None and _first_value(bytes(r.value).decode("utf-8", "replace"))[0])
    assert len(out) == expected_rows
    for r in out.itertuples():
        parsed = _exact(r.json_text)
        candidates = [_first_value_exact(t) for t in texts[(r.partition, r.offset)] if _first_value(t)[0]]
        assert parsed in candidates, (r.json_text[:200], [str(c)[:200] for c in candidates])
    dynamic = batch.parse_json_dynamic(spark, base).select("partition", "offset", F.to_json("json").alias("j"))
    assert sorted((r.partition, r.offset, r.j) for r in dynamic.collect()) == sorted(
        (r.partition, r.offset, r.json_text) for r in out.itertuples()
    )


def _permissive_first_value(text):
    """First JSON value, also accepting payloads written with single quotes."""
    ok, value = _first_value_nan(text)
    if not ok and "'" in text and '"' not in text:
        ok, value = _first_value_nan(text.replace("'", '"'))
    return ok, value


def _first_value_nan(text):
    stripped = text.lstrip(" \t\n\r")
    try:
        return True, json.JSONDecoder().raw_decode(stripped)[0]
    except ValueError:
        return False, None


def _python_permissive(raw):
    """The permissive reading of one payload: field name to expected value."""
    fields = ("ride_id", "point_idx", "latitude", "longitude", "meter_increment", "timestamp", "ride_status")
    empty = {f: None for f in fields}
    if raw is None:
        return empty
    ok, v = _permissive_first_value(bytes(raw).decode("utf-8", "replace"))
    if not ok or not isinstance(v, dict):
        return empty
    out = {}
    for f in ("ride_id", "ride_status"):
        x = v.get(f)
        out[f] = x if isinstance(x, str) or x is None else json.dumps(x, separators=(",", ":"))
    x = v.get("point_idx")
    whole = isinstance(x, int) and not isinstance(x, bool)
    out["point_idx"] = x if whole and -(2**31) <= x < 2**31 else None
    for f in ("latitude", "longitude", "meter_increment"):
        x = v.get(f)
        number = isinstance(x, (int, float)) and not isinstance(x, bool)
        out[f] = float(np.float32(x)) if number else None
    x = v.get("timestamp")
    stamp = None
    if isinstance(x, int) and not isinstance(x, bool):
        stamp = dt.datetime.fromtimestamp(x, dt.timezone.utc)
    elif isinstance(x, str):
        try:
            stamp = dt.datetime.fromisoformat(x)
            stamp = stamp if stamp.tzinfo else stamp.replace(tzinfo=dt.timezone.utc)
        except ValueError:
            stamp = None
    out["timestamp"] = stamp
    return out


def _same_value(got, expected) -> bool:
    if isinstance(expected, float) and math.isnan(expected):
        return isinstance(got, float) and math.isnan(got)
    if isinstance(expected, float) and got is not None:
        return float(np.float32(got)) == expected
    if isinstance(expected, dt.datetime) and got is not None:
        return got.replace(tzinfo=dt.timezone.utc) == expected
    return got == expected


def test_permissive_reading_takes_no_bare_times_or_quoted_numbers(spark):
    payloads = [
        b'{"latitude": "NaN", "longitude": "-Infinity", "timestamp": "12:30:00"}',
        b'{"latitude": NaN, "longitude": 1.5, "timestamp": "2024-05-01T12:30:00Z"}',
        b'{"latitude": "NaN", "latitude": 2.5, "timestamp": "T12:30", "timestamp": "2024-05-01"}',
    ]
    df = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(payloads)], "i int, value binary")
    fields = payload.permissive_fields(payload.utf8_text("value"))
    rows = df.select("i", *fields).selectExpr("i", "string(latitude)", "longitude", "string(timestamp)").orderBy("i").collect()
    assert [tuple(r) for r in rows] == [
        (0, None, None, None),
        (1, "NaN", 1.5, "2024-05-01 12:30:00"),
        (2, "2.5", None, "2024-05-01 00:00:00"),
    ]


def test_permissive_reading_keeps_numbers_as_written(spark):
    # made up for the test
    cases = {
        '{"ride_id": 1.50}': "1.50", '{"ride_id": 7}': "7", '{"ride_id": -2.0e3, "point_idx": 1}': "-2.0e3",
        '{"ride_id": "1.5"}': "1.5", '{"ride_id": 1.50, "ride_id": 2.00}': "2.00", '{"ride_id": 2.50, "ride_id": "x"}': "x",
        '{"ride_id": 12345678901234567890.10}': "12345678901234567890.10", '{"ride_id": true}': "true", '{"ride_id": 1e400}': "1e400",
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r.text: r.ride_id for r in df.select("text", *payload.permissive_fields("text")).collect()} == cases


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_permissive_reading_matches_python_over_the_topic(spark, sf01, folder):
    base = os.path.join(os.path.dirname(sf01), folder)
    msgs = batch._messages(spark, base).where(F.col("topic") == "test")
    rows = msgs.select("value", *payload.permissive_fields(payload.utf8_text("value"))).collect()
    bad = []
    for row in rows:
        expected = _python_permissive(row.value)
        got = row.asDict()
        for name, value in expected.items():
            if not _same_value(got[name], value):
                bad.append((name, bytes(row.value or b"")[:100], got[name], value))
    assert not bad, bad[:5]


def test_whatever_follows_a_bare_value_is_ignored(spark):
    # made up for the test
    texts = {"12abc": "12", " -0.5e1x": "-5", "truest": "true", "null,": "null", "012": "0", "1.": "1", "7 8": "7", "-": None, "nul": None, "+1": None, "": None}
    rows = [(t.encode(), "test", 0, i) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    kept = {r.value_text for r in ingest.filter_wellformed_json(messages).collect()}
    assert kept == {t for t, value in texts.items() if value}
    found = {r.offset: float(r.json_text) for r in ingest.reserialize_json(messages).collect() if r.json_text[0] in "-0123456789"}
    assert found == {i: float(v) for i, (t, v) in enumerate(texts.items()) if v and v[0] in "-0123456789"}
