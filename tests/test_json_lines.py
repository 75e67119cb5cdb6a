"""Rows written as JSON lines read back to exactly the same values."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
import pytest

from ridewire.operators import ingest


def _same(value, original) -> bool:
    if original is None or (isinstance(original, float) and math.isnan(original) and value is None):
        return value is None
    if isinstance(original, float):
        if math.isnan(original):
            return value == "NaN"
        return np.float32(value) == np.float32(original)
    if isinstance(original, dt.datetime):
        parsed = dt.datetime.fromisoformat(value)
        assert parsed.utcoffset() is not None
        expected = original if original.tzinfo else original.replace(tzinfo=dt.timezone.utc)
        return parsed == expected
    return value == original


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_lines_round_trip(spark, sf01, folder):
    base = os.path.join(os.path.dirname(sf01), folder)
    points = spark.read.parquet(f"{base}/ride_points.parquet")
    rows = points.select(ingest.rows_as_json(points.columns).alias("value"), *points.columns).collect()
    assert len(rows) == points.count()
    for row in rows:
        obj = json.loads(row.value)
        assert list(obj) == points.columns
        for name in points.columns:
            assert _same(obj[name], row[name]), (name, obj[name], row[name])
