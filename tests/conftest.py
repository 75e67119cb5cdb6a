"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ridewire.session import build_session

PROJECT_TABLES = ["topic_messages", "ride_points", "session_updates", "offset_commits"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ridewire-tests-")
    session = build_session(
        "local[8]",
        app_name="ridewire-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")
