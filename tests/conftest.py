"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; tests that need it are skipped without it.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tallyline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", shuffle_partitions=4,
        extra={"spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-tests-"))
    yield session
    session.stop()


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(base) / scale)


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = Path(base) / "odd"
    if not path.exists():
        pytest.skip("no odd-row tables")
    return str(path)
