"""Shared fixtures: one local Spark session and the test tables folder.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from logshelf.context import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "logshelf-tests", **{"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logshelf-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


def rows_of(df, columns=None):
    """Sorted tuples of a DataFrame's rows, bytes normalised, for comparisons."""
    cols = columns or df.columns
    out = []
    for r in df.collect():
        out.append(tuple(bytes(r[c]) if isinstance(r[c], (bytearray, memoryview)) else r[c] for c in cols))
    return sorted(out, key=repr)
