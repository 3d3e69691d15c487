"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default, so a missing setting fails loudly.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from formshift.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("formshift-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="formshift-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return data_dir("sf0.001")
