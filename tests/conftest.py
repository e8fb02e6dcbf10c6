"""Shared fixtures: one local Spark session and the input-table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[8]")
        .appName("cellar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Tests run locally; a cluster names a shared checkpoint folder itself.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellar-ckpt-"))
    yield session


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders() -> dict[str, str]:
    root = data_dir()
    return {name: str(root / name) for name in ("sf0.001", "sf0.01", "odd")}


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
