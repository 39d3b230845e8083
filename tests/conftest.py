from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("footfall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def workdir() -> Path:
    """A fresh folder for one test's files."""
    return Path(tempfile.mkdtemp(prefix="footfall-test-"))


@pytest.fixture(scope="session")
def lines_frame(spark):
    """Builds a ``line_id, file_id, value`` frame from a list of text lines."""

    def build(lines):
        rows = [(i + 1, 1, value) for i, value in enumerate(lines)]
        return spark.createDataFrame(rows, "line_id long, file_id long, value string")

    return build
