"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from celltally.plans import raw as tables


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="celltally-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("celltally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        named = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(named or os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def golden(spark):
    from tests.golden import golden_raw

    return golden_raw(spark)


@pytest.fixture(scope="session")
def folder(golden, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    for name, df in (
        (tables.MUNICIPALITIES, golden.municipalities), (tables.AREA_CODES, golden.area_codes),
        (tables.STATIONS, golden.stations), (tables.INDICATORS, golden.indicators),
    ):
        df.coalesce(1).write.parquet(tables.table_path(root, name))
    return root
