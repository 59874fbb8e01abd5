"""Shared fixtures for the Spark session, sample tables and empty warehouses."""

import os
import shutil
import uuid
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from chainloom.operators import skew
from chainloom.schemas import INPUT_SCHEMAS
from chainloom.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_inputs
from tests.rows import write_inputs

# Keep max_examples low: each example is a whole table and runs a Spark job.
settings.register_profile(
    "spark", deadline=None, max_examples=8, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session to catch results that depend on the time zone."""
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tables are too small to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.shuffle.partitions": "8",
        # Share the codegen cache across all streams and tests.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = SparkSession.builder.master("local[*]").config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def mixed(samples, tmp_path_factory) -> str:
    """Create an input directory combining the sample tables with edge-case rows."""
    data_dir = tmp_path_factory.mktemp("mixed")
    write_inputs(
        data_dir, **dict.fromkeys(INPUT_SCHEMAS, []) | generate_edge_case_inputs()
    )
    for name in INPUT_SCHEMAS:
        shutil.copyfile(
            f"{samples}/{name}.parquet", data_dir / f"{name}.parquet" / "sample.parquet"
        )
    return str(data_dir)


@pytest.fixture
def inbox(tmp_path) -> str:
    """Create a directory with an empty table for every input."""
    return write_inputs(tmp_path / "inbox", **dict.fromkeys(INPUT_SCHEMAS, []))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse", f"test_{uuid.uuid4().hex}")


@pytest.fixture
def as_if_large(monkeypatch) -> None:
    """Force the large-table code paths on small tables: salted joins and no broadcast hints."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
