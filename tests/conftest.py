"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart.schemas import SOURCE_TABLES
from salesmart.session import build_session
from salesmart.sources.warehouse import Warehouse
from tests.awkward import EDGE_CASE_ROWS
from tests.handmade import make_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "salesmart tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_dir(data_root, tmp_path_factory) -> str:
    """Write the smallest generated tables with edge-case rows appended and return their directory."""
    output_dir = tmp_path_factory.mktemp("mixed")
    for name in SOURCE_TABLES:
        edge_cases = make_arrow_table(name, EDGE_CASE_ROWS[name])
        generated = pq.read_table(data_root / "sf0.001" / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([generated, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.in_scratch(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and auto broadcast joins so small inputs are partitioned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
