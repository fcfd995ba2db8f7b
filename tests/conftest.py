from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cropledger.schemas import TABLE_SCHEMAS
from cropledger.session import get_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import connect


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Allow one retry per task so that tests can inject task failures.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("cropledger tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def data_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory with the small dataset plus handwritten edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, table]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def deliver(small_dir, tmp_path):
    """Provide a function that adds a Parquet file to each given table and returns the input path."""
    input_dir = tmp_path / "input"

    def add_files(**tables: list[dict] | pa.Table) -> str:
        for name, rows in tables.items():
            if isinstance(rows, list):
                rows = pa.Table.from_pylist(
                    rows, pq.read_schema(f"{small_dir}/{name}.parquet")
                )
            table_dir = input_dir / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
        return str(input_dir)

    return add_files


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session settings for the rest of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and broadcasts so small inputs use the large-scale code paths."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.cropledger.broadcastLimitBytes": -1,
        }
    )
