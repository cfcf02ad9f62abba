"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgersieve.session import build_session
from ledgersieve.sources.deliveries import DeliveryFolder
from tests.awkward import MONEY, generate_edge_case_tables, write_warehouse
from tests.support import (
    LARGE_DATA_SETTINGS,
    create_deliveries_df,
    settings,
    write_file,
)

# Four synthetic deliveries of (entry_id, amount), small enough to verify every result by hand.
SMALL_LEDGER = {
    "2024-03-18": [("A", 10), ("B", 20), ("C", 30), ("D", 40), ("D", 40), (None, 1)],
    "2024-03-19": [("E", 50), ("F", 60), ("B", 20), ("G", 70)],
    "2024-03-20": [("H", 80)],
    "2024-03-25": [("A", 11), ("B", 20), ("I", 90), (None, 3)],
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(4, {"spark.driver.memory": "3g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def warehouse() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=0)
    )


@pytest.fixture(params=["given", "awkward"])
def any_warehouse(request: pytest.FixtureRequest) -> str:
    """Return the sample warehouse, or the edge-case one with large-data code paths enabled."""
    if request.param == "given":
        return request.getfixturevalue("warehouse")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_warehouse")


@pytest.fixture(scope="session")
def small_ledger(spark: SparkSession) -> DataFrame:
    return create_deliveries_df(spark, "entry_id string, amount int", SMALL_LEDGER)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> DeliveryFolder:
    """Create an empty delivery folder at ``tmp_path / "in"``."""
    (tmp_path / "in").mkdir()
    return DeliveryFolder(spark, str(tmp_path / "in"), date_in_root=False)


@pytest.fixture
def small_folder(folder: DeliveryFolder) -> DeliveryFolder:
    for day, rows in SMALL_LEDGER.items():
        keys, amounts = zip(*rows)
        columns = {"entry_id": keys, "amount": pa.array(map(Decimal, amounts), MONEY)}
        write_file(Path(folder.root, day, "part.parquet"), columns)
    return folder
