from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from saldo import Warehouse
from tests.odd_books import write_edge_case_extracts
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session that treats every dimension as too large to broadcast, as at production scale."""
    session = spark.newSession()
    session.conf.set("spark.saldo.broadcastRows", "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def odd_books(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_extracts(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
