import os
import uuid
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from afterbell.session import build_session
from afterbell.sources.warehouse import Warehouse
from tests import awkward_market

settings.register_profile(
    "spark",
    max_examples=5,
    derandomize=True,
    deadline=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "2000",
            # Use a non-UTC zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def larger_sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> Path:
    return awkward_market.write_market_data(
        tmp_path_factory.mktemp("awkward"), awkward_market.tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> Path:
    return awkward_market.write_market_data(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture
def table_of(spark):
    """Return a factory that builds a DataFrame from rows, using the named input table's schema."""
    return lambda name, rows: spark.createDataFrame(
        awkward_market.to_arrow_table(name, rows)
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate an instrument table that is too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
