import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from meterworks.session import build_local_session
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with DST. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.files.openCostInBytes": "4m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    database_log = tmp_path_factory.mktemp("database") / "derby.log"
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(database_log)
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def no_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Provide a data folder in which every table has its schema but no rows."""
    folder = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(folder, keep_rows=False)
    return str(folder)
