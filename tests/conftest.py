import pytest

from shelfmark.locations import Location
from shelfmark.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import get_sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "store"))
