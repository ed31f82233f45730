import os
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Many tests run the same query plans, so enlarge the caches to reuse the generated code.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return (
        SparkSession.builder.master("local[*]")
        .config(conf=SparkConf().setAll(settings.items()))
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_root() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_tables(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, small_tables) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(data_dir, like=Path(small_tables))
    return str(data_dir)


@pytest.fixture(scope="session", params=["sample_tables", "awkward"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
