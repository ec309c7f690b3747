import os
from pathlib import Path

import pytest

from ludomart.session import build_session
from tests import awkward_catalog
from tests.builders import write_data_folder
from tests.comparing import collect_rows

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        # Tests run thousands of tiny jobs, so runtime is dominated by compilation and file creation.
        "spark.driver.extraJavaOptions": " ".join(_FAST_STARTUP_JVM_OPTIONS),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # A time zone with daylight saving exposes code that applies the session time zone to TIMESTAMP_NTZ values.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_catalog.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on the given tables and return its sorted rows; all other tables are empty."""
    return lambda job, **tables: collect_rows(
        job(spark, write_data_folder(tmp_path_factory.mktemp("data"), **tables))
    )


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
