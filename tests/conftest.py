import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pulsefold.session import configured
from pulsefold.sinks.forms import FormStore

# On tables this small, runtime is dominated by plan descriptions, planning and code generation.
FAST_PLANNING_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        .config(map=FAST_PLANNING_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def store(spark, tmp_path) -> FormStore:
    return FormStore(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config until the end of the test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(configured(spark, conf))
