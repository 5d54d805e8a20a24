import os

import pytest

from cineshard.operators.skew import ROWS_PER_SALT_SETTING
from cineshard.session import start_session
from tests import odd_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that simulates large tables by forcing shuffle joins and salting."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(ROWS_PER_SALT_SETTING, "10")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), files=2, **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = dict.fromkeys(odd_rows.tables(), []) | {"site_rules": odd_rows.SITE_RULES}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)
