"""Shared fixtures for the Spark session and market data directories."""

import os
from pathlib import Path

import pytest

from tests import odd_market
from tickerflow.operators.joins import MAX_BROADCAST_VALUES_SETTING
from tickerflow.operators.ordering import MAX_GROUP_ROWS_SETTING
from tickerflow.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a non-UTC time zone to catch time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def market() -> str:
    """Return the path to a dataset of about 50 tickers with two years of prices."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the tables' folder sf0.01.",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    """Return the path to a small dataset covering every kind of data quality issue."""
    return odd_market.write(tmp_path_factory.mktemp("odd"), odd_market.tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Return the path to a dataset in which every table is empty."""
    return odd_market.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["market", "odd"])
def data_dir(request) -> str:
    """Parametrize a test over both non-empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def cut_groups(spark):
    """Yield a function that lowers the group size limit to force the skewed-key code path."""
    yield lambda max_rows: spark.conf.set(MAX_GROUP_ROWS_SETTING, max_rows)
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    overridden_keys = []
    yield lambda key, value: (overridden_keys.append(key), spark.conf.set(key, value))
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins so queries are planned as if both sides were large."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MAX_BROADCAST_VALUES_SETTING, -1)
