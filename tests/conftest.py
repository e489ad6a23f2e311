from __future__ import annotations

import os

import pytest

from clickpath.operators.ordering import MAX_GROUP_ROWS_SETTING
from clickpath.session import build_session
from tests.made_up import make_edge_case_tables, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Differs from both UTC and the shop's time zone, and has a DST transition in the test data.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("clickpath-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return data_dir


@pytest.fixture(scope="session")
def small_data(sample_tables):
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture(scope="session")
def large_data(sample_tables):
    return os.path.join(sample_tables, "sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Provide a function that writes input tables to a new directory and returns its path."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def max_group_rows(spark):
    """Provide a function that sets the row count threshold for hot keys."""
    yield lambda threshold: spark.conf.set(MAX_GROUP_ROWS_SETTING, str(threshold))
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)
