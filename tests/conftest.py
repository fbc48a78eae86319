"""Fixtures shared by all tests."""

import os
from itertools import count

import pytest

from tests.builders import (
    add_parquet_file,
    build_messages,
    generate_edge_case_tables,
    write_dataset,
)
from tillflow import FileTopic, Lake, build_session
from tillflow.schemas import MESSAGE_COLUMNS


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC with an April DST transition, which must not affect results."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_sample(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def topic(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    return FileTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def send(topic):
    """Return a function that publishes payloads to the topic as a single file of messages."""
    first_ids = count(step=10_000)
    return lambda *payloads: add_parquet_file(
        topic.path, MESSAGE_COLUMNS, build_messages(payloads, next(first_ids))
    )
