"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest
from pyspark import TaskContext

from rxmill.session import build_session
from tests import awkward_tables
from tests.helpers import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def folder(request):
    """Parametrise a test over the sample, edge-case and empty data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def deaths(spark, tmp_path, monkeypatch):
    """Fail each write task's first attempt after one batch, leaving a marker file per failure."""
    marker_dir = tmp_path / "deaths"
    df_class = type(spark.range(1))
    marker_dir.mkdir()

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch
            if task_context.attemptNumber() == 0:
                (marker_dir / str(task_context.taskAttemptId())).touch()
                raise RuntimeError("lost on purpose")

    original_write = df_class.write.fget
    failing_write = property(
        lambda df: original_write(df.mapInArrow(fail_first_attempt, df.schema))
    )
    monkeypatch.setattr(df_class, "write", failing_write)
    return marker_dir
