"""Fixtures. ``TEST_DATA_DIR`` names the folder that holds the sample data sets."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import SimulatedJobFailure, write_dataset
from tillbook.session import build_session
from tillbook.sources.folders import Folder
from tillbook.sources.warehouse import Warehouse

# The tests run thousands of jobs on a few rows each, so per-job overhead dominates the runtime.
TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.log.level": "OFF",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return build_session(settings | TEST_SPARK_CONF)


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_after(monkeypatch):
    """Return a context manager that fails the job after a given number of table commits.

    As in a real failure, later changes still write their data but never commit it.
    """

    @contextmanager
    def inject_failure(max_commits: int):
        original_create_text = Folder.create_text
        commit_counter = count()

        def create_or_fail(folder, name, text):
            if next(commit_counter) >= max_commits:
                raise SimulatedJobFailure("stopped for the test")
            original_create_text(folder, name, text)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create_text", create_or_fail)
            with pytest.raises(Exception, match="stopped for the test"):
                yield

    return inject_failure
