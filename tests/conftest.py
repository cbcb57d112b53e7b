"""Shared fixtures for the Spark session and data directories."""

import os
from pathlib import Path

import pytest

from loadloom.session import local_session
from loadloom.sources.job_folder import JobFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC and with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
    }
    session = local_session(cores=4, memory="4g", settings=spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def folder(spark, tmp_path) -> JobFolder:
    return JobFolder(spark, str(tmp_path / "output"))
