from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daytide.session import local_session
from tests.stores import LandingZone


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session("daytide-tests", cpus=4, task_attempts=2)
    # Several tests fail a job on purpose; their stack traces would obscure real failures.
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample catalogs, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def landing(tmp_path: Path) -> LandingZone:
    return LandingZone(tmp_path)


@pytest.fixture
def mounted(spark: SparkSession, landing: LandingZone):
    """Yield a ViewFS URI for the landing zone, using a mount table configured only in this session."""
    mount_table = f"test{uuid.uuid4().hex}"
    spark.conf.set(
        config_key := f"fs.viewfs.mounttable.{mount_table}.link./all",
        f"file:{landing.folder}",
    )
    yield f"viewfs://{mount_table}/all"
    spark.conf.unset(config_key)


@pytest.fixture
def far_session_zone(spark: SparkSession):
    """Use a session time zone whose date differs from the UTC date for most of the day."""
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")
