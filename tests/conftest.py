import os
from pathlib import Path

import pytest

from hazecast.operators.skew import BLOCK_ROWS_CONF_KEY
from hazecast.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving and a half-hour offset exposes any code that depends on the session time zone.
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", {**overrides, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["whole", "split"])
def any_blocks(request, spark):
    """Run a test twice: with each station in a single block, and with very small blocks and Arrow batches."""
    small_block_conf = {
        BLOCK_ROWS_CONF_KEY: "6",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_block_conf if request.param == "split" else {}):
        yield
