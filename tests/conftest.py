"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.support import append_records
from tollbell.schemas import APP_RELEASES, PLAYBOOK, REVIEW_WINDOWS
from tollbell.session import build_session

# On local disk, the default streaming checkpoint settings dominate a small micro-batch's runtime.
_FAST_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session with an unusual UTC offset, to catch time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            **_FAST_CHECKPOINT_CONF,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Input directory with one month of realistic traffic."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy() -> dict:
    """Records of the messy dataset, keyed by table."""
    return generate_messy_tables()


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory) -> str:
    """Input directory containing the messy dataset."""
    input_dir = tmp_path_factory.mktemp("messy")
    for table, records in messy.items():
        append_records(input_dir, table, records)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(messy, tmp_path_factory) -> str:
    """Input directory with review windows, app releases and a playbook, but empty fact tables."""
    input_dir = tmp_path_factory.mktemp("empty")
    for table, records in messy.items():
        append_records(
            input_dir,
            table,
            records if table in (REVIEW_WINDOWS, APP_RELEASES, PLAYBOOK) else [],
        )
    return str(input_dir)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    """Input directory, parametrized over the sample and messy datasets."""
    return request.getfixturevalue(request.param)
