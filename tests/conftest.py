"""Shared fixtures: one local Spark session and the sample data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from premium_recon.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="premium_recon_tests")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 sample tables."""
    return Path(os.environ["TEST_DATA_DIR"])
