import os

import pytest

from ledgerflow.session import build_session
from ledgerflow.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session("ledgerflow-tests", cores="*", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1; must be given in TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def feeds(spark, tmp_path):
    """Write small feed tables built by a test into a fresh folder and return it."""

    def write(**tables):
        base = str(tmp_path / "feeds")
        defaults = {name: [] for name in SCHEMAS}
        defaults.update(tables)
        for name, rows in defaults.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
        return base

    return write
