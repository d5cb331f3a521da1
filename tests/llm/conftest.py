import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    """Path to a dataset of 1,000 documents and their related tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
