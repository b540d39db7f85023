import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the path to a directory with 1,000 realistic documents, their labels and a benchmark."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
