from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """Return the path to a corpus large enough to measure held-out accuracy reliably."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def sample_texts(sample_corpus: str) -> dict[int, str]:
    documents = pq.read_table(f"{sample_corpus}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"], strict=True))
