"""Fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    """Return ``(doc_id, text)`` for every sample document."""
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
