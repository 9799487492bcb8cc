"""Shared model and sample document fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from hemicycle.llm.queries import load_vocabulary


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample(sample_dir) -> dict[int, dict]:
    """Return the sample documents keyed by ``doc_id``, merged with their labels where available."""
    docs = {
        doc["doc_id"]: doc
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    for label in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist():
        docs[label["doc_id"]] |= label
    return docs


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()
