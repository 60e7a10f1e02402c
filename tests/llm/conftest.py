"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from candlehouse.llm.subwords import SubwordEncoder


@pytest.fixture(scope="session")
def encoder():
    return SubwordEncoder()


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
