"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from salesmart import llm

# Pickle by value so Python workers do not need the package installed, regardless of the working directory.
cloudpickle.register_pickle_by_value(llm)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def texts(corpus_dir) -> dict[int, str]:
    """Return the text of each generated document, keyed by document ID."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
