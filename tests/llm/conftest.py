"""Shared document fixtures for the training-data tests."""

import pyarrow.parquet as pq
import pytest

from linetally.llm.tables import configure_session
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df


@pytest.fixture(scope="session", autouse=True)
def workers_have_the_library(spark):
    configure_session(spark)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return create_documents_df(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_documents(medium_tables) -> list[tuple]:
    """Return ``(doc_id, text, source)`` tuples for 1,000 sample documents."""
    table = pq.read_table(f"{medium_tables}/documents.parquet").select(
        ["doc_id", "text", "source"]
    )
    return list(zip(*table.to_pydict().values()))
