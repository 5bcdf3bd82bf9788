"""Fixtures for the edge-case and empty corpora that every operator must handle."""

import pytest
from pyspark.sql.functions import lit

from rainledger.session import create_small_df
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def odd_docs(spark):
    docs = create_small_df(
        spark, EDGE_CASE_ROWS, "doc_id long, text string, lang string, source string"
    )
    return docs.withColumns({name: lit("mine") for name in CLASHING_COLUMNS}).coalesce(
        2
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
