"""Corpus fixtures shared by all operator tests."""

import pytest
from pyspark.sql import functions as F

from curbstone import runtime
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, make_edge_case_rows, documents


@pytest.fixture(scope="session")
def awkward_docs(spark):
    """Return edge-case documents with extra columns that collide with internal column names."""
    extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return runtime.materialize(documents(spark, make_edge_case_rows())).select(
        "*", *extra_cols
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return runtime.materialize(documents(spark, []))
