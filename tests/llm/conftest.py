"""Small corpus fixtures for testing the corpus operators. All text is synthetic."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus


@pytest.fixture
def odd_documents(spark):
    """Return the edge-case rows with extra columns whose names collide with those the operators use or add."""
    colliding_names = (
        "identity",
        "row",
        "size",
        "first",
        "fingerprint",
        "score",
        "block",
        "n_lines",
        "position",
        "a.b",
    )
    extra_columns = [f"'mine' AS `{name}`" for name in colliding_names]
    return create_corpus(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *extra_columns, "map('k', 1) AS settings"
    )


@pytest.fixture
def no_documents(spark):
    return create_corpus(spark, [])
