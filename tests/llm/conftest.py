import pytest

from medley.llm.queries import get_tokenizer_path
from tests.llm.made_up import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA


@pytest.fixture
def corpus(frame):
    """Factory for (doc_id, text) documents with extra columns that collide with internal names."""

    def make_corpus(rows, schema=DOCUMENTS_SCHEMA):
        extra_cols = [f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
        return (
            frame(schema, rows)
            .coalesce(2)
            .selectExpr("*", *extra_cols, "map(1, 2) AS notes")
        )

    return make_corpus


@pytest.fixture(scope="session")
def tokenizer_file():
    return get_tokenizer_path()
