"""Fixtures providing small corpora for the training-data operator tests."""

from collections.abc import Callable, Iterable, Mapping

import pytest
from pyspark.sql import DataFrame

from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA


@pytest.fixture(scope="session")
def docs_of(
    frame,
) -> Callable[[Iterable[str | None] | Mapping[int, str | None]], DataFrame]:
    """Return a factory that builds a documents DataFrame from a list or an ID-to-text mapping.

    Texts in a list get sequential IDs starting at 0.
    """

    def make_docs(texts):
        rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
        return frame(list(rows), "doc_id bigint, text string")

    return make_docs


@pytest.fixture(scope="session")
def awkward_docs(frame) -> DataFrame:
    """Return edge-case documents with null, empty, very large and duplicate rows.

    Some column names deliberately collide with those the operators generate.
    """
    return frame(EDGE_CASE_ROWS, EDGE_CASE_SCHEMA).repartition(3)
