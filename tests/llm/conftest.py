"""The session of the library's tests, for the tests of the text operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, or from (id, text) pairs."""

    def make(*rows, **columns):
        pairs = [row if isinstance(row, tuple) else (number, row) for number, row in enumerate(rows)]
        full = [
            (number, text, columns.get("lang", "en"), columns.get("source", "a"), len(text or "")) for number, text in pairs
        ]
        return spark.createDataFrame(full, DOCUMENTS)

    return make
