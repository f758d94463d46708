"""Small document tables with the odd rows that corpus operators must handle."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, key long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table; rows are (doc_id, text) or (doc_id, text, lang, source).

    The two last columns carry names that operators use for their own columns.
    """

    def build(rows):
        full = [(*row, *(None,) * (4 - len(row)), len(row[1] or ""), "x", 7) for row in rows]
        return spark.createDataFrame(full, DOCUMENT_SCHEMA)

    return build
