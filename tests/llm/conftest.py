"""Small documents for the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from texts; ids count from 0 unless rows are given as tuples."""
    def build(texts, **extra):
        rows = [t if isinstance(t, tuple) else (k, t, "en", f"s{k % 2}", len(t or "")) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)
    return build
