"""A document frame builder for the text operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Build ``doc_id, text, lang, source`` rows with two further columns whose names operators use too."""

    def build(rows):
        full = [(*(tuple(r) + (None,) * (4 - len(r))), "kept", 7) for r in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, score string, n_words int"
        )

    return build
