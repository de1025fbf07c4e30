import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) pairs, or (doc_id, text, lang, source)."""

    def make(rows):
        rows = [(*r, "en", "web")[:4] if len(r) == 2 else r for r in rows]
        full = [(*r, len(r[1]) if r[1] is not None else None) for r in rows]
        return spark.createDataFrame(
            full, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3)

    return make
