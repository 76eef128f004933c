import os

import pytest

@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) or (id, text, lang) rows, with a column whose name operators also use."""

    def make(rows):
        full = [(*row, None)[:3] for row in rows]
        return spark.createDataFrame([(*row, "kept") for row in full], "doc_id long, text string, lang string, n_words string")

    return make
