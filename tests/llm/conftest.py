import os

import pytest


@pytest.fixture
def docs(spark):
    """Makes a table of documents from (id, text) pairs."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
