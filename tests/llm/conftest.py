import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    from bolla.llm.tokens import vocabulary_path

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return vocabulary_path()


def documents_of(spark, texts, lang="en"):
    """Rows of (doc_id, text, lang, source, kept, range): the last two clash with names that operators use inside."""
    rows = [(i, t, lang, "s", "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, kept string, range int")
