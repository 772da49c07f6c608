import os

import pytest

#: Made up for the tests: an empty text, a null one, repeated rows, odd signs.
ODD_ROWS = [
    (1, "The cat sat on the mat. It was warm.\nThen it left.", "en", "a", 50),
    (2, "The cat sat on the mat. It was warm.\nThen it left.", "en", "a", 50),
    (2, "The cat sat on the mat. It was warm.\nThen it left.", "en", "a", 50),
    (3, None, None, None, None),
    (4, "", "en", None, 0),
    (5, "éü 漢字 \U0001f600  two  spaces\n\n", None, "b", 9),
    (None, "no id here", "en", "b", 10),
    (6, "x" * 5000, "de", "c", 5000),
    (7, "word " * 3000, "de", "c", 15000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, repeats and two columns whose names operators use."""
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(ODD_ROWS, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumn("key", F.lit("k")).withColumn("fingerprint", F.lit("f"))


@pytest.fixture(scope="session")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
