import os

import pytest

#: Made-up rows for the tests: nulls, empty and repeated texts, repeated ids, one long text.
WORDS = "the red fox jumps over a lazy dog while seven wise owls watch from old trees near my river bank".split()
TEXTS = [
    (1, " ".join(WORDS * 3), "en", "a"),
    (2, " ".join(WORDS * 3) + " today", "en", "a"),
    (3, " ".join(WORDS * 3), "en", None),
    (3, "Der schnelle Fuchs springt über den faulen Hund und die Eule schaut zu", "de", "b"),
    (4, None, None, "b"),
    (5, "", "en", "c"),
    (6, "  \n\t ", None, None),
    (7, "Ünïcode ﬁ ½ don't STOP!! <|endoftext|> aaaaaa 1234", None, "c"),
    (8, " ".join(f"word{i} tail" for i in range(30_000)), "en", "a"),
    (None, "a row without an id", "en", "c"),
    (7, "Ünïcode ﬁ ½ don't STOP!! <|endoftext|> aaaaaa 1234", None, "c"),
]


@pytest.fixture(scope="session")
def texts(spark):
    """Rows with an extra column whose name clashes with results."""
    rows = [(*row, len(row[1] or ""), "kept") for row in TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, score string").repartition(3).cache()


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
