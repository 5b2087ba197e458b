import pytest

#: Made-up texts for the tests, with the odd rows any table may hold.
PROSE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"


@pytest.fixture(scope="session")
def odd_docs(spark):
    long = " ".join(f"word{k % 997}" for k in range(60_000))
    rows = [
        (1, PROSE, "en", "a", "x"),
        (2, PROSE + " more", "en", "a", None),
        (3, None, "en", None, "x"),
        (4, "", None, "b", "x"),
        (5, " \t\n", "en", "b", "x"),
        (6, long, "de", "b", "x"),
        (7, "Éa ünd   中文 \U0001d6fc", "de", None, "x"),
        (8, PROSE.upper(), None, "c", "x"),
        (8, PROSE.upper(), None, "c", "x"),
        (9, "short", "en", "c", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
