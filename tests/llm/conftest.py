import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts; doc_id is the position, further columns are odd on purpose."""
    def make(texts, **columns):
        names = ["doc_id", "text", "words", "hash", *columns]
        rows = [(i, t, "x", None, *(columns[c][i] for c in columns)) for i, t in enumerate(texts)]
        kinds = "".join(f", {c} {'int' if c == 'toxic' else 'string'}" for c in columns)
        return spark.createDataFrame([tuple(r) for r in rows], "doc_id long, text string, words string, hash string" + kinds).select(*names)
    return make
