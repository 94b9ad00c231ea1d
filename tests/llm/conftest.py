import pytest

DOCS = "doc_id long, text string, lang string, source string, group_size string, kept string, length string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, or from (id, text, source) rows; the last columns clash with results' names."""
    def build(rows):
        rows = [r if isinstance(r, tuple) else (k, r, "a") for k, r in enumerate(rows)]
        return spark.createDataFrame([(k, t, "en", s, "x", "y", "z") for k, t, s in rows], DOCS)
    return build
