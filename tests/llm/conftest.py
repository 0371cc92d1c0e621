import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts; ids count from 0."""

    def make(texts):
        rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture
def tables(tmp_path, documents, spark):
    """Writes documents (and other tables given by name) to a folder of landed tables."""

    def make(texts, **others):
        documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
        for name, frame in others.items():
            frame.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return make
