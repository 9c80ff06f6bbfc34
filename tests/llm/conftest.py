import pytest

from lectern.llm.corpus import Corpus
from lectern.operators import joins


@pytest.fixture(scope="session")
def corpus(spark, data_root) -> Corpus:
    return Corpus(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> list[tuple[int, str]]:
    return [tuple(row) for row in corpus.documents.select("doc_id", "text").collect()]


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable broadcasting of stored tables and treat keys with only a few rows as skewed."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
