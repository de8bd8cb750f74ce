import pytest

from meterloom.llm.shuffles import ROWS_PER_SALT_CONF


@pytest.fixture
def everything_is_hot(spark):
    """Lower the skew threshold so that any key with more than a few rows is salted."""
    spark.conf.set(ROWS_PER_SALT_CONF, 3)
    yield
    spark.conf.unset(ROWS_PER_SALT_CONF)


@pytest.fixture
def tiny_chunks(monkeypatch):
    monkeypatch.setattr("meterloom.llm.batches.CHUNK_BYTES", 2000)
