"""Sample corpus and tokenizer fixtures for the text operator tests."""

import pytest

from marquee.llm.vocabulary import load_vocabulary
from marquee.session import session_settings


@pytest.fixture(scope="module", autouse=True)
def narrow_shuffles(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tiktoken_ids(vocabulary):
    return vocabulary.encoder().encode_ordinary
