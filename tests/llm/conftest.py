import os

import pytest

from cinestat.llm import bpe, queries


@pytest.fixture(scope="session")
def vocabulary_file() -> str:
    return queries.tokenizer_file()


@pytest.fixture(scope="session")
def vocabulary_data(vocabulary_file) -> bytes:
    return bpe.read_file(vocabulary_file)


@pytest.fixture(scope="session")
def tokenizer(vocabulary_file):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_file)


@pytest.fixture
def documents(spark):
    """A small table of texts, odd ones included, with columns whose names
    the operators use themselves."""
    queries.share_package(spark)
    long = "the quick brown fox is not the lazy dog " * 3000
    texts = [None, "", " \n", "The cat sat. It was grey!", "The cat sat. It was grey!", "<|endoftext|> x  y\n\n z ", "x" * 5000,
             long, "日本語 😀 é", "1234 5678", *(f"word{k} and other words that follow {k * k}" for k in range(40))]
    rows = [(k, text, "part", 1, None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, size int, slot string").repartition(3)
