"""Fixtures for the edge-case corpus and the reference Hugging Face tokenizer."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chainloom.llm.queries import TOKENIZER
from chainloom.llm.tokenizer import vocabulary_file
from chainloom.session import setting
from tests.llm.corpus import documents_to_arrow, mixed_documents


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        yield


@pytest.fixture(scope="session")
def corpus(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        documents_to_arrow(mixed_documents()), data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return vocabulary_file(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
