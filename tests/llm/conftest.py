import pyarrow.parquet as pq
import pytest

from gaugelake.llm.queries import TOKENIZER
from gaugelake.llm.tokenizing import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def small_corpus(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
