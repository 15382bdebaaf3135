import zlib

import pytest
from pyspark.errors import PythonException

from gaugelake.llm import queries
from gaugelake.llm.token_store import TokenStore
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, get_texts_by_id, documents, prose

SHORT_TEXTS = {n: prose(25, seed=n) for n in range(1500)}


def expected_rows(texts, tokenizer_path, end_id=2):
    rows, offset = [], 0
    for doc_id, ids in sorted(
        brute_force.tokenize_texts(texts, tokenizer_path, end_id).items()
    ):
        rows.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    return rows


@pytest.fixture
def write(spark, tokenizer_path, tmp_path):
    def write_store(docs_df, name="a store+%1", end_id=2, **options):
        return (
            TokenStore(spark, str(tmp_path / name)).write(
                docs_df, tokenizer_path, end_id, **options
            ),
            tmp_path / name,
        )

    return write_store


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip(write, odd_docs, tokenizer_path, end_id):
    store, _ = write(odd_docs, end_id=end_id)
    assert_rows_equal(
        store.read(),
        expected_rows(get_texts_by_id(EDGE_CASE_ROWS), tokenizer_path, end_id),
    )


def test_empty_input_creates_empty_store_that_rejects_overwrite(write, no_docs):
    assert write(no_docs)[0].read().collect() == []
    with pytest.raises(FileExistsError):
        write(no_docs)


def test_dictionary_improves_compression_of_short_documents(spark, write):
    def get_total_frame_bytes(store_dir):
        return sum(file.stat().st_size for file in store_dir.glob("frames/*"))

    docs_df = documents(spark, SHORT_TEXTS)
    assert get_total_frame_bytes(write(docs_df)[1]) < 0.8 * get_total_frame_bytes(
        write(docs_df, "plain", sample_documents=1)[1]
    )


def test_read_supports_random_access_and_detects_corruption(
    spark, write, tokenizer_path
):
    store, store_dir = write(documents(spark, SHORT_TEXTS))
    first_file = min(store_dir.glob("frames/*"))
    # Both files are deliberately corrupt; stray.bin simulates orphaned output from a failed write attempt.
    first_file.write_bytes(first_file.read_bytes()[:-9] + b"corrupted")
    (store_dir / "frames" / "stray.bin").write_bytes(b"half a file")
    assert_rows_equal(store.read(1, 1), expected_rows(SHORT_TEXTS, tokenizer_path)[1:2])
    with pytest.raises(PythonException, match="damaged frame"):
        store.read().collect()
    next(store_dir.glob("dictionary-*")).write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="another dictionary"):
        store.read(1, 1).collect()


def test_query_on_sample_corpus(spark, small_dir, small_corpus, tokenizer_path):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_rows(small_corpus, tokenizer_path)
    ]
    assert_rows_equal(queries.token_store_round_trip(spark, small_dir), expected)
