import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models

from gaugelake.llm import queries
from gaugelake.llm.bpe import BytePairDecoder, BytePairEncoder, decode_ids, encode_texts
from gaugelake.llm.tokenizing import (
    TextEncoder,
    read_definition,
    resolve_tokenizer_path,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.samples import EDGE_CASE_ROWS

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "aaaaa",
    "Éß",
    "J",
    "\u030c",
    ".",
    ",!",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(st.lists(st.text() | st.sampled_from(TEXT_FRAGMENTS)).map("".join))


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def codecs(request):
    definition = read_definition(resolve_tokenizer_path(request.param))
    bpe_encoder = BytePairEncoder(definition)
    encoders = TextEncoder(
        bpe_encoder.encode, list(bpe_encoder.added_ids), capacity=20
    ), TextEncoder.from_library(definition, 20)
    return Tokenizer.from_str(definition), encoders, BytePairDecoder(definition)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_encode_matches_reference_tokenizer(codecs, texts):
    reference, encoders, _ = codecs
    for encoder in encoders:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [list(ids[start:end]) for start, end in zip(offsets, offsets[1:])] == [
            reference.encode(text).ids for text in texts
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 400) | st.integers(0, 51_000))))
def test_decode_matches_reference_tokenizer(codecs, id_lists):
    reference, _, decoder = codecs
    decoded = decoder.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == reference.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_out_of_order_merges_are_applied_one_at_a_time():
    vocabulary = {"a": 0, "b": 1, "ab": 2, "aba": 3}
    reference = Tokenizer(models.BPE(vocabulary, [("ab", "a"), ("a", "b")]))
    ids, _ = BytePairEncoder(reference.to_str()).encode(["abab?ab"])
    assert np.array_equal(ids, reference.encode("abab?ab").ids)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_rows(odd_docs, name):
    path = resolve_tokenizer_path(name)
    reference = Tokenizer.from_file(path)
    encoded = [
        (doc_id, reference.encode(text or "").ids) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert_rows_equal(decode_ids(encode_texts(odd_docs, path), path), expected)


def test_empty_input(no_docs, tokenizer_path):
    assert (
        decode_ids(encode_texts(no_docs, tokenizer_path), tokenizer_path).collect()
        == []
    )


def test_null_and_unknown_ids_are_skipped(spark, tokenizer_path):
    rows = [(None, "old"), ([0, None, -1, 10**6, 1], "old")]
    decoded_df = decode_ids(
        make_df(spark, rows, StructType.fromDDL("ids array<int>, decoded string")),
        tokenizer_path,
    )
    assert_rows_equal(decoded_df.select("decoded"), [("",), ('! "',)])


def test_rejects_unsupported_tokenizer_options(no_docs, tokenizer_path, tmp_path):
    spec = json.loads(read_definition(tokenizer_path))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        encode_texts(no_docs, str(tmp_path / "tokenizer.json"))


def test_query_on_sample_corpus(spark, small_dir, small_corpus, tokenizer_path):
    reference = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in small_corpus.items():
        ids = reference.encode(text).ids
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, small_dir), expected)
