import hashlib
import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm import queries, suffix_routing
from gaugelake.llm.suffix_dedup import deduplicate_substrings, remove_duplicate_spans
from gaugelake.llm.suffix_sort import sort_suffixes
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, get_texts_by_id, documents, prose

REPETITIVE_PARTS = st.lists(
    st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"]), max_size=80
)


def assert_matches_brute_force(result_df, texts, min_length):
    actual = {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    }
    assert actual == brute_force.remove_repeated_spans(texts, min_length)


@settings(deadline=None, database=None)
@given(REPETITIVE_PARTS, st.integers(1, 60), st.integers(2, 20))
def test_sorts_suffixes_and_flags_first_of_each_prefix_group(
    parts, depth, shallow_depth
):
    text = b"".join(parts)
    positions = np.arange(max(len(text) - depth + 1, 0))
    order, is_first = sort_suffixes(
        np.frombuffer(text, np.uint8), positions, depth, shallow_depth
    )
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(positions) and prefixes == sorted(prefixes)
    assert list(is_first) == [
        prefix != prev_prefix
        for prefix, prev_prefix in zip(prefixes, [None, *prefixes])
    ]


def test_edge_case_rows(odd_docs):
    assert_matches_brute_force(
        remove_duplicate_spans(odd_docs), get_texts_by_id(EDGE_CASE_ROWS), 50
    )


def test_empty_input(no_docs):
    assert (
        remove_duplicate_spans(no_docs).collect()
        == deduplicate_substrings(no_docs).collect()
        == []
    )


def test_match_requires_50_bytes_within_one_document(spark):
    base_text = prose(40, seed=1).encode("ascii", "ignore").decode()
    texts = {
        1: base_text[:100],
        2: f"#{base_text[:49]}#",
        3: f"%{base_text[20:70]}%",
        4: base_text[100:125],
        5: base_text[75:125],
    }
    actual = {
        row.doc_id: row.text
        for row in deduplicate_substrings(documents(spark, texts)).collect()
    }
    assert actual == {**texts, 3: "%%"}


@pytest.mark.parametrize(
    "length, shard_bytes, fan_out",
    [(1, 1 << 20, 99), (7, 400, 999), (7, 400, 6), (50, 2_000, 9)],
)
def test_finds_all_matches_with_skewed_anchors_small_shards_and_multi_hop_routing(
    spark, length, shard_bytes, fan_out
):
    rng = random.Random(length)
    phrases = [prose(num_words, seed=num_words) for num_words in (1, 2, 4, 7, 9, 14)]
    texts = {
        n: "".join(rng.choices([*phrases, str(n), "é"], k=rng.randint(0, 12)))
        for n in range(300)
    }
    with mock.patch.object(suffix_routing, "MAX_FAN_OUT", fan_out):
        assert_matches_brute_force(
            remove_duplicate_spans(documents(spark, texts), length, shard_bytes),
            texts,
            length,
        )


def test_common_phrase_does_not_skew_shards(spark):
    phrase = "released under the same terms as all"
    texts = {
        n: f"{prose(9, seed=n)} {phrase} {prose(9, seed=5000 + n)}" for n in range(2000)
    }
    docs_df = documents(spark, texts).select("doc_id", "text")
    router = suffix_routing.Router.plan(docs_df, 50, shard_bytes=4_000)
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    segments_per_shard = np.bincount(router.segments(batch).places[:, 3])
    assert segments_per_shard.max() < 2 * segments_per_shard.mean()


def test_dedup_drops_partial_utf8_characters_and_preserves_other_columns(spark):
    shared_text = "0123456789" * 6
    docs_df = documents(
        spark, {1: f"é{shared_text}é", 2: f"a©{shared_text}èb", 3: None}
    )
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, f"é{shared_text}é", "extra"), (2, "ab", "extra"), (3, "", "extra")]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "row"), expected)


def test_query_on_sample_corpus(spark, small_dir, small_corpus):
    expected = [
        (
            doc_id,
            size := len(small_corpus[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.remove_repeated_spans(
            small_corpus, 50
        ).items()
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, small_dir), expected)
