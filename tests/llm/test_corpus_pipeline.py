import zlib

import pytest

import corpus_pipeline
from gaugelake.llm import queries
from gaugelake.sources.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, get_texts_by_id

DOCUMENT_STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


def without_exact_copies(texts):
    return {
        doc_id: text
        for text, doc_id in {
            text: doc_id for doc_id, text in sorted(texts.items())
        }.items()
    }


def without_near_copies(texts):
    components = brute_force.find_connected_components(
        {doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()}, 2
    )
    return {doc_id: texts[doc_id] for doc_id in set(components.values())}


def without_repeats(texts):
    deduplicated = {
        doc_id: kept_bytes.decode(errors="ignore")
        for doc_id, (_, kept_bytes) in brute_force.remove_repeated_spans(
            texts, 50
        ).items()
    }
    return {doc_id: text for doc_id, text in deduplicated.items() if text}


def test_pipeline_applies_all_stages(spark, small_dir, small_corpus, tokenizer_path):
    passing_rows = queries.quality_rules(spark, small_dir).filter("kept").collect()
    texts = {row.doc_id: small_corpus[row.doc_id] for row in passing_rows}
    chunks = brute_force.pieces(
        without_repeats(without_near_copies(without_exact_copies(texts))),
        tokenizer_path,
        4096,
    )
    packed_df = corpus_pipeline.run(spark, small_dir)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )


@pytest.mark.parametrize(
    "stage, expected",
    list(
        zip(
            DOCUMENT_STAGES[1:],
            [without_exact_copies, without_near_copies, without_repeats],
        )
    ),
)
def test_dedup_stages_handle_edge_cases_and_preserve_schema(
    spark, small_dir, odd_docs, stage, expected
):
    result_df = materialize(stage(spark, odd_docs, small_dir), "stage")
    assert result_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        result_df.select("doc_id", "text").fillna(""),
        expected(get_texts_by_id(EDGE_CASE_ROWS)).items(),
    )


def test_quality_stage_handles_edge_cases_and_preserves_schema(
    spark, small_dir, odd_docs
):
    result_df = corpus_pipeline.filter_quality(spark, odd_docs, small_dir)
    assert result_df.dtypes == odd_docs.dtypes
    passing_rows = [
        (doc_id, text)
        for doc_id, text in EDGE_CASE_ROWS
        if not brute_force.compute_quality_counts(text or "")[-1]
    ]
    assert_rows_equal(result_df.select("doc_id", "text"), passing_rows)


def test_all_stages_handle_empty_input(spark, small_dir, no_docs):
    docs_df = no_docs
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, small_dir), name)
    assert docs_df.collect() == [] and "sequence_id" in docs_df.columns
