import math
import re
from collections import Counter

import pytest

from gaugelake.llm import queries
from gaugelake.llm.quality import (
    PRIOR_COUNT,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose


def test_edge_case_counts_with_empty_trusted_set(odd_docs, no_docs):
    counts = [
        (doc_id, brute_force.compute_quality_counts(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, *base_counts, not base_counts[-1], 0.0)
        for doc_id, base_counts in counts
    ]
    assert_rows_equal(score_quality(odd_docs, fit_quality(odd_docs, no_docs)), expected)


def test_empty_input(no_docs):
    model = fit_quality(no_docs, no_docs)
    assert (
        score_quality(no_docs, model).collect()
        == drop_low_quality(no_docs, model).collect()
        == []
    )


def test_scores_match_unhashed_ngram_reference(spark):
    texts = {n: prose(60, seed=n % 9) + "." for n in range(30)}
    texts |= {n: prose(60, seed=n).replace(" ", "!! ") for n in range(30, 40)}
    ngrams_by_id = {}
    for doc_id, text in texts.items():
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        ngrams_by_id[doc_id] = [*tokens, *zip([None, *tokens], tokens)]
    raw_counts = Counter()
    target_counts = Counter()
    text_counts = Counter(texts.values())
    for doc_id, ngrams in ngrams_by_id.items():
        for ngram in ngrams:
            raw_counts[ngram] += 1 / text_counts[texts[doc_id]]
            target_counts[ngram] += (doc_id < 15) / text_counts[texts[doc_id]]
    target_fraction = target_counts.total() / raw_counts.total()

    docs_df = documents(spark, texts)
    for row in score_quality(
        docs_df, fit_quality(docs_df, docs_df.filter("doc_id < 15"), bucket_bits=22)
    ).collect():
        ratios = [
            (target_counts[ngram] + PRIOR_COUNT)
            / (raw_counts[ngram] * target_fraction + PRIOR_COUNT)
            for ngram in ngrams_by_id[row.doc_id]
        ]
        assert row.log_ratio == pytest.approx(
            sum(map(math.log, ratios)) / len(ratios), abs=1e-3
        )
        assert row.kept == (row.doc_id < 30)


def test_keeps_high_quality_text_with_many_untrusted_duplicates(spark):
    texts = {n: prose(80, seed=min(n, 600)) for n in range(900)}
    docs_df = documents(spark, texts)
    assert (
        drop_low_quality(
            docs_df, fit_quality(docs_df, docs_df.filter("doc_id < 300"))
        ).count()
        == 900
    )


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    docs_df = queries.documents(spark, medium_dir)
    model = fit_quality(
        docs_df, queries.load_trusted_ids(spark, medium_dir).filter("doc_id % 2 = 0")
    )
    scored_df = score_quality(docs_df, model).join(
        queries.labels(spark, medium_dir), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in scored_df.filter("doc_id % 2 = 1 AND NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] == 0 < confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]


def test_query_on_sample_corpus(spark, small_dir, small_corpus):
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text))
        for doc_id, text in small_corpus.items()
    ]
    assert_rows_equal(
        queries.quality_rules(spark, small_dir).drop("kept", "log_ratio"), expected
    )
