import hashlib
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from gaugelake.llm import exact_dedup, queries
from gaugelake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from gaugelake.sources.files import Folder
from gaugelake.sources.scratch import CHECKPOINT_SETTING
from tests.comparing import assert_rows_equal, connect
from tests.llm.samples import EDGE_CASE_ROWS, get_texts_by_id, documents


def expected_groups(texts, select_canonical_id):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    return [
        (
            doc_id,
            select_canonical_id(ids),
            len(ids),
            doc_id == select_canonical_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_edge_case_rows(odd_docs, keep, choose):
    assert_rows_equal(
        find_exact_duplicates(odd_docs, keep),
        expected_groups(get_texts_by_id(EDGE_CASE_ROWS), choose),
    )


def test_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


@pytest.mark.parametrize("fan_in", [2, 4])
def test_deep_merge_tree_handles_skewed_groups(spark, fan_in):
    texts = {n: "hot" if n % 3 == 0 else f"text {n % 700}" for n in range(1500)}
    assert_rows_equal(
        find_exact_duplicates(documents(spark, texts), fan_in=fan_in, run_rows=50),
        expected_groups(texts, min),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    def make_colliding_identities(docs_df):
        return docs_df.select("doc_id").withColumns(
            {"digest": F.lit(bytes(32)), "size": F.lit(0), "witness": F.lit(0)}
        )

    with mock.patch.object(exact_dedup, "_identities", make_colliding_identities):
        groups_df = find_exact_duplicates(
            documents(spark, {1: "a", 2: "b", 3: "a"}), keep="largest"
        )
    assert_rows_equal(
        groups_df.drop("text_sha256"),
        [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)],
    )


def test_query_matches_reference_sql(spark, medium_dir):
    with connect(medium_dir) as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert_rows_equal(queries.exact_duplicates(spark, medium_dir), expected)


def test_drop_exact_duplicates_cleans_up_temporary_digests(spark, odd_docs):
    checkpoint_dir = Folder(spark, spark.conf.get(CHECKPOINT_SETTING))
    paths_before = checkpoint_dir.find("digests-*")
    deduplicated_df = exact_dedup.drop_exact_duplicates(odd_docs)
    assert checkpoint_dir.find("digests-*") == paths_before
    assert deduplicated_df.count() == len(set(get_texts_by_id(EDGE_CASE_ROWS).values()))
