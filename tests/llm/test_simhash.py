import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.types import StructType

from gaugelake.llm import corpus, queries
from gaugelake.llm.bk_tree import BKTree
from gaugelake.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, get_texts_by_id


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def make_clustered_fingerprints(count, seed):
    """Generate random fingerprints, a chain of small Hamming steps, and a dense cluster varying in only 12 bits."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(count)]
    center = rng.getrandbits(64)
    for _ in range(count):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([0, 1, 2, 2, 2, 2, 3]))
            )
        )
    fingerprints += [center ^ rng.getrandbits(12) << 52 for _ in range(count)]
    rng.shuffle(fingerprints)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = list(set(make_clustered_fingerprints(150, radius)))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64)
    actual = set(
        zip(
            *BKTree.build(signed_fingerprints, np.arange(len(fingerprints))).within(
                signed_fingerprints, radius
            )
        )
    )
    indexed = list(enumerate(fingerprints))
    assert actual == {
        (i, j) for i, a in indexed for j, b in indexed if (a ^ b).bit_count() <= radius
    }


@pytest.mark.parametrize("cell_size, broadcast_bytes", [(2048, 1 << 20), (24, 0)])
def test_clusters_match_brute_force_with_split_cells_and_no_broadcast(
    spark, cell_size, broadcast_bytes
):
    fingerprints = dict(enumerate(make_clustered_fingerprints(200, seed=1)))
    rows = [
        (doc_id, to_signed_int64(fingerprint))
        for doc_id, fingerprint in fingerprints.items()
    ]
    fingerprints_df = make_df(
        spark, rows, StructType.fromDDL("doc_id long, fingerprint long")
    )
    with mock.patch.object(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes):
        clustered_df = cluster_fingerprints(fingerprints_df, cell_size=cell_size)
    assert_rows_equal(
        clustered_df.select("doc_id", "component_id"),
        brute_force.find_connected_components(fingerprints, 2).items(),
    )


def test_edge_case_rows(odd_docs):
    fingerprints = {
        doc_id: brute_force.fingerprint(text)
        for doc_id, text in get_texts_by_id(EDGE_CASE_ROWS).items()
    }
    components = brute_force.find_connected_components(fingerprints, 2)
    assert components[0] == components[1] == components[2] == 0
    assert_rows_equal(
        find_near_duplicates(odd_docs),
        [
            (doc_id, to_signed_int64(fingerprints[doc_id]), components[doc_id])
            for doc_id in fingerprints
        ],
    )


def test_empty_input(no_docs):
    assert (
        find_near_duplicates(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_query_on_sample_corpus(spark, small_dir, small_corpus):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in small_corpus.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force.find_connected_components(
            fingerprints, 2
        ).items()
    ]
    assert_rows_equal(queries.simhash_near_duplicates(spark, small_dir), expected)
