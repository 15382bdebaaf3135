"""Near-duplicate detection with SimHash (Charikar, 2002) and sharded BK-trees.

Fingerprints within Hamming distance ``radius`` match exactly on one of ``radius + 1`` disjoint sets of bits. Each
distinct fingerprint is assigned to that many buckets, so any two neighbors share one. Buckets larger than
``cell_size`` are split recursively on their remaining bits. Buckets are hash-partitioned into shards, each shard
builds one tree, and a fingerprint queries only the trees that hold its own buckets. The trees are broadcast if
their measured size allows, and are otherwise shuffle-joined to their shards' queries.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm import arrays
from gaugelake.llm.bk_tree import BKTree
from gaugelake.llm.corpus import (
    Columns,
    broadcast_if_small,
    map_batches,
    map_groups,
    map_texts,
    deduplicate_by_id,
    target_parallelism,
    exclude_ids,
)
from gaugelake.operators.graphs import connected_components
from gaugelake.operators.relational import join_aggregate
from gaugelake.sources.scratch import ScratchTable, materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
MAX_BUCKET_SIZE = 2048

_QUERIES_PER_BATCH = 256
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit SimHash ``fingerprint``, as a signed long.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the XXH64 of more
    than half the shingles. A text with too few words forms a single shingle; a text with no words hashes to zero.
    """
    return map_texts(
        docs, lambda texts: [_simhash(texts, shingle_words)], "fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    cell_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``; see ``cluster_fingerprints``.

    Null and empty texts share the fingerprint zero. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    doc_fingerprints = materialize(
        fingerprints(deduplicate_by_id(docs), shingle_words), "fingerprints"
    )
    return cluster_fingerprints(doc_fingerprints, radius, cell_size)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each ``find_near_duplicates`` cluster."""
    docs = deduplicate_by_id(docs)
    with ScratchTable(fingerprints(docs, shingle_words), "fingerprints") as staged:
        return exclude_ids(
            docs,
            cluster_fingerprints(staged.rows, radius).filter("doc_id != component_id"),
        )


def cluster_fingerprints(
    doc_fingerprints: DataFrame, radius: int = RADIUS, cell_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable through edges of Hamming distance at most ``radius``."""
    nodes = doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    with ExitStack() as stack:
        bucketed, num_rows = _split_into_buckets(
            nodes, radius, max(cell_size, 1 << radius), stack
        )
        num_shards = max(
            target_parallelism(doc_fingerprints.sparkSession), -(-num_rows // cell_size)
        )
        sharded = bucketed.select(
            F.pmod(F.xxhash64("mask", "bits"), F.lit(num_shards)).alias("shard"),
            *nodes.columns,
        )
        tree_rows = map_groups(
            sharded, ["shard"], _build_tree, "shard long, tree array<array<long>>"
        )
        trees = stack.enter_context(
            ScratchTable(
                tree_rows, "shard-trees", size=24 * F.sum(F.size(F.col("tree")[0]))
            )
        )
        queries = sharded.groupBy("shard").agg(
            F.collect_set(F.struct("fingerprint", "node")).alias("queries")
        )
        joined = queries.join(
            broadcast_if_small(trees.rows, trees.measures["size"]), "shard"
        )
        components = connected_components(
            map_batches(
                joined, partial(_search_trees, radius=radius), "high long, low long"
            )
        )
    labels = nodes.join(components, "node", "left")
    labels = labels.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return join_aggregate(doc_fingerprints, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 0)
    short_text_idx = np.flatnonzero((word_counts > 0) & (shingle_counts == 0))
    shifted = [
        words.slice(shift, max(len(words) - shingle_words + 1, 0))
        for shift in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(*shifted, " ").take(
        arrays.concat_ranges(offsets[:-1], shingle_counts)
    )
    shingles = pa.concat_arrays(
        [
            shingles,
            pc.binary_join(arrays.as_lists(words, offsets).take(short_text_idx), " "),
        ]
    )

    encoded = arrays.as_object_array(shingles.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(SEED)), "<u8", len(encoded)
    )
    histogram_offsets = 256 * np.concatenate(
        (arrays.parent_indices(shingle_counts), short_text_idx)
    )
    # Building a histogram per byte position and converting it to bit counts takes eight passes instead of 64.
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.maximum(shingle_counts, 1)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _split_into_buckets(
    nodes: DataFrame, radius: int, cell_size: int, stack: ExitStack
) -> tuple[DataFrame, int]:
    """Return the rows of all (``mask``, ``bits``) buckets with 2 to ``cell_size`` fingerprints, and the row count."""
    size = F.col("count")
    within_limit = F.col("count") <= cell_size
    pending, masks, leaf_buckets, num_rows = (
        nodes.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
        0,
    )
    while masks:
        child_masks = [
            F.lit(_expand_mask(mask, radius)).cast("array<long>") for mask in masks
        ]
        child_mask_map = F.map_from_arrays(
            F.lit(masks).cast("array<long>"), F.array(*child_masks)
        )
        bucketed = pending.select(
            "fingerprint",
            "node",
            F.explode(child_mask_map[F.col("mask")]).alias("mask"),
        )
        bucketed = bucketed.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        with_counts = join_aggregate(
            bucketed,
            bucketed.groupBy("mask", "bits").count().filter(size > 1),
            ["mask", "bits"],
        )
        metrics = {
            "settled": F.count_if(within_limit),
            "crowded": F.collect_set(F.when(~within_limit, F.col("mask"))),
        }
        buckets = stack.enter_context(ScratchTable(with_counts, "cells", **metrics))
        leaf_buckets.append(buckets.rows.filter(within_limit))
        pending, masks = buckets.rows.filter(~within_limit), list(
            buckets.measures["crowded"]
        )
        num_rows += buckets.measures["settled"]
    return reduce(DataFrame.union, leaf_buckets), num_rows


def _expand_mask(mask: int, radius: int) -> list[int]:
    """Return ``mask`` extended by each of ``radius + 1`` interleaved subsets of its unset bits, as signed longs."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def _build_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = pa.concat_batches(list(batches))
    node_ids, first_idx = np.unique(rows["node"].to_numpy(), return_index=True)
    yield rows["shard"][:1], [
        list(BKTree.build(rows["fingerprint"].to_numpy()[first_idx], node_ids))
    ]


def _search_trees(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    """Query each shard's tree and reduce its matches to at most one edge per fingerprint."""
    for batch in batches:
        for queries, serialized_tree in zip(batch["queries"], batch["tree"]):
            tree = BKTree(
                *(field.values.to_numpy() for field in serialized_tree.values)
            )
            query_fingerprints, query_ids = (
                column.to_numpy() for column in queries.values.flatten()
            )
            node_ids = np.union1d(tree.ids, query_ids)
            roots = np.arange(len(node_ids))
            query_node_idx = np.searchsorted(node_ids, query_ids)
            for start in range(0, len(query_fingerprints), _QUERIES_PER_BATCH):
                query_idx, match_ids = tree.within(
                    query_fingerprints[start : start + _QUERIES_PER_BATCH], radius
                )
                roots = _union_components(
                    roots,
                    query_node_idx[start + query_idx],
                    np.searchsorted(node_ids, match_ids),
                )
            is_non_root = node_ids != node_ids[roots]
            yield node_ids[is_non_root], node_ids[roots[is_non_root]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on the (``left``, ``right``) edges and return the smallest index in each element's component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
