"""Exact deduplication using a merge tree over sorted runs of digests.

Each leaf sorts its partition of the digests into a run. In every round, ``fan_in`` adjacent nodes partition their
runs by the next bits of the digest, exchange the slices and merge the ones they receive. The merges for each
digest range therefore form a binomial tree (of radix ``fan_in``), while every node holds about as many entries as
a leaf. From the first level on, all duplicates of a text are aggregated into one entry per run.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm import arrays
from gaugelake.llm.corpus import (
    Columns,
    broadcast_if_small,
    select_id_and_text,
    map_groups,
    deduplicate_by_id,
    target_parallelism,
    exclude_ids,
)
from gaugelake.operators.relational import join_aggregate
from gaugelake.sources.scratch import ScratchTable

RUN_ROWS = 250_000
FAN_IN = 8

# Entries sort by a composite key: the SHA-256, then the text's byte length and XXH64, which verify a match.
_IDENTITY = np.dtype([("digest", "V32"), ("size", ">i8"), ("witness", ">i8")])
_ENTRY = np.dtype(
    [("identity", f"S{_IDENTITY.itemsize}"), ("rank", "<i8"), ("copies", "<i8")]
)
_KEY = list(_IDENTITY.names)
_SLICES = "holder long, prefix long, run binary"
_GROUPS = "digest binary, size long, witness long, least_rank long, group_size long"

_RunLoader = Callable[[pa.RecordBatch], np.ndarray]
_RankFunction = Callable[[str], Column]


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    fan_in: int = FAN_IN,
    run_rows: int = RUN_ROWS,
) -> DataFrame:
    """Group documents with identical text and mark the ``"smallest"`` or ``"largest"`` id in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document. Null text is
    treated as empty. Null and duplicate ids are handled by ``deduplicate_by_id``, so a repeated row counts once.

    Every merge verifies matching digests by length and a second hash. The texts in each final group are then
    compared byte for byte, so a hash collision cannot cause a document to be dropped.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two")
    rank_fn = _get_rank_function(keep)
    texts = select_id_and_text(deduplicate_by_id(docs))
    digests = _materialize_digests(texts)
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.rows.join(
        _copies(texts, digests, rank_fn, fan_in, run_rows), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps. The digest table is dropped once duplicates are found."""
    rank_fn = _get_rank_function(keep)
    docs = deduplicate_by_id(docs)
    with _materialize_digests(select_id_and_text(docs)) as digests:
        duplicates = _copies(
            select_id_and_text(docs), digests, rank_fn, FAN_IN, RUN_ROWS
        )
    return exclude_ids(docs, duplicates.filter("doc_id != keep_id"))


def _get_rank_function(keep: str) -> _RankFunction:
    """Return a function that converts between ids and ranks.

    The merge tree keeps the minimum rank. Bitwise NOT reverses the id order and is its own inverse.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    return F.bitwise_not if keep == "largest" else F.col


def _copies(
    texts: DataFrame,
    digests: ScratchTable,
    rank_fn: _RankFunction,
    fan_in: int,
    run_rows: int,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``group_size`` for documents that share a digest with another."""
    num_leaves = max(
        target_parallelism(texts.sparkSession), -(-digests.measures["rows"] // run_rows)
    )
    groups = _merge_tree(
        digests.rows.withColumn("rank", rank_fn("doc_id")), num_leaves, fan_in
    )
    candidates = join_aggregate(digests.rows, groups, _KEY).select(
        "doc_id", "least_rank", "group_size"
    )
    verified = _resolve_hash_collisions(
        texts.withColumn("rank", rank_fn("doc_id")), candidates
    )
    return verified.select(
        "doc_id", rank_fn("least_rank").alias("keep_id"), "group_size"
    )


def _materialize_digests(texts: DataFrame) -> ScratchTable:
    return ScratchTable(_identities(texts), "digests", rows=F.count("*"))


def _identities(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").cast("long").alias("size"),
        F.xxhash64("text").alias("witness"),
    )


def _merge_tree(entries: DataFrame, num_leaves: int, fan_in: int) -> DataFrame:
    """Return each duplicated key with its document count and minimum rank."""
    height = (num_leaves - 1).bit_length()
    bits_per_round = fan_in.bit_length() - 1
    node_id = F.pmod(F.xxhash64("doc_id"), F.lit(1 << height))
    level = entries.select(
        node_id.alias("holder"), F.lit(0).alias("prefix"), *_KEY, "rank"
    )
    load = _sort_leaf
    for consumed_bits in range(0, height, bits_per_round):
        bits = min(bits_per_round, height - consumed_bits)
        exchange = partial(
            _partition_run,
            load=load,
            holder_bits=bits,
            prefix_bits=consumed_bits + bits,
        )
        level = map_groups(level, ["holder", "prefix"], exchange, _SLICES)
        load = _merge_slices
    return map_groups(
        level, ["holder", "prefix"], partial(_emit_duplicate_groups, load=load), _GROUPS
    )


def _sort_leaf(rows: pa.RecordBatch) -> np.ndarray:
    keys = np.empty(len(rows), _IDENTITY)
    entries = np.empty(len(rows), _ENTRY)
    keys["digest"] = arrays.flat_bytes(rows["digest"])[0].view(_IDENTITY["digest"])
    keys["size"], keys["witness"] = rows["size"], rows["witness"]
    entries["identity"], entries["rank"], entries["copies"] = (
        keys.view(_ENTRY["identity"]),
        rows["rank"],
        1,
    )
    return _reduce_sorted_run(entries[np.argsort(entries["identity"])])


def _merge_slices(rows: pa.RecordBatch) -> np.ndarray:
    """K-way merge: an entry's output position is its index plus the number of preceding entries in the other runs."""
    slices = [np.frombuffer(run, _ENTRY) for run in rows["run"].to_pylist()]
    keys = [np.ascontiguousarray(entries["identity"]) for entries in slices]
    merged = np.empty(sum(map(len, slices)), _ENTRY)
    for i, entries in enumerate(slices):
        preceding_counts = [
            np.searchsorted(other_keys, keys[i], "right") for other_keys in keys[:i]
        ]
        preceding_counts += [
            np.searchsorted(other_keys, keys[i], "left") for other_keys in keys[i + 1 :]
        ]
        merged[sum(preceding_counts, np.arange(len(entries)))] = entries
    return _reduce_sorted_run(merged)


def _reduce_sorted_run(entries: np.ndarray) -> np.ndarray:
    """Aggregate a sorted run to one entry per key, with the minimum rank and total count."""
    starts = np.flatnonzero(arrays.changes(entries["identity"]))
    run = entries[starts]
    run["rank"], run["copies"] = np.minimum.reduceat(
        entries["rank"], starts
    ), np.add.reduceat(entries["copies"], starts)
    return run


def _partition_run(
    batches: Iterator[pa.RecordBatch],
    load: _RunLoader,
    holder_bits: int,
    prefix_bits: int,
) -> Iterator[Columns]:
    """Partition a node's run by the first ``prefix_bits`` of the digest and route each slice to its next node."""
    rows = pa.concat_batches(list(batches))
    run = load(rows)
    prefixes = run["identity"].astype("S8").view(">u8") >> np.uint64(64 - prefix_bits)
    starts = np.flatnonzero(arrays.changes(prefixes))
    target_nodes = np.full(len(starts), rows["holder"][0].as_py() >> holder_bits)
    yield target_nodes, prefixes[starts], [
        entries.tobytes() for entries in np.split(run, starts[1:])
    ]


def _emit_duplicate_groups(
    batches: Iterator[pa.RecordBatch], load: _RunLoader
) -> Iterator[Columns]:
    run = load(pa.concat_batches(list(batches)))
    groups = run[run["copies"] > 1]
    keys = groups["identity"].copy().view(_IDENTITY)
    numeric_columns = keys["size"], keys["witness"], groups["rank"], groups["copies"]
    yield keys["digest"].tolist(), *(
        column.astype(np.int64) for column in numeric_columns
    )


def _resolve_hash_collisions(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``candidates``, regrouped by full text if any group contains more than one distinct text."""
    scratch = ScratchTable(candidates, "copy-groups", rows=F.count("*"))
    texts = docs.join(
        broadcast_if_small(
            scratch.rows.drop("group_size"), 32 * scratch.measures["rows"]
        ),
        "doc_id",
    )
    if (
        texts.select("least_rank", "text")
        .distinct()
        .groupBy("least_rank")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return scratch.rows
    text_groups = texts.groupBy("text").agg(
        F.min("rank").alias("least_rank"), F.count("*").alias("group_size")
    )
    return join_aggregate(texts.select("doc_id", "text"), text_groups, "text").drop(
        "text"
    )
