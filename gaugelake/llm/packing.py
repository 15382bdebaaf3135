"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Chunks are hash-partitioned into shards of bounded size. Each shard is a random sample of the chunk lengths, so
it packs about as tightly as the full dataset would. An island-model genetic algorithm packs each shard: islands
evolve in parallel, and after every epoch a shuffle migrates each island's best packing to the next in a ring.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm import arrays
from gaugelake.llm.corpus import (
    MAX_TASKS,
    Columns,
    limit_batch_bytes,
    select_id_and_text,
    map_batches,
    map_groups,
    deduplicate_by_id,
)
from gaugelake.llm.grouping_ga import Island
from gaugelake.llm.tokenizing import ENCODE_BATCH_BYTES, build_worker_encoder
from gaugelake.sources.scratch import ScratchTable

CAPACITY = 4096

_MIGRATION_SCHEMA = "shard long, island int, origin int, lengths array<int>, packings binary, bins long, evenness long"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic algorithm settings: chunks, islands and epochs per shard, and generations per epoch."""

    shard_pieces: int = 16_384
    islands: int = 3
    epochs: int = 3
    generations: int = 40
    seed: int = 0


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start``, ``length`` and ``ids`` (little-endian uint32).
    A null or empty text yields only the EOS token. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    encoder = build_worker_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in limit_batch_bytes(batches, max_bytes=ENCODE_BATCH_BYTES):
            token_ids, offsets = encoder.value.encode(batch["text"], eos_id)
            chunk_counts = -(-np.diff(offsets) // capacity)
            doc_idx = arrays.parent_indices(chunk_counts)
            chunk_idx = arrays.concat_ranges(0, chunk_counts)
            bounds = np.append(offsets[doc_idx] + capacity * chunk_idx, len(token_ids))
            chunk_bytes = arrays.as_binary(token_ids.astype("<u4"), bounds)
            yield batch["doc_id"].take(
                doc_idx
            ), chunk_idx, capacity * chunk_idx, np.diff(bounds), chunk_bytes

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_id_and_text(deduplicate_by_id(docs)), chunk_batches, schema
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Pack chunks into the fewest sequences the search can find, adding or replacing ``sequence_id`` and ``offset``.

    Chunks are keyed by ``doc_id`` and ``piece``. Raises ``ValueError`` if a ``length`` is not between 1 and
    ``capacity``. Other columns pass through without affecting the search. Ties in length are broken by key, so the
    result is independent of input order and partitioning. No shard uses more sequences than best-fit decreasing.
    """
    is_valid = F.col("length").between(1, capacity).eqNullSafe(True)
    staged = ScratchTable(
        chunks.drop("sequence_id", "offset"),
        "pieces",
        rows=F.count("*"),
        misfits=F.count_if(~is_valid),
    )
    if staged.measures["misfits"]:
        staged.discard()
        raise ValueError(
            f"{staged.measures['misfits']} pieces have no length between 1 and {capacity}"
        )
    num_shards = max(-(-staged.measures["rows"] // search.shard_pieces), 1)
    shard_chunks = staged.rows.groupBy(
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_shards)).alias("shard")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("length", "doc_id", "piece")), asc=False
        ).alias("members")
    )

    island_col = F.explode(F.sequence(F.lit(0), F.lit(search.islands - 1))).alias(
        "island"
    )
    initial_cols = F.lit(0).alias("origin"), F.lit(b"").alias("packings")
    messages = shard_chunks.select(
        "shard", island_col, F.col("members.length").alias("lengths"), *initial_cols
    )
    for epoch in range(search.epochs):
        # Islands are small but compute-heavy, so fix the partition count to stop AQE from coalescing them by size.
        partitioned = messages.repartition(
            min(num_shards * search.islands, MAX_TASKS), "shard", "island"
        )
        evolve = partial(_run_epoch, capacity=capacity, search=search, epoch=epoch)
        messages = map_groups(
            partitioned, ["shard", "island"], evolve, _MIGRATION_SCHEMA
        )
    best = messages.groupBy("shard").agg(
        F.min_by("packings", F.struct("bins", "evenness", "origin")).alias("packing")
    )

    schema = "doc_id long, piece int, sequence_id long, offset long"
    assignments = map_batches(
        shard_chunks.join(best, "shard"), _assign_sequence_offsets, schema
    )
    return staged.rows.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _run_epoch(
    batches: Iterator[pa.RecordBatch], capacity: int, search: SearchConfig, epoch: int
) -> Iterator[Columns]:
    """Evolve one island, migrate its best packing to the next, and carry its population forward if epochs remain."""
    received = pa.concat_batches(list(batches)).sort_by("origin")
    shard_id = received["shard"][0].as_py()
    island_id = received["island"][0].as_py()
    lengths = received["lengths"][0].values.to_numpy()
    packings = np.frombuffer(
        b"".join(received["packings"].to_pylist()), np.int32
    ).reshape(-1, len(lengths))
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([search.seed, shard_id, island_id, epoch]),
    )
    population = island.evolve(list(packings) or island.founders(), search.generations)

    outgoing = [((island_id + 1) % search.islands, population[:1])]
    if epoch < search.epochs - 1:
        outgoing.append((island_id, population))
    for target_id, payload in outgoing:
        message = (
            shard_id,
            target_id,
            island_id,
            lengths,
            np.concatenate(payload).tobytes(),
            *island.cost(payload[0]),
        )
        yield [[value] for value in message]


def _assign_sequence_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for shard_id, chunks, packing in zip(
            batch["shard"].to_pylist(), batch["members"], batch["packing"].to_pylist()
        ):
            bin_ids = np.frombuffer(packing, np.int32).astype(np.int64)
            order = np.argsort(bin_ids, kind="stable")
            lengths, doc_ids, chunk_idx = chunks.values.take(order).flatten()
            starts = arrays.lengths_to_offsets(lengths.to_numpy())[:-1]
            run_starts, run_lengths = arrays.runs(arrays.changes(bin_ids[order]))
            yield doc_ids, chunk_idx, shard_id << 32 | bin_ids[
                order
            ], starts - np.repeat(starts[run_starts], run_lengths)
