import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from gaugelake.llm import queries
from gaugelake.llm.grouping_ga import Island
from gaugelake.llm.packing import (
    SearchConfig,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, get_texts_by_id

LENGTHS_SCHEMA = "doc_id long, piece int, length long"


def count_valid_sequences(packed_df, capacity):
    rows = sorted(packed_df.select("sequence_id", "offset", "length").collect())
    sequences = [
        list(chunks) for _, chunks in groupby(rows, key=lambda row: row.sequence_id)
    ]
    for chunks in sequences:
        *offsets, total_length = accumulate((row.length for row in chunks), initial=0)
        assert [row.offset for row in chunks] == offsets and total_length <= capacity
    return len(sequences)


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_evolution_keeps_packings_valid_and_never_increases_best_cost(lengths):
    island = Island(
        np.array(sorted(lengths, reverse=True)), 30, np.random.default_rng(0)
    )
    initial_population = island.founders()
    population = island.evolve(initial_population, generations=15)
    assert island.cost(population[0]) <= min(map(island.cost, initial_population))
    for packing in population:
        assert (
            packing.min() == 0
            and 0 < island.fills(packing).min()
            and island.fills(packing).max() <= 30
        )


def test_evolution_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = sorted([51, 27, 26, 23, 23] * 24, reverse=True)
    island = Island(np.array(lengths), 100, np.random.default_rng(0))
    chunks_df = make_df(
        spark,
        [(n, 0, length) for n, length in enumerate(lengths)],
        StructType.fromDDL(LENGTHS_SCHEMA),
    )
    packed_df = pack_chunks(chunks_df, 100)
    assert (
        count_valid_sequences(packed_df, 100)
        < min(map(island.cost, island.founders()))[0]
    )
    assert_rows_equal(pack_chunks(chunks_df.repartition(5), 100), packed_df)


def test_edge_case_rows_are_chunked_packed_and_assembled(odd_docs, tokenizer_path):
    packed_df = pack_chunks(
        tokenize_and_chunk(odd_docs, tokenizer_path, 1, 256),
        256,
        SearchConfig(shard_pieces=100, generations=5),
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        brute_force.pieces(get_texts_by_id(EDGE_CASE_ROWS), tokenizer_path, 256),
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_valid_sequences(packed_df, 256)
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.ids
        )


def test_empty_input(no_docs, tokenizer_path):
    assert pack_chunks(tokenize_and_chunk(no_docs, tokenizer_path, 1)).collect() == []


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            make_df(
                spark,
                [(1, 0, 0), (2, 0, None), (3, 0, 11), (4, 0, 10)],
                StructType.fromDDL(LENGTHS_SCHEMA),
            ),
            10,
        )


def test_query_produces_near_optimal_sequence_count(
    spark, small_dir, small_corpus, tokenizer_path
):
    packed_df = queries.best_fit_packing(spark, small_dir)
    chunks = brute_force.pieces(small_corpus, tokenizer_path, 4096)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert (
        count_valid_sequences(packed_df, 4096)
        <= -(-sum(chunk[3] for chunk in chunks) // 4096) + 1
    )
