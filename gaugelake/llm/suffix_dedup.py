"""Exact substring deduplication across documents, using sharded suffix arrays.

Text segments are partitioned so that equal substrings land in the same shard; see ``suffix_routing``. Each shard
sorts its suffixes, and any suffix whose prefix matches one from a document with a smaller id marks a span to remove.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm import arrays
from gaugelake.llm.corpus import (
    MAX_TASKS,
    Columns,
    Transform,
    limit_batch_bytes,
    select_id_and_text,
    map_batches,
    map_groups,
    deduplicate_by_id,
    unwrap_rows,
    wrap_rows,
)
from gaugelake.llm.suffix_routing import BLOCKS, Router, Segments
from gaugelake.llm.suffix_sort import sort_suffixes
from gaugelake.session import session_settings
from gaugelake.sources.scratch import materialize

MIN_LENGTH = 50
SHARD_BYTES = 5 << 20

_HASH_BYTES = 1 << 17


def remove_duplicate_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans (``start``, ``end``) and
    the ``kept`` bytes, which may contain partial UTF-8 characters. Matches are computed on the original input and never
    cross document boundaries. Repeats within a document are kept. Null, empty and short texts lose no bytes. Null and
    duplicate ids are handled by ``deduplicate_by_id``. ``shard_bytes`` sets the amount of text per suffix array.
    """
    docs = select_id_and_text(deduplicate_by_id(docs))

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in limit_batch_bytes(batches):
            data, offsets = arrays.flat_bytes(batch["text"])
            removed_spans, keep_mask = _build_spans_and_keep_mask(
                batch["spans"], offsets
            )
            yield batch["doc_id"], np.diff(offsets), removed_spans, _filter_bytes(
                data, offsets, keep_mask
            )

    with_spans = docs.join(
        _find_duplicate_spans(docs, min_length, shard_bytes), "doc_id", "left"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(with_spans, remove_spans, schema)


def deduplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Deduplicate the ``text`` of ``docs`` as ``remove_duplicate_spans`` does, also dropping partial characters."""
    docs = deduplicate_by_id(docs)

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            data, offsets = arrays.flat_bytes(batch["text"])
            _, keep_mask = _build_spans_and_keep_mask(batch["spans"], offsets)
            char_starts, char_widths = arrays.runs(data & 0xC0 != 0x80)
            keep_mask = np.repeat(
                np.logical_and.reduceat(keep_mask, char_starts), char_widths
            )
            texts = _filter_bytes(data, offsets, keep_mask).cast(batch["text"].type)
            yield pa.record_batch({"text": texts, "row": batch["row"]})

    wrapped = wrap_rows(docs)
    with_spans = wrapped.join(
        _find_duplicate_spans(select_id_and_text(docs), min_length, shard_bytes),
        "doc_id",
        "left",
    )
    return unwrap_rows(
        with_spans.mapInArrow(remove_spans, wrapped.drop("doc_id").schema)
    )


def _build_spans_and_keep_mask(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's merged spans and a mask of the bytes in the batch that lie outside all spans."""
    # A one-byte gap between texts prevents spans from merging across documents.
    padded_offsets = offsets + np.arange(len(offsets))
    shift = np.repeat(padded_offsets[:-1], arrays.list_lengths(spans))
    starts, ends = arrays.merge_spans(
        *(bound.to_numpy() + shift for bound in spans.flatten().flatten())
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    text_idx = arrays.parent_indices(np.diff(span_offsets))
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[arrays.concat_ranges(starts - text_idx, ends - starts)] = False
    merged = pa.StructArray.from_arrays(
        [starts - padded_offsets[text_idx], ends - padded_offsets[text_idx]],
        ["start", "end"],
    )
    return arrays.as_lists(merged, span_offsets), keep_mask


def _filter_bytes(
    data: np.ndarray, offsets: np.ndarray, keep_mask: np.ndarray
) -> pa.Array:
    return arrays.as_binary(
        data[keep_mask], arrays.lengths_to_offsets(arrays.sums(keep_mask, offsets))
    )


def _find_duplicate_spans(
    docs: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any. Spans may overlap."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    router = Router.plan(docs, min_length, shard_bytes)

    def map_by_node(blocks: DataFrame, transform: Transform, schema: str) -> DataFrame:
        return map_groups(
            blocks.repartitionById(min(router.shards, MAX_TASKS), "node"),
            ["node"],
            transform,
            schema,
        )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        segments = yield from router.receive(batches, _merge_adjacent_spans)
        yield _find_segment_duplicates(segments, min_length)

    blocks = map_batches(docs, router.first_hop, BLOCKS)
    for hop in range(1, router.hops):
        blocks = map_by_node(blocks, partial(router.next_hop, hop=hop), BLOCKS)
    # The segments are larger than the corpus, so clean up their shuffle files as soon as the spans are materialized.
    with session_settings(
        docs.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        spans = materialize(
            map_by_node(blocks, search_shard, "doc_id long, start long, end long"),
            "repeated-spans",
        )
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _merge_adjacent_spans(places: np.ndarray) -> Columns:
    """Merge consecutive segment spans that overlap or touch within a document."""
    doc_ids, starts, ends, _ = places.T
    is_span_start = (
        arrays.changes(doc_ids)
        | (starts > np.roll(ends, 1))
        | (starts < np.roll(starts, 1))
    )
    return (
        doc_ids[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )


def _find_segment_duplicates(segments: Segments, min_length: int) -> Columns:
    """Sort the suffixes of the distinct segments and return spans that also occur in a document with a smaller id."""
    codes, unique_segments = arrays.factorize(segments.content)
    data, offsets = arrays.flat_bytes(unique_segments)
    # Segments are already deduplicated across documents, so those with equal content belong to one document.
    doc_id_by_code = np.empty(len(unique_segments), np.int64)
    doc_id_by_code[codes] = segments.places[:, 0]

    suffixes, is_run_start = sort_suffixes(
        data, _find_candidate_windows(data, offsets, min_length), min_length
    )
    doc_ids, (run_starts, run_lengths) = doc_id_by_code[
        np.searchsorted(offsets, suffixes, "right") - 1
    ], arrays.runs(is_run_start)
    duplicate_starts = np.sort(
        suffixes[
            doc_ids > np.repeat(np.minimum.reduceat(doc_ids, run_starts), run_lengths)
        ]
    )

    span_codes = np.searchsorted(offsets, duplicate_starts, "right") - 1
    run_starts, window_counts = arrays.runs(
        arrays.changes(span_codes, duplicate_starts - np.arange(len(duplicate_starts)))
    )
    span_codes = span_codes[run_starts]
    span_starts = duplicate_starts[run_starts] - offsets[span_codes]
    span_counts = np.bincount(span_codes, minlength=len(unique_segments))
    span_idx = arrays.concat_ranges(
        arrays.lengths_to_offsets(span_counts)[codes], span_counts[codes]
    )
    locations = np.repeat(segments.places, span_counts[codes], axis=0)
    starts = locations[:, 1] + span_starts[span_idx]
    return locations[:, 0], starts, starts + window_counts[span_idx] + min_length - 1


def _find_candidate_windows(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the positions of windows with a non-unique hash. Others can't match, so the suffix array omits them."""
    window_counts = np.diff(offsets) - min_length + 1
    window_offsets = arrays.lengths_to_offsets(window_counts)
    entries = np.empty((window_offsets[-1], 2), "<u4")
    for start, num_segments in zip(
        *arrays.runs(arrays.changes(offsets[:-1] // _HASH_BYTES))
    ):
        end = start + num_segments
        positions = arrays.concat_ranges(offsets[start:end], window_counts[start:end])
        hashes = arrays.hash_ngrams(data[offsets[start] : offsets[end]], min_length)
        chunk = entries[window_offsets[start] : window_offsets[end]]
        chunk[:, 0], chunk[:, 1] = positions, hashes[positions - offsets[start]]
    entries.view("<u8").ravel().sort()
    return entries[arrays.in_duplicate_run(arrays.changes(entries[:, 1])), 0].astype(
        np.int64
    )
