"""Partition text windows so that all duplicates of a window land in the same shard.

A *window* is the ``min_length`` bytes starting at a position. Its *anchor* (minimizer) is the minimum hash
of its byte n-grams. Identical windows have the same anchor, so partitioning by anchor co-locates them.
Adjacent windows usually share an anchor and are shuffled together as one *segment*. This shuffles about
3.5 bytes per byte of text before compression, compared with ``min_length`` if every window were sent.

Segments are shuffled in compressed blocks. To keep blocks large regardless of the shard count, a node sends
to at most ``fan_out`` nodes, and each hop sets one digit of the node id to that of the target shard id.

Three measures bound shard size on skewed data. Segments are deduplicated at every hop. A hot anchor is
replaced by one computed from longer n-grams. If that anchor is also hot, the partition key falls back to
the hash of the whole window, which only identical windows share.
"""

import math
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, field, replace
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm import arrays
from gaugelake.llm.corpus import (
    Columns,
    limit_batch_bytes,
    map_batches,
    target_parallelism,
)

BLOCKS = "node int, places binary, content binary"
MAX_FAN_OUT = 10_000
# These hashes take 32 MB, and any additional anchor covers less than a millionth of the text.
MAX_HOT_ANCHORS = 8_000_000

_CUT_BYTES = 2 << 20
_SEGMENTS_PER_BLOCK = 48
_MAX_WINDOWS = 255


class Segments(NamedTuple):
    """Byte ranges of documents, with their bytes in ``content``.

    Each row of ``places`` is a location: document id, start offset, end offset and remaining shard id digits.
    """

    places: np.ndarray
    content: pa.Array

    @staticmethod
    def concat(parts: list["Segments"]) -> "Segments":
        """Concatenate ``parts``, clearing the input list to free memory."""
        locations, contents = zip(*parts)
        parts.clear()
        return Segments(np.concatenate(locations), pa.concat_arrays(contents))

    def take(self, rows: np.ndarray) -> "Segments":
        """Select segments by row index, in the given order."""
        return Segments(self.places[rows], self.content.take(rows))

    def settle_copies(self) -> tuple["Segments", np.ndarray]:
        """Deduplicate by content, keeping the occurrences with the lowest document id.

        Returns the retained segments and the locations of the duplicates.
        """
        codes, distinct = arrays.factorize(self.content)
        min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, self.places[:, 0])
        is_duplicate = self.places[:, 0] > min_doc_ids[codes]
        return self.take(np.flatnonzero(~is_duplicate)), self.places[is_duplicate]


@dataclass(frozen=True)
class Router:
    """Splits texts into segments and routes them to shards. ``hot`` maps n-gram width to sorted hot anchors."""

    min_length: int
    shard_bytes: int
    fan_out: int
    hops: int
    hot: dict[int, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def plan(docs: DataFrame, min_length: int, shard_bytes: int) -> "Router":
        """Build a router that targets ``shard_bytes`` of text per shard in as few hops as possible."""
        total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_shards = max(
            target_parallelism(docs.sparkSession), total_bytes / shard_bytes, 2
        )
        hops = math.ceil(math.log(num_shards, MAX_FAN_OUT))
        router = Router(
            min_length, shard_bytes, math.ceil(num_shards ** (1 / hops)), hops
        )
        return replace(
            router,
            hot=router._hot_anchors(
                docs, max(shard_bytes, 8 * total_bytes // MAX_HOT_ANCHORS)
            ),
        )

    @property
    def shards(self) -> int:
        """The number of shards, which is also the number of nodes at each hop."""
        return self.fan_out**self.hops

    def segments(self, batch: pa.RecordBatch) -> Segments:
        """Split a batch of documents into segments and assign each a target shard."""
        data, offsets = arrays.flat_bytes(batch["text"])
        widths = self._anchor_widths
        anchors = self._anchors(data, widths[0])
        starts, counts = self._stretches(anchors, offsets)
        for width, next_width in zip(widths, widths[1:]):
            hot = self.hot[width]
            run_anchors = anchors[starts]
            if (
                is_hot := hot.searchsorted(run_anchors, "left")
                < hot.searchsorted(run_anchors, "right")
            ).any():
                windows = arrays.concat_ranges(starts[is_hot], counts[is_hot])
                anchors[windows] = self._anchors(data, next_width)[windows]
                starts, counts = self._stretches(anchors, offsets)
        ends = starts + counts + self.min_length - 1
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        shard_ids = self._nodes_of(anchors[starts])
        locations = (
            batch["doc_id"].to_numpy()[doc_idx],
            starts - offsets[doc_idx],
            ends - offsets[doc_idx],
            shard_ids,
        )
        text = data.tobytes()
        content = pa.array(
            [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )
        return Segments(np.column_stack(locations), content)

    def first_hop(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Convert documents to ``BLOCKS`` rows. Each chunk's source node is a hash of its first document id."""
        for chunk in self._loads(batches):
            (node,), (pending, duplicates) = (
                self._nodes_of(chunk.places[:1, 0]),
                chunk.settle_copies(),
            )
            yield _resolved_duplicates_block(node, duplicates)
            yield self._blocks(pending, node, hop=0)

    def next_hop(
        self, batches: Iterator[pa.RecordBatch], hop: int
    ) -> Iterator[Columns]:
        """Deduplicate the segments received by one node and yield ``BLOCKS`` rows for the next hop."""
        first_batch = next(batches)
        node = first_batch["node"][0].as_py()
        pending = yield from self.receive(
            chain([first_batch], batches),
            lambda copies: _resolved_duplicates_block(node, copies),
        )
        yield self._blocks(pending, node, hop)

    def receive(
        self,
        batches: Iterator[pa.RecordBatch],
        format_duplicates: Callable[[np.ndarray], Columns],
    ) -> Generator[Columns, None, Segments]:
        """Decompress a node's blocks and deduplicate their segments.

        Yields all duplicate locations through ``format_duplicates`` and returns the remaining segments.
        """
        zstd = zstandard.ZstdDecompressor()
        bytes_since_dedup = 0
        buffer = [Segments(np.empty((0, 4), np.int64), pa.array([], pa.binary()))]
        for batch in batches:
            for packed, content in zip(
                arrays.as_object_array(batch["places"]),
                arrays.as_object_array(batch["content"]),
            ):
                locations = _unpack_locations(zstd.decompress(packed))
                if content is None:
                    yield format_duplicates(locations)
                    continue
                data = np.frombuffer(zstd.decompress(content), np.uint8)
                buffer.append(
                    Segments(
                        locations,
                        arrays.as_binary(
                            data,
                            arrays.lengths_to_offsets(
                                locations[:, 2] - locations[:, 1]
                            ),
                        ),
                    )
                )
                bytes_since_dedup += len(data)
                if bytes_since_dedup > 5 * self.shard_bytes:
                    pending, duplicates = Segments.concat(buffer).settle_copies()
                    buffer, bytes_since_dedup = [pending], 0
                    yield format_duplicates(duplicates)
        pending, duplicates = Segments.concat(buffer).settle_copies()
        yield format_duplicates(duplicates)
        return pending

    def _loads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Segments]:
        buffer, num_segments = [], 0
        for batch in limit_batch_bytes(batches, max_bytes=_CUT_BYTES):
            buffer.append(self.segments(batch))
            num_segments += len(buffer[-1].places)
            if num_segments >= _SEGMENTS_PER_BLOCK * self.fan_out:
                yield Segments.concat(buffer)
                num_segments = 0
        if num_segments:
            yield Segments.concat(buffer)

    def _blocks(self, segments: Segments, node: int, hop: int) -> Columns:
        locations, content = segments.take(
            np.argsort(segments.places[:, 3] % self.fan_out, kind="stable")
        )
        locations[:, 3], digits = np.divmod(locations[:, 3], self.fan_out)
        (data, offsets), (starts, counts) = arrays.flat_bytes(content), arrays.runs(
            arrays.changes(digits)
        )
        stride = self.fan_out**hop
        bounds = list(zip(starts, starts + counts))
        zstd = zstandard.ZstdCompressor(level=1)
        return (
            node + (digits[starts] - node // stride % self.fan_out) * stride,
            [
                zstd.compress(_pack_locations(locations[start:end]))
                for start, end in bounds
            ],
            [
                zstd.compress(data[offsets[start] : offsets[end]])
                for start, end in bounds
            ],
        )

    def _nodes_of(self, keys: np.ndarray) -> np.ndarray:
        return (arrays.mix64(keys) % np.uint64(self.shards)).astype(np.int64)

    @property
    def _anchor_widths(self) -> list[int]:
        return sorted(
            {
                max(self.min_length // 4, 1),
                max(2 * self.min_length // 3, 1),
                self.min_length,
            }
        )

    def _anchors(self, data: np.ndarray, width: int) -> np.ndarray:
        """Return the minimum hash of the ``width``-byte n-grams in each window."""
        min_hashes = arrays.hash_ngrams(data, width)
        span = width
        while span < self.min_length:
            step = min(span - width + 1, self.min_length - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes

    def _stretches(
        self, anchors: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and window count of each run of equal anchors within a document."""
        is_run_start = arrays.changes(anchors)
        boundaries = np.concatenate((offsets, offsets - self.min_length + 1))
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
        starts, counts = arrays.runs(is_run_start)
        in_bounds = (
            starts + self.min_length
            <= offsets[np.searchsorted(offsets, starts, "right")]
        )
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        # Periodic text has a constant anchor. Fixed-size splits reduce it to repeats of a few distinct segments.
        num_splits = -(-counts // _MAX_WINDOWS)
        split_offsets = _MAX_WINDOWS * arrays.concat_ranges(0, num_splits)
        return np.repeat(starts, num_splits) + split_offsets, np.minimum(
            np.repeat(counts, num_splits) - split_offsets, _MAX_WINDOWS
        )

    def _hot_anchors(self, docs: DataFrame, min_bytes: int) -> dict[int, np.ndarray]:
        """Find anchors whose segments total at least ``min_bytes``, estimated from a sample.

        Hot anchors only affect partitioning. The result is the same whichever anchors are selected.
        """
        sample_modulus = max(min_bytes >> 12, 1)
        widths = self._anchor_widths[:-1]

        def compute_segment_sizes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for batch in limit_batch_bytes(batches):
                data, offsets = arrays.flat_bytes(batch["text"])
                for width in widths:
                    anchors = self._anchors(data, width)
                    starts, counts = self._stretches(anchors, offsets)
                    yield np.full(len(starts), width), anchors[
                        starts
                    ], counts + self.min_length

        sample_df = docs.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0
        )
        hot_anchors_df = (
            map_batches(
                sample_df, compute_segment_sizes, "width long, anchor long, size long"
            )
            .groupBy("width", "anchor")
            .agg(F.sum("size").alias("size"))
            .filter(F.col("size") * sample_modulus >= min_bytes)
            .select("width", "anchor")
            .limit(MAX_HOT_ANCHORS)
        )
        anchor_widths, anchors = (
            column.to_numpy() for column in hot_anchors_df.toArrow().columns
        )
        return {
            width: np.sort(anchors[anchor_widths == width].astype(np.uint32))
            for width in widths
        }


def _resolved_duplicates_block(node: int, copies: np.ndarray) -> Columns:
    """Build a block with null content that forwards resolved duplicate locations to the final stage."""
    return [node], [zstandard.compress(_pack_locations(copies), level=1)], [None]


def _pack_locations(locations: np.ndarray) -> bytes:
    """Delta-encode and byte-shuffle locations so that they compress well."""
    deltas = locations.copy()
    deltas[1:, 0] -= locations[:-1, 0]
    deltas[:, 2] -= locations[:, 1]
    return deltas.view(np.uint8).T.tobytes()


def _unpack_locations(packed: bytes) -> np.ndarray:
    locations = np.frombuffer(packed, np.uint8).reshape(32, -1).T.copy().view(np.int64)
    locations[:, 0] = locations[:, 0].cumsum()
    locations[:, 2] += locations[:, 1]
    return locations
