"""NumPy and Arrow helpers for ragged arrays: variable-length sequences stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACES = b" \t\n\v\f\r"


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence in the flat array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each sequence. Empty sequences sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return totals


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element and each one that differs from its predecessor in any key."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def in_duplicate_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to a run of two or more."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy()


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the raw bytes of each sequence."""
    if values.nbytes >= 1 << 31:
        raise OverflowError("A batch of binary values must stay below 2 GB")
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of an Arrow string or binary array, along with their offsets."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, binary.offset + len(binary) + 1)[
        binary.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_object_array(strings: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python strings or bytes. Several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False)


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the codes and the distinct values they index."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), lengths_to_offsets(
        sums(is_word, lengths_to_offsets(list_lengths(parts)))
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix integers into 64-bit hashes using the SplitMix64 multipliers."""
    mixed = values.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(32)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute one 64-bit hash per span, covering all of its bytes."""
    block_counts = np.maximum((lengths + 7) // 8, 1)
    byte_offsets = 8 * concat_ranges(0, block_counts)
    padding_bits = 8 * np.maximum(
        8 + byte_offsets - np.repeat(lengths, block_counts), 0
    )
    blocks = sliding_uint64(data)[
        np.repeat(starts, block_counts) + byte_offsets
    ] << padding_bits.view(np.uint64)
    return np.add.reduceat(
        mix64(blocks.byteswap() + byte_offsets.view(np.uint64)),
        lengths_to_offsets(block_counts)[:-1],
    )


def hash_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash of each complete ``width``-byte n-gram. The high bits are the best distributed."""
    hashes, hashed_width = data.astype(np.uint32), 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        prefix_hashes = hashes[:-step] * np.uint32(
            pow(0x9E3779B1, hashed_width, 1 << 32)
        )
        hashes = np.add(prefix_hashes, hashes[step:], out=prefix_hashes)
        hashed_width += step
    hashes ^= hashes >> np.uint32(15)
    return np.multiply(hashes, np.uint32(0x85EBCA6B), out=hashes)
