"""Vectorized byte-pair encoding (Sennrich et al., 2016) and decoding.

The symbols of all words in a batch are stored in one flat array. Each round finds every word's lowest-ranked
pair by binary search over the sorted pair keys, then applies the merges to all words at once.

The model is loaded from a tokenizer file. Normalization and pre-tokenization use the ``tokenizers`` library
components configured in that file, since their Unicode tables are part of the tokenizer definition.
"""

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from gaugelake.llm import arrays
from gaugelake.llm.corpus import WorkerSingleton, split_batch, map_texts
from gaugelake.llm.tokenizing import FlatIds, TextEncoder, read_definition

_IDS_PER_BATCH = 1 << 19
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including rows with a null or duplicate ``doc_id``.

    Null and empty texts produce no tokens. Special tokens in the text are recognized, but none are added.
    No truncation or padding is applied.
    """
    definition = _load_validated_definition(tokenizer_path)

    def build_encoder() -> TextEncoder:
        model = BytePairEncoder(definition)
        return TextEncoder(model.encode, list(model.added_ids))

    encoder = WorkerSingleton(docs.sparkSession, build_encoder)
    return map_texts(
        docs,
        lambda texts: [arrays.as_lists(*encoder.value.encode(texts))],
        "ids array<int>",
    )


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``decoded`` column, replacing it if it exists.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    definition = _load_validated_definition(tokenizer_path)
    df = encoded_df.drop("decoded")
    decoder = WorkerSingleton(df.sparkSession, lambda: BytePairDecoder(definition))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(
                batch, arrays.list_lengths(batch["ids"]), _IDS_PER_BATCH
            ):
                yield chunk.append_column("decoded", decoder.value.decode(chunk["ids"]))

    return df.mapInArrow(
        decode_batches, StructType([*df.schema, StructField("decoded", StringType())])
    )


def _load_validated_definition(tokenizer_path: str) -> str:
    definition = read_definition(tokenizer_path)
    spec = json.loads(definition)
    model = spec["model"]
    decoder = spec["decoder"] or {"type": "ByteLevel"}
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in spec["added_tokens"])
    ]
    unsupported += {model["type"], decoder["type"]} - {"BPE", "ByteLevel"}
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
        )
    return definition


class BytePairEncoder:
    """BPE encoder that stores a tokenizer's merge rules as sorted arrays."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._no_rank = len(merges)
        key_order = np.argsort(left << 32 | right)
        self._keys = np.append((left << 32 | right)[key_order], np.iinfo(np.int64).max)
        self._ranks = np.append(key_order, self._no_rank).astype(np.int32)

        # Merging all occurrences of a pair in one round is only safe if no merge creates a lower-ranked pair.
        token_rank = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(token_rank, self._merged, np.arange(len(merges)))
        self._merge_all_places = bool(
            (
                np.maximum(token_rank[left], token_rank[right]) < np.arange(len(merges))
            ).all()
        )

        self._inner_symbols = _build_char_to_id_table(vocabulary, "")
        self._final_symbols = _build_char_to_id_table(vocabulary, suffix)
        self.added_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def encode(self, texts: Sequence[str]) -> FlatIds:
        """Encode each text as token ids, applying merges only once per distinct word in the batch."""
        word_to_idx: dict[str, int] = {}
        # Each entry is either a word index or the bitwise complement of an added token's id.
        entries, entry_offsets = [], [0]
        for text in texts:
            for i, part in enumerate(self._added.split(text)):
                if i % 2:
                    entries.append(~self.added_ids[part])
                else:
                    entries += [
                        word_to_idx.setdefault(word, len(word_to_idx))
                        for word in self._words(part)
                    ]
            entry_offsets.append(len(entries))
        entries = np.array(entries, np.int64)
        ids, offsets = self._merge(list(word_to_idx))
        added_ids = ~entries[entries < 0]
        entries[entries < 0] = len(word_to_idx) + np.arange(len(added_ids))
        ids, offsets = np.concatenate((ids, added_ids)), np.concatenate(
            (offsets, len(ids) + 1 + np.arange(len(added_ids)))
        )
        lengths = np.diff(offsets)[entries]
        return (
            ids[arrays.concat_ranges(offsets[entries], lengths)].astype(np.int32),
            arrays.lengths_to_offsets(lengths)[entry_offsets],
        )

    def _words(self, text: str) -> list[str]:
        text = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        parts = (
            [(text, None)]
            if self._splitter is None
            else self._splitter.pre_tokenize_str(text)
        )
        return [word for word, _ in parts if word]

    def _merge(self, words: list[str]) -> FlatIds:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_symbols.take(code_points, mode="clip")
        last_char_idx = np.cumsum(lengths) - 1
        symbols[last_char_idx] = self._final_symbols.take(
            code_points[last_char_idx], mode="clip"
        )
        symbols, word_idx = (
            symbols[symbols >= 0],
            arrays.parent_indices(lengths)[symbols >= 0],
        )
        ranks = self._pair_ranks(symbols, word_idx, np.arange(len(symbols)))

        output_symbols = [symbols[:0]]
        output_word_idx = [word_idx[:0]]
        while len(symbols):
            word_starts, word_lengths = arrays.runs(arrays.changes(word_idx))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_starts), word_lengths)
            is_active = min_ranks < self._no_rank
            output_symbols.append(symbols[~is_active])
            output_word_idx.append(word_idx[~is_active])
            positions = self._without_overlaps(
                np.flatnonzero(is_active & (ranks == min_ranks)), word_idx
            )
            symbols[positions], is_active[positions + 1] = (
                self._merged[ranks[positions]],
                False,
            )
            # Only the pairs on either side of a merged symbol need their ranks recomputed.
            ranks[positions] = ranks[positions - 1] = -1
            symbols = symbols[is_active]
            word_idx = word_idx[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._pair_ranks(
                symbols, word_idx, stale_positions
            )

        word_idx = np.concatenate(output_word_idx)
        token_ids = np.concatenate(output_symbols)[np.argsort(word_idx, kind="stable")]
        return token_ids, arrays.lengths_to_offsets(
            np.bincount(word_idx, minlength=len(words))
        )

    def _pair_ranks(
        self, symbols: np.ndarray, word_idx: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or ``_no_rank`` if no merge applies."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions] << 32 | symbols[next_pos]
        key_idx = np.searchsorted(self._keys, keys)
        can_merge = (
            (self._keys[key_idx] == keys)
            & (word_idx[positions] == word_idx[next_pos])
            & (next_pos > positions)
        )
        return np.where(can_merge, self._ranks[key_idx], self._no_rank)

    def _without_overlaps(
        self, positions: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Select non-overlapping merge positions from left to right, e.g. every other position in "aaaa".

        If merging all occurrences in one round is unsafe, select only the first position in each word.
        """
        if not self._merge_all_places:
            return positions[arrays.changes(word_idx[positions])]
        _, run_lengths = arrays.runs(
            arrays.changes(positions - np.arange(len(positions)))
        )
        return positions[arrays.concat_ranges(0, run_lengths) % 2 == 0]


def _build_char_to_id_table(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the token id of that character plus ``suffix``.

    Out-of-vocabulary characters and the last entry of the table map to -1.
    """
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(char_ids, default=0) + 2, -1)
    table[list(char_ids)] = list(char_ids.values())
    return table


class BytePairDecoder:
    """BPE decoder that joins tokens with spaces, or converts them to bytes if a byte-level decoder is configured."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        self._byte_level = spec["decoder"] is not None
        char_to_byte = _byte_alphabet() if self._byte_level else {}

        def token_to_bytes(token: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )

        tokens = [
            token_to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 2)
        ]
        self._tokens = pa.array(tokens, pa.binary())
        self._is_token = np.array([token is not None for token in tokens])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & self._is_token.take(ids, mode="clip")
        offsets = arrays.lengths_to_offsets(
            arrays.sums(
                in_vocab, arrays.lengths_to_offsets(arrays.list_lengths(id_lists))
            )
        )
        tokens = arrays.as_lists(self._tokens.take(ids[in_vocab]), offsets)
        if not self._byte_level:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping for byte-level BPE.

    Visible Latin-1 characters map to their own byte. The remaining bytes use characters starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
