"""Tokenize text with the tokenizers library, caching each distinct word's token ids per worker."""

import os
import string
from collections.abc import Callable, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gaugelake.llm import arrays
from gaugelake.llm.corpus import WorkerSingleton

MAX_CACHED_WORDS = 1_500_000
# Larger batches have a lower ratio of distinct words to total words.
ENCODE_BATCH_BYTES = 4 << 20

# A plain word consists of Latin-1 letters (unaffected by Unicode normalization) and optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,:;!?#$%&*"

# The concatenated token ids of several strings, and the offsets at which each string's ids start.
FlatIds = tuple[np.ndarray, np.ndarray]
EncodeStrings = Callable[[Sequence[str]], FlatIds]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """Read a tokenizer's JSON definition. It is shipped with the tasks, so executors don't need the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def build_worker_encoder(spark: SparkSession, tokenizer_path: str) -> WorkerSingleton:
    """Build a per-worker ``TextEncoder`` that does not add special tokens, truncate or pad."""
    definition = read_definition(tokenizer_path)
    return WorkerSingleton(spark, lambda: TextEncoder.from_library(definition))


class TextEncoder:
    """Encodes batches of texts using ``encode_strings``.

    If the tokenizer discards whitespace, a text's token ids are the concatenation of its words' ids. Words are
    then encoded once and cached, which is several times faster. If it is also case-insensitive and splits on
    punctuation, "Word," reuses the cache entries for "word" and ",". Other tokenizers receive whole texts.
    """

    def __init__(
        self,
        encode_strings: EncodeStrings,
        added_tokens: Sequence[str],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_strings = encode_strings
        self._cache = _WordCache(encode_strings, capacity)
        self._by_word = (
            all(token.split() == [token] for token in added_tokens)
            and self._drops_white_space()
        )
        has_plain_token = any(
            set(token) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
        )
        self._by_stem = (
            self._by_word
            and not has_plain_token
            and self._ignores_case_and_parts_marks()
        )

    @classmethod
    def from_library(
        cls, definition: str, capacity: int = MAX_CACHED_WORDS
    ) -> "TextEncoder":
        """Create an encoder that delegates all encoding to the tokenizers library."""
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(strings: Sequence[str]) -> FlatIds:
            # An Encoding object uses 100x the memory of its ids, so encode lazily in small chunks.
            encoded = (
                tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
                for chunk in batched(strings, 256)
            )
            ids = [encoding.ids for encoding in chain.from_iterable(encoded)]
            return np.fromiter(
                chain.from_iterable(ids), np.int32
            ), arrays.lengths_to_offsets(list(map(len, ids)))

        return cls(
            encode,
            [token.content for token in tokenizer.get_added_tokens_decoder().values()],
            capacity,
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> FlatIds:
        """Encode each text to token ids, appending ``end_id`` if given."""
        ids, offsets = (
            self._encode_words(texts)
            if self._by_word
            else self._encode_strings(texts.to_pylist())
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _drops_white_space(self) -> bool:
        words = ["It", "'s", "1", "2", ".", "!", "é", "a"]
        expected_ids = self._encode_strings(words)[0]
        separators = [*arrays.ASCII_SPACES.decode(), "  \n"]
        joined_ids = (
            self._encode_strings([sep + sep.join(words) + sep])[0] for sep in separators
        )
        return all(np.array_equal(ids, expected_ids) for ids in joined_ids)

    def _ignores_case_and_parts_marks(self) -> bool:
        words = [
            letter + letter + punct + punct
            for letter in _LETTERS
            for punct in _PUNCTUATION
        ]
        parts = _split_words_and_punctuation(pa.array(words)).to_pylist()
        return np.array_equal(
            self._encode_strings(words)[0], self._encode_strings(parts)[0]
        )

    def _encode_words(self, texts: pa.Array) -> FlatIds:
        words, word_offsets = arrays.split_words(texts)
        codes, distinct_words = arrays.factorize(words)
        if self._by_stem:
            part_codes, parts = arrays.factorize(
                _split_words_and_punctuation(distinct_words)
            )
            ids_by_part = self._cache.look_up(parts).take(part_codes)
            ids_by_word = arrays.as_lists(
                ids_by_part.values, ids_by_part.offsets.to_numpy()[::2]
            )
        else:
            ids_by_word = self._cache.look_up(distinct_words)
        encoded = ids_by_word.take(codes)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            word_offsets
        ].astype(np.int64)


class _WordCache:
    """Caches token ids by word in flat arrays with a sorted hash index. A dict would use three times the memory."""

    def __init__(self, encode_strings: EncodeStrings, capacity: int):
        self._encode_strings = encode_strings
        self._capacity = capacity
        self._words = pa.array([""])
        self._ids = np.empty(0, np.int32)
        self._offsets = np.zeros(2, np.int32)
        self._hashes = np.array([np.iinfo(np.uint64).max])
        self._entries = np.zeros(1, np.int32)

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct ``words``, encoding and caching any without an exact match in the cache."""
        if len(self._words) > self._capacity:
            self._forget_after(3 * self._capacity // 4 + 1)
        data, bounds = arrays.flat_bytes(words)
        hashes = arrays.hash_spans(data, bounds[:-1], np.diff(bounds))
        order = np.argsort(hashes)
        entries = np.empty(len(words), np.int32)
        positions = np.searchsorted(self._hashes, hashes[order])
        entries[order] = self._entries[positions]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )[order]

        miss_indices = order[is_miss]
        positions = positions[is_miss]
        entries[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        ids, offsets = self._encode_strings(
            arrays.as_object_array(words.take(miss_indices))
        )
        self._hashes = np.insert(self._hashes, positions, hashes[miss_indices])
        self._entries = np.insert(self._entries, positions, entries[miss_indices])
        self._words = pa.concat_arrays(
            [self._words, words.take(miss_indices).cast(pa.string())]
        )
        self._offsets = np.concatenate(
            (self._offsets, len(self._ids) + offsets[1:]), dtype=np.int32
        )
        self._ids = np.concatenate((self._ids, ids), dtype=np.int32)
        return arrays.as_lists(self._ids, self._offsets).take(entries)

    def _forget_after(self, count: int) -> None:
        """Evict all but the first ``count`` entries. Words seen earliest tend to be the most frequent."""
        self._words, self._offsets = self._words[:count], self._offsets[: count + 1]
        self._ids, keep_mask = self._ids[: self._offsets[-1]], self._entries < count
        self._hashes, self._entries = self._hashes[keep_mask], self._entries[keep_mask]


def _split_words_and_punctuation(words: pa.Array) -> pa.Array:
    """Return two strings per word: (lowercased letters, punctuation) for plain words, otherwise (word, "")."""
    is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
    stems = pc.if_else(
        is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
    )
    punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
    return pa.concat_arrays([stems, punctuation]).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )
