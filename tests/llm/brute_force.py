"""Brute-force reference implementations of the operators."""

import re
from collections import Counter

import numpy as np
import xxhash
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def remove_repeated_spans(
    texts: dict[int, str], window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Remove spans seen in earlier documents, and return each document's removed spans and remaining bytes."""
    seen_windows, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        windows, duplicate_mask = [
            data[i : i + window_size] for i in range(len(data) - window_size + 1)
        ], bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        seen_windows.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def fingerprint(text: str, shingle_size: int = 3) -> int:
    words = WORD.findall(text.encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        stack = [] if root in components else [root]
        components.setdefault(root, root)
        while stack:
            current = fingerprints[stack.pop()]
            neighbors = [
                node
                for node, other in fingerprints.items()
                if node not in components and (current ^ other).bit_count() <= radius
            ]
            components |= dict.fromkeys(neighbors, root)
            stack += neighbors
    return components


def compute_quality_counts(text: str) -> tuple[int, int, int, int, int, bool]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    is_low_quality = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        is_low_quality,
    )


def tokenize_texts(
    texts: dict[int, str], tokenizer_path: str, eos_token_id: int
) -> dict[int, np.ndarray]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, eos_token_id], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


def pieces(
    texts: dict[int, str], tokenizer_path: str, capacity: int
) -> list[tuple[int, int, int, int, bytes]]:
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            ids[start : start + capacity].tobytes(),
        )
        for doc_id, ids in tokenize_texts(texts, tokenizer_path, 1).items()
        for start in range(0, len(ids), capacity)
    ]
