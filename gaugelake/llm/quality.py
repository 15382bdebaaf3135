"""Quality filtering with count-based heuristics and a hashed n-gram likelihood ratio (after Xie et al., 2023).

Two multinomials are fitted over hashed unigrams and bigrams, one on trusted documents and one on
the full raw corpus. A document's score is the mean log ratio of its n-grams: near zero for text that
resembles the trusted target, and strongly negative for text common in the corpus but absent from the target.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm import arrays
from gaugelake.llm.corpus import (
    Columns,
    limit_batch_bytes,
    broadcast_if_small,
    select_id_and_text,
    map_batches,
    map_texts,
    unwrap_rows,
    wrap_rows,
)
from gaugelake.operators.relational import join_aggregate
from gaugelake.sources.scratch import ScratchTable

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Use few buckets so that a cluster of near-duplicates has little effect on the counts of its own n-grams.
BUCKET_BITS = 13
PRIOR_COUNT = 16.0
THRESHOLD = -0.25

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)
# Log ratios and weights are summed as integers, so that a score doesn't depend on how rows are batched.
_FIXED_POINT_SCALE = 1 << 20
_IS_SPACE = arrays.byte_lookup_table(arrays.ASCII_SPACES)
_IS_SYMBOL = arrays.byte_lookup_table(b"#*$%&|<>")
_STARTS_WORD_CHARACTER = ~_IS_SPACE & (np.arange(256) & 0xC0 != 0x80)
# 0 for whitespace, 1 for alphanumeric and non-ASCII bytes, 2 for punctuation.
_TOKEN_KIND = (
    np.array(
        [1 if byte > 127 or chr(byte).isalnum() else 2 for byte in range(256)], np.uint8
    )
    * ~_IS_SPACE
)


@dataclass(frozen=True)
class QualityModel:
    """Fixed-point log ratios per n-gram bucket, and the minimum score required to keep a document."""

    log_ratios: np.ndarray
    threshold: float = THRESHOLD

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log ratio per n-gram, or 0 if it has no n-grams."""
        buckets, offsets = _ngram_buckets(texts, len(self.log_ratios))
        return (
            arrays.sums(self.log_ratios[buckets], offsets)
            / np.maximum(np.diff(offsets), 1)
            / _FIXED_POINT_SCALE
        )

    def verdicts(self, texts: pa.Array) -> Columns:
        """Compute the ``score_quality`` columns for a batch of texts."""
        data, offsets = arrays.flat_bytes(texts)
        words, word_offsets = arrays.split_words(texts)
        n_words = np.diff(word_offsets)
        n_repeat_words = _count_repeated_words(words, word_offsets)
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        scores = self.scores(texts)
        char_counts = (
            arrays.sums(table.take(data), offsets)
            for table in (_STARTS_WORD_CHARACTER, _IS_SYMBOL)
        )
        keep_mask = ~base_failed & (scores >= self.threshold)
        return (
            n_words,
            *char_counts,
            _count_duplicate_lines(texts),
            n_repeat_words,
            base_failed,
            keep_mask,
            scores,
        )


def fit_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    threshold: float = THRESHOLD,
    bucket_bits: int = BUCKET_BITS,
    prior_count: float = PRIOR_COUNT,
) -> QualityModel:
    """Fit a model from the n-gram counts of all ``docs`` and of those whose ``doc_id`` is in ``trusted_ids``.

    Exact duplicates share a total weight of one, so that a good text isn't rejected for being frequent.

    Both multinomials are smoothed with the same proportion of a uniform prior, equal to ``prior_count`` n-grams per
    target bucket. Rare n-grams therefore have little effect, and with no trusted documents every log ratio is zero.
    The default ``threshold`` rejects a text whose n-grams are on average 22% less likely in the target.
    """
    num_buckets = 1 << bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(2 * num_buckets, np.int64)
        for batch in limit_batch_bytes(batches):
            buckets, offsets = _ngram_buckets(batch["text"], num_buckets)
            is_trusted = batch["trusted"].is_valid().to_numpy(zero_copy_only=False)
            weights = np.repeat(
                np.ceil(_FIXED_POINT_SCALE / batch["copies"].fill_null(1).to_numpy()),
                np.diff(offsets),
            )
            count_idx = buckets + np.repeat(num_buckets * is_trusted, np.diff(offsets))
            counts += np.bincount(count_idx, weights, 2 * num_buckets).astype(np.int64)
        raw_counts = counts[:num_buckets] + counts[num_buckets:]
        target_counts = counts[num_buckets:]
        bucket_ids = np.flatnonzero(raw_counts)
        yield bucket_ids, raw_counts[bucket_ids], target_counts[bucket_ids]

    texts = select_id_and_text(docs).withColumn("hash", F.xxhash64("text"))
    with ScratchTable(
        _find_trusted_or_duplicate_rows(texts, trusted_ids),
        "row-weights",
        rows=F.count("*"),
    ) as staged:
        annotations = broadcast_if_small(staged.rows, 32 * staged.measures["rows"])
        joined = texts.withColumn("row_key", _row_key()).join(
            annotations, "row_key", "left"
        )
        counts = map_batches(
            joined.select("text", "copies", "trusted"),
            count_ngrams,
            "bucket int, raw long, target long",
        )
        # Decimal sums avoid overflow on a huge corpus and don't depend on summation order.
        totals = (
            F.sum(F.col(name).cast("decimal(20)")).cast("double")
            for name in ("raw", "target")
        )
        bucket_ids, *weights = (
            column.to_numpy()
            for column in counts.groupBy("bucket").agg(*totals).toArrow().columns
        )
    raw_counts, target_counts = np.array(weights) / _FIXED_POINT_SCALE
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(num_buckets, np.int32)
    log_ratios[bucket_ids] = np.rint(
        _FIXED_POINT_SCALE
        * np.log((target_counts + prior_count) / (expected + prior_count))
    )
    return QualityModel(log_ratios, threshold)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every row, regardless of its id. Words are split on ASCII whitespace; a null text has none.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: fewer than 20 words, or more than 30% repeated words.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is greater than or equal to the model's threshold.
    """
    return map_texts(docs, model.verdicts, _QUALITY_SCHEMA)


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` marks as ``kept``, without a shuffle."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            *_, keep_mask, _ = model.verdicts(batch["text"])
            yield batch.filter(keep_mask)

    wrapped = wrap_rows(docs)
    return unwrap_rows(wrapped.mapInArrow(filter_batches, wrapped.schema))


def _row_key() -> Column:
    """Build a join key for rows that may differ in weight or trust. Unlike the text hash, duplicates don't skew it."""
    return F.xxhash64("doc_id", "hash")


def _find_trusted_or_duplicate_rows(
    texts: DataFrame, trusted_ids: DataFrame
) -> DataFrame:
    """Return ``row_key``, ``copies`` and ``trusted`` for rows that are trusted or have duplicate text."""
    hashes = texts.select("doc_id", "hash")
    duplicate_counts = (
        hashes.groupBy("hash")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    trusted = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    joined = join_aggregate(
        join_aggregate(hashes, duplicate_counts, "hash", "left"),
        trusted,
        "doc_id",
        "left",
    )
    trusted_or_duplicate = joined.filter(F.isnotnull("copies") | F.col("trusted"))
    return trusted_or_duplicate.select(
        _row_key().alias("row_key"), "copies", "trusted"
    ).distinct()


def _ngram_buckets(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's unigrams and bigrams into buckets. A token is a run of word characters or of punctuation."""
    data, offsets = arrays.flat_bytes(texts)
    kinds = _TOKEN_KIND.take(data)
    is_run_start = arrays.changes(kinds)
    is_run_start[offsets[offsets < len(data)]] = True
    starts, lengths = arrays.runs(is_run_start)
    is_token = kinds[starts] > 0
    starts = starts[is_token]
    lengths = lengths[is_token]

    token_hashes = arrays.hash_spans(data, starts, lengths)
    token_offsets = np.searchsorted(starts, offsets)
    prev_hashes = np.roll(token_hashes, 1)
    prev_hashes[token_offsets[token_offsets < len(token_hashes)]] = 0
    ngram_hashes = np.column_stack(
        (token_hashes, arrays.mix64(prev_hashes * np.uint64(3) + token_hashes))
    ).ravel()
    return ngram_hashes.view(np.int64) & (num_buckets - 1), 2 * token_offsets


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    codes, unique_lines = arrays.factorize(lines.flatten())
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(unique_lines)).to_numpy() > 0
    )[codes]
    keys = np.sort(
        (arrays.parent_indices(arrays.list_lengths(lines)) << 32 | codes)[is_nonblank]
    )
    return np.bincount(keys[~arrays.changes(keys)] >> 32, minlength=len(texts))


def _count_repeated_words(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Count exactly by prefix doubling: an n-gram repeats only if both halves do, and their ranks form its key."""
    text_idx = arrays.parent_indices(np.diff(offsets))
    starts = np.arange(len(words))
    remaining_words = offsets[1:][text_idx] - starts
    keys = text_idx << 32 | arrays.factorize(words)[0]
    width = 1
    while True:
        _, new_ranks, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[new_ranks] > 1
        starts = starts[is_repeated]
        ranks = np.full(len(words), -1)
        ranks[starts] = new_ranks[is_repeated]
        if width == REPEAT_WINDOW:
            break
        step = min(width, REPEAT_WINDOW - width)
        starts = starts[remaining_words[starts] >= width + step]
        starts = starts[ranks[starts + step] >= 0]
        keys = ranks[starts] << 32 | ranks[starts + step]
        width = width + step
    is_covered = np.zeros(len(words), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[starts + shift] = True
    return arrays.sums(is_covered, offsets)
