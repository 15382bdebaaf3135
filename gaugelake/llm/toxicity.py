"""Toxicity scoring with a bidirectional GRU and attention over sliding windows of each text.

Each word is represented by two vectors: its word embedding and the sum of its character n-gram embeddings,
which generalize to unseen spellings. Windows overlap by 50%, so every word appears in two windows and a phrase
split at one boundary is intact in another window. The document logit sums the contributions of the top-k
windows, so surrounding clean text does not dilute a toxic passage.
"""

import string
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm import arrays, gru
from gaugelake.llm.corpus import limit_batch_bytes, select_id_and_text, map_texts

WINDOW_WORDS = 32
TOP_K_WINDOWS = 6
NGRAM_BYTES = (4, 5, 6, 7, 8)

_STRIDE = WINDOW_WORDS // 2
_FEATURE_BITS = 22
_WINDOWS_PER_BATCH = 512
_SKETCH_NGRAM_BYTES = 20
_SKETCH_SIZE = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits, network dimensions and training hyperparameters.

    The sample is limited to ``sample_rows`` documents (half of them toxic, if available) and ``sample_bytes`` of
    untruncated text. Texts larger than ``longest_text_bytes`` are skipped.

    The vocabulary contains the ``common_features`` most frequent words and n-grams, plus up to ``telling_features``
    discriminative features with a G statistic of at least ``min_g`` and a toxic-to-clean log rate ratio of at least
    ``min_leaning``. All other features are out of vocabulary. Each text contributes at most ``spellings_per_text``
    distinct words to a feature's count.

    Some features are selected by chance, and their contributions would accumulate in long clean texts. To counter
    this, ``shrinkage`` applies L2 regularization to the embeddings active in each step, and every batch includes
    one long negative example built by concatenating ``joined_per_step`` clean texts.
    """

    sample_rows: int = 6_000
    sample_bytes: int = 24 << 20
    longest_text_bytes: int = 128 << 10
    common_features: int = 16
    telling_features: int = 8_000
    spellings_per_text: int = 8
    min_g: float = 24.0
    min_leaning: float = 3.0
    embedding_size: int = 4
    hidden_size: int = 8
    steps: int = 250
    documents_per_step: int = 24
    joined_per_step: int = 24
    rate: float = 0.02
    shrinkage: float = 1e-4
    seed: int = 0


class _WordFeatures(NamedTuple):
    """Dictionary-encoded texts and the hashed features of their distinct words.

    ``offsets`` delimits each text in ``codes``. ``holders`` and ``features`` are parallel arrays of word codes and
    feature ids. Whole-word feature ids are even and character n-gram ids are odd. The last code, ``blank``, is padding.
    """

    codes: np.ndarray
    offsets: np.ndarray
    blank: int
    holders: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, defined by its feature vocabulary and network weights."""

    vocabulary: np.ndarray
    weights: gru.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = self._known(_featurize_words(texts))
        return gru.sigmoid(
            self._document_logits(self._embed(words), *_build_windows(words))[0]
        )

    def loss_and_gradients(
        self, texts: pa.Array, is_toxic: np.ndarray
    ) -> tuple[float, gru.Weights]:
        """Compute the mean log loss and gradients for a batch. Only the top-k windows need a backward pass."""
        words = self._known(_featurize_words(texts))
        vectors, (windows, window_counts) = self._embed(words), _build_windows(words)
        document_logits, top_indices = self._document_logits(
            vectors, windows, window_counts
        )
        loss = np.logaddexp(
            0, np.where(is_toxic, -document_logits, document_logits)
        ).mean()

        errors = ((gru.sigmoid(document_logits) - is_toxic) / len(texts)).astype(
            vectors.dtype
        )
        logits, cache = gru.forward(
            self.weights, _embed_windows(vectors, windows[top_indices])
        )
        d_logits = errors[
            arrays.parent_indices(window_counts)[top_indices]
        ] * gru.sigmoid(logits)
        gradients, d_windows = gru.backward(self.weights, cache, d_logits)
        d_vectors = np.zeros_like(vectors)
        d_embeddings = np.zeros_like(self.weights["embeddings"])
        np.add.at(d_vectors, windows[top_indices], d_windows.transpose(2, 0, 1))
        np.add.at(
            d_embeddings,
            words.features,
            d_vectors.reshape(-1, d_embeddings.shape[1])[self._halves(words)],
        )
        return loss, {
            **gradients,
            "embeddings": d_embeddings,
            "prior": errors.sum(keepdims=True),
        }

    @cached_property
    def _rows(self) -> np.ndarray:
        feature_to_row = np.full(1 << _FEATURE_BITS, -1, np.int32)
        feature_to_row[self.vocabulary] = np.arange(len(self.vocabulary))
        return feature_to_row

    def _known(self, words: _WordFeatures) -> _WordFeatures:
        """Drop out-of-vocabulary features and map the rest to row indices in the embedding table."""
        rows = self._rows[words.features]
        return words._replace(
            holders=words.holders[rows >= 0], features=rows[rows >= 0]
        )

    def _halves(self, words: _WordFeatures) -> np.ndarray:
        """Return the index of the half-vector (word or n-gram) that each in-vocabulary feature is summed into."""
        return 2 * words.holders + self.vocabulary[words.features] % 2

    def _embed(self, words: _WordFeatures) -> np.ndarray:
        """Return one row per word code: the word embedding concatenated with the sum of its n-gram embeddings."""
        embeddings = self.weights["embeddings"]
        segment_ids = self._halves(words)
        columns = [
            np.bincount(segment_ids, column[words.features], 2 * words.blank + 2)
            for column in embeddings.T
        ]
        return (
            np.column_stack(columns)
            .astype(embeddings.dtype)
            .reshape(words.blank + 1, -1)
        )

    def _document_logits(
        self, vectors: np.ndarray, windows: np.ndarray, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score all windows and return each document's logit and the indices of its top-k windows."""
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        logits = np.concatenate(
            [
                gru.forward(self.weights, _embed_windows(vectors, batch))[0]
                for batch in batches
            ]
        )
        doc_indices = arrays.parent_indices(window_counts)
        top_indices = np.lexsort((-logits, doc_indices))[
            arrays.concat_ranges(0, window_counts) < TOP_K_WINDOWS
        ]
        pooled = np.bincount(
            doc_indices[top_indices],
            np.logaddexp(0, logits[top_indices]),
            len(window_counts),
        )
        return pooled + self.weights["prior"].astype(np.float64), top_indices


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the ``docs`` that have ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Text is the only model input. Null labels and ids are ignored, and conflicting labels resolve to toxic.
    If either class is absent, the model predicts the same smoothed base rate for every text.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_key = F.xxhash64("doc_id", F.lit(config.seed))
    per_class = config.sample_rows // 2
    clean, toxic = (
        matched.filter(F.col("toxic") == label).orderBy(sample_key).limit(per_class)
        for label in (0, 1)
    )
    eligible_docs = select_id_and_text(docs).filter(
        F.octet_length("text") <= config.longest_text_bytes
    )
    sampled = eligible_docs.join(F.broadcast(clean.union(toxic)), "doc_id")
    deduplicated = sampled.groupBy("text").agg(
        F.max("toxic").alias("toxic"), F.min(sample_key).alias("lot")
    )

    texts = []
    is_toxic = []
    remaining_bytes = config.sample_bytes
    for row in deduplicated.orderBy("lot", F.xxhash64("text")).toLocalIterator():
        if (
            len(texts) < config.sample_rows
            and (text_bytes := len(row.text.encode())) <= remaining_bytes
        ):
            texts.append(row.text)
            is_toxic.append(row.toxic == 1)
            remaining_bytes -= text_bytes
    return train(pa.array(texts, pa.string()), np.array(is_toxic, bool), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1], and ``predicted`` (1 if the score is at least 0.5).

    Every row is scored over all its windows, regardless of its id. A text without words gets the model's prior.
    """
    scored = map_texts(docs, lambda texts: [model.scores(texts)], "score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Jointly train the embeddings and network on document-level labels, minimizing log loss with Adam."""
    keep_mask = _near_dedup_mask(texts, is_toxic)
    texts = texts.filter(keep_mask)
    is_toxic = is_toxic[keep_mask]
    rng = np.random.default_rng(config.seed)
    weights = gru.init_weights(2 * config.embedding_size, config.hidden_size, rng)
    if is_toxic.all() or not is_toxic.any():
        weights["embeddings"] = np.zeros((0, config.embedding_size), np.float32)
        weights["readout_bias"][:] = -np.inf
        weights["prior"] = np.log([(is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1)])
        return ToxicityModel(np.empty(0, np.int64), weights)

    vocabulary, log_ratios = _choose_vocabulary(texts, is_toxic, config)
    # Initialize one embedding dimension from the toxic-to-clean log ratios so training needs far fewer steps.
    weights["embeddings"] = rng.normal(
        0, 0.02, (len(vocabulary), config.embedding_size)
    ).astype(np.float32)
    weights["embeddings"][:, 0] += log_ratios / 8
    weights["prior"] = np.full(1, -5, np.float32)
    model = ToxicityModel(vocabulary, weights)
    optimizer = gru.Adam(weights)

    toxic_indices = np.flatnonzero(is_toxic)
    clean_indices = np.flatnonzero(~is_toxic)
    num_toxic = config.documents_per_step // 3
    for step in range(config.steps):
        batch_indices = np.concatenate(
            (
                rng.choice(toxic_indices, num_toxic),
                rng.choice(clean_indices, 2 * num_toxic),
            )
        )
        long_text = " ".join(
            texts.take(rng.choice(clean_indices, config.joined_per_step)).to_pylist()
        )
        batch = pa.concat_arrays(
            [texts.take(batch_indices), pa.array([long_text], texts.type)]
        )
        _, gradients = model.loss_and_gradients(
            batch, np.append(is_toxic[batch_indices], False)
        )
        is_active = gradients["embeddings"].any(axis=1, keepdims=True)
        gradients["embeddings"] += config.shrinkage * is_active * weights["embeddings"]
        optimizer.step(gradients, config.rate * min(1, 2 * (1 - step / config.steps)))
    return ToxicityModel(vocabulary, weights)


def _near_dedup_mask(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask that drops near-duplicates of earlier texts with the same label, using bottom-k n-gram sketches.

    Many variants of one toxic text would otherwise make all of its rare words look discriminative.
    """
    (data, offsets), seen_hashes, keep_mask = (
        arrays.flat_bytes(texts),
        (set(), set()),
        [],
    )
    for start, end, label in zip(offsets, offsets[1:], is_toxic.tolist()):
        hashes = np.sort(arrays.hash_ngrams(data[start:end], _SKETCH_NGRAM_BYTES))
        sketch = set(hashes[arrays.changes(hashes)][:_SKETCH_SIZE].tolist())
        keep_mask.append(2 * len(sketch & seen_hashes[label]) <= len(sketch))
        seen_hashes[label].update(sketch)
    return np.array(keep_mask, bool)


def _featurize_words(texts: pa.Array) -> _WordFeatures:
    """Tokenize texts and hash each distinct word and its character n-grams.

    Words are lowercased, stripped of surrounding punctuation and padded with spaces as boundary markers.
    """
    raw_words, offsets = arrays.split_words(texts)
    raw_codes, unique_raw_words = arrays.factorize(raw_words)
    codes, words = arrays.factorize(
        pc.utf8_lower(pc.ascii_trim(unique_raw_words, string.punctuation))
    )
    data, bounds = arrays.flat_bytes(pc.binary_join_element_wise("", words, "", " "))
    byte_to_word = arrays.parent_indices(np.diff(bounds))
    bytes_left = bounds[1:][byte_to_word] - np.arange(len(data))

    word_hashes = arrays.hash_spans(data, bounds[:-1], np.diff(bounds)) >> np.uint64(
        65 - _FEATURE_BITS
    )
    word_codes = [np.arange(len(words))]
    features = [2 * word_hashes.astype(np.uint32)]
    for width in NGRAM_BYTES:
        starts = np.flatnonzero(bytes_left >= width)
        word_codes.append(byte_to_word[starts])
        features.append(
            arrays.hash_ngrams(data, width)[starts] >> np.uint32(32 - _FEATURE_BITS)
            | np.uint32(1)
        )
    return _WordFeatures(
        codes[raw_codes],
        offsets,
        len(words),
        np.concatenate(word_codes),
        np.concatenate(features),
    )


def _build_windows(words: _WordFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's word codes and each text's window count. Half a window of padding separates texts."""
    lengths = np.diff(words.offsets)
    window_counts = -(-lengths // _STRIDE) + (lengths > 0)
    window_offsets = arrays.lengths_to_offsets(window_counts)
    padded = np.full((window_offsets[-1] + 1, _STRIDE), words.blank, np.int32)
    padded.ravel()[
        arrays.concat_ranges(_STRIDE * (window_offsets[:-1] + 1), lengths)
    ] = words.codes
    return np.hstack((padded[:-1], padded[1:])), window_counts


def _embed_windows(vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(vectors.take(windows.T, axis=0).transpose(0, 2, 1))


def _choose_vocabulary(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features to embed and return them with their toxic-to-clean log rate ratios.

    Embedding every rare word would let the network overfit the training sample.
    """
    features, word_counts, total_words = _count_feature_frequencies(
        texts, is_toxic, config.spellings_per_text
    )
    class_fractions = total_words[:, None] / max(total_words.sum(), 1)
    expected = word_counts.sum(axis=0) * class_fractions
    g_stats = 2 * (
        word_counts * np.log(np.maximum(word_counts, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    clean_rate, toxic_rate = (word_counts + class_fractions) / np.maximum(
        class_fractions, 1e-9
    )
    log_ratios = np.log(np.maximum(toxic_rate, 1) / np.maximum(clean_rate, 1))

    eligible = np.flatnonzero(
        (g_stats >= config.min_g) & (log_ratios >= config.min_leaning)
    )
    discriminative = eligible[
        np.argsort(-g_stats[eligible], kind="stable")[: config.telling_features]
    ]
    selected = np.union1d(
        discriminative,
        np.argsort(-word_counts.sum(axis=0), kind="stable")[: config.common_features],
    )
    return features[selected], log_ratios[selected]


def _count_feature_frequencies(
    texts: pa.Array, is_toxic: np.ndarray, max_per_text: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features found in two or more texts, their word counts per class, and total words per class.

    Each text counts a distinct word once and contributes at most ``max_per_text`` words to a feature. This favours
    stems that occur with many suffixes in a few texts, while limiting the influence of any single text.
    """
    word_counts = np.zeros((2, 1 << _FEATURE_BITS), np.int32)
    doc_freq = np.zeros(1 << _FEATURE_BITS, np.int32)
    total_words = np.zeros(2, np.int64)
    for batch in limit_batch_bytes(
        [pa.record_batch({"text": texts, "label": is_toxic.astype(np.int64)})]
    ):
        words = _featurize_words(batch["text"])
        labels = batch["label"].to_numpy()
        order = np.argsort(words.holders, kind="stable")
        lengths = np.bincount(words.holders, minlength=words.blank)
        doc_indices, codes, _ = _count_pairs(
            arrays.parent_indices(np.diff(words.offsets)), words.codes
        )
        total_words += np.bincount(labels[doc_indices], minlength=2)
        features = words.features[
            order[
                arrays.concat_ranges(
                    arrays.lengths_to_offsets(lengths)[codes], lengths[codes]
                )
            ]
        ]
        doc_indices, features, counts = _count_pairs(
            np.repeat(doc_indices, lengths[codes]), features
        )
        capped = np.minimum(counts, max_per_text).astype(np.int32)
        np.add.at(
            word_counts.ravel(), labels[doc_indices] << _FEATURE_BITS | features, capped
        )
        np.add.at(doc_freq, features, np.int32(1))
    candidates = np.flatnonzero(doc_freq > 1)
    return candidates, word_counts[:, candidates], total_words


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left value, right value and count of each distinct pair."""
    pairs = np.sort(left << 32 | right)
    run_starts, counts = arrays.runs(arrays.changes(pairs))
    return *np.divmod(pairs[run_starts], 1 << 32), counts
