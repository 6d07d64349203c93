"""Toxicity classifier trained on confirmed toxic documents and an unlabelled corpus.

Moderators label toxic documents but rarely clean ones. Non-negative positive-unlabelled (nnPU)
learning (Kiryo et al., 2017) needs no negative examples: given the toxic fraction, the class
*prior*, it estimates the loss on clean text as the corpus loss minus the toxic contribution.

Features are hashed words and word prefixes. Spark counts them over the whole corpus to select the
*markers*, the features that are much more frequent in toxic documents. NumPy then fits their
weights on a bounded sample, and Spark scores every document.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    enumerate_runs,
    sizes_to_offsets,
    run_bounds,
    iter_slices,
    text_or_empty,
    with_columns,
)
from tillhouse.llm.words import hash_strings, split_words

_FEATURE_BITS = 22
# Word prefixes of these lengths serve as language-independent stems.
_STEM_LENGTHS = (4, 5)


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training."""

    max_positives: int = 20_000
    max_unlabelled: int = 60_000
    max_markers: int = 4096
    # Minimum log-likelihood ratio for a marker's overrepresentation in toxic documents.
    min_evidence: float = 6.0
    # Minimum increase in P(toxic) from a single marker, as a fraction of (1 - prior).
    min_gain: float = 0.1
    steps: int = 300
    learning_rate: float = 0.1
    weight_decay: float = 5e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over sorted ``markers``.

    Weights are non-negative, so padding a text cannot lower its score.
    """

    markers: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1, based only on the full ``text``.

        Null or empty text gets the model's minimum score.
        """

        def compute_scores(texts: pa.Array) -> Columns:
            row_idx, marker_idx = _markers_in(texts, self.markers)
            return [
                _sigmoid(
                    np.bincount(row_idx, self.weights[marker_idx], len(texts))
                    + self.bias
                )
            ]

        return with_columns(docs, text_or_empty("text"), compute_scores, "score double")


def train(
    docs: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on ``docs``, using those with a ``doc_id`` in ``confirmed_toxic`` as positives.

    All of ``docs`` count as unlabelled, and ``prior`` is their toxic fraction. Sampling is
    hash-based, so the model does not depend on partitioning. Null and duplicate ids in
    ``confirmed_toxic`` are ignored. If there are no positives, every score equals the prior.
    """
    positive_ids = confirmed_toxic.select("doc_id").dropna().distinct()
    # The limit caps the size of the broadcast.
    positive_ids = positive_ids.orderBy(xxhash64("doc_id")).limit(config.max_positives)
    corpus = docs.select("doc_id", text_or_empty("text").alias("text"))
    corpus = corpus.join(
        broadcast(positive_ids.withColumn("positive", lit(True))), "doc_id", "left"
    )
    num_docs, num_positives = corpus.agg(count("*"), count("positive")).first()
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    if not num_positives:
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), np.log(prior / (1 - prior))
        )

    corpus = corpus.fillna({"positive": False})
    markers = _find_markers(corpus, num_positives / num_docs, prior, config)
    examples = _sample_training_examples(
        corpus, markers, config.max_unlabelled / num_docs, config
    )
    *weights, bias = fit(examples, len(markers), prior, config)
    return ToxicityModel(markers, np.array(weights), bias)


def fit(
    examples: pa.Table, num_markers: int, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam. Return the weights followed by the bias.

    Each row of ``examples`` holds a set of ``markers`` and its ``positive`` and ``unlabelled``
    document counts. The first half of training uses the logistic loss. The second half uses the
    sigmoid loss, which is bounded and therefore robust to mislabelled positives.
    """
    row_idx = enumerate_runs(pc.list_value_length(examples["markers"]).to_numpy())[0]
    marker_idx = pc.list_flatten(examples["markers"]).to_numpy()
    positive_counts, unlabelled_counts = (
        examples[name].to_numpy() for name in ("positive", "unlabelled")
    )
    toxic_weight = prior * positive_counts / max(positive_counts.sum(), 1)
    clean_weight = unlabelled_counts / max(unlabelled_counts.sum(), 1) - toxic_weight

    params, moment1, moment2 = np.zeros((3, num_markers + 1))
    params[-1] = np.log(prior / (1 - prior))
    for step in range(1, config.steps + 1):
        logits = np.bincount(row_idx, params[marker_idx], len(examples)) + params[-1]
        score = _sigmoid(logits)
        if 2 * step <= config.steps:
            clean_loss = np.logaddexp(0, logits)
            clean_grad = score
            toxic_grad = score - 1
        else:
            clean_loss = score
            clean_grad = score * (1 - score)
            toxic_grad = score * (score - 1)
        # A negative risk on clean text can only mean overfitting, so take a gradient ascent step.
        is_overfitting = clean_weight @ clean_loss < 0
        logit_grad = clean_weight * clean_grad
        logit_grad = (
            -logit_grad if is_overfitting else logit_grad + toxic_weight * toxic_grad
        )

        gradient = (
            np.bincount(marker_idx, logit_grad[row_idx], num_markers)
            + config.weight_decay * params[:-1]
        )
        gradient = np.append(gradient, logit_grad.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        scale = np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
        params -= config.learning_rate * moment1 / (1 - 0.9**step) / scale
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _find_markers(
    corpus: DataFrame, positive_fraction: float, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Select the top features by log-likelihood ratio, using corpus-wide document frequencies."""

    def count_features(batches: Batches) -> Iterator[Columns]:
        doc_freq, toxic_doc_freq = np.zeros((2, 1 << _FEATURE_BITS), np.int32)
        for batch in iter_slices(batches, "text"):
            row_idx, feature_ids = _extract_features(batch["text"])
            np.add.at(doc_freq, feature_ids, np.int32(1))
            np.add.at(
                toxic_doc_freq,
                feature_ids[np.asarray(batch["positive"])[row_idx]],
                np.int32(1),
            )
        seen_ids = np.flatnonzero(doc_freq)
        yield seen_ids, doc_freq[seen_ids], toxic_doc_freq[seen_ids]

    counts = map_batches(
        corpus, count_features, "feature int, holders int, toxic_holders int"
    )
    observed = F.sum("toxic_holders")
    expected = F.sum("holders") * positive_fraction
    exceeds_min_gain = observed * prior > expected * (
        prior + config.min_gain * (1 - prior)
    )
    log_likelihood_ratio = when(
        exceeds_min_gain, observed * log(observed / expected) - observed + expected
    )
    top_features = (
        counts.groupBy("feature")
        .agg(log_likelihood_ratio.alias("evidence"))
        .filter(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "feature")
        .limit(config.max_markers)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _sample_training_examples(
    corpus: DataFrame, markers: np.ndarray, fraction: float, config: TrainingConfig
) -> pa.Table:
    """Count the positives and a sampled ``fraction`` of all documents, grouped by marker set."""

    def extract_markers(texts: pa.Array) -> Columns:
        row_idx, marker_idx = _markers_in(texts, markers)
        offsets = sizes_to_offsets(np.bincount(row_idx, minlength=len(texts)))
        return [pa.ListArray.from_arrays(offsets, marker_idx)]

    is_sampled = pmod(xxhash64("text", "doc_id"), lit(1 << 48)) < fraction * (1 << 48)
    sample = corpus.withColumn("unlabelled", is_sampled).filter(
        "positive OR unlabelled"
    )
    counts = (count_if(name).alias(name) for name in ("positive", "unlabelled"))
    return (
        with_columns(sample, col("text"), extract_markers, "markers array<int>")
        .groupBy("markers")
        .agg(*counts)
        .orderBy(xxhash64("markers"))
        .limit(config.max_positives + config.max_unlabelled)
        .toArrow()
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature id) pairs in ``texts``."""
    row_idx, word_ids, vocab_features = _word_features(texts)
    return _distinct_pairs(row_idx[:, None], vocab_features.take(word_ids, axis=0))


def _markers_in(texts: pa.Array, markers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, marker index) pairs for ``markers`` found in ``texts``."""
    row_idx, word_ids, vocab_features = _word_features(texts)
    token_idx, form_idx = np.nonzero(
        np.isin(vocab_features, markers).take(word_ids, axis=0)
    )
    return _distinct_pairs(
        row_idx[token_idx],
        markers.searchsorted(vocab_features[word_ids[token_idx], form_idx]),
    )


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's row index and vocabulary id, and the word and stem features per id."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    normalized = pc.utf8_lower(pc.ascii_trim(encoded.dictionary, string.punctuation))
    stem_hashes = [
        hash_strings(pc.utf8_slice_codeunits(normalized, 0, length))
        for length in _STEM_LENGTHS
    ]
    vocab_features = np.stack([~hash_strings(normalized), *stem_hashes], axis=1) >> (
        64 - _FEATURE_BITS
    )
    row_idx = enumerate_runs(np.diff(words.offsets.to_numpy()))[0]
    return row_idx, encoded.indices.to_numpy(), vocab_features.astype(np.int64)


def _distinct_pairs(
    row_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(row_idx << _FEATURE_BITS | values, axis=None)
    return np.divmod(pairs[run_bounds(pairs)[:-1]], 1 << _FEATURE_BITS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
