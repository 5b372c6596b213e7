"""Score document quality with regularized quadratic discriminant analysis.

Each class is modeled as a Gaussian over features derived only from the text. Its covariance is
shrunk towards the pooled covariance and the overall variances, so it stays invertible with few
examples or constant features. See Friedman, "Regularized Discriminant Analysis" (1989).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop

from sectorcast.llm import ragged
from sectorcast.llm.corpus import is_held_out, read_corpus, select_texts
from sectorcast.llm.words import PhraseHasher, Words
from sectorcast.sources.scratch import materialize

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&|<>",
    "marks": string.punctuation.encode(),
}
FEATURES = [
    *_CHARACTER_CLASSES,
    "length",
    "word_length",
    "line_length",
    "variety",
    "top_word",
    "echo",
]

# Smooth ratios with a pseudocount of typical words to reduce noise for short texts.
_PRIOR_WORDS = 10
_PRIOR_WORD_LENGTH = 5
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class DiscriminantModel:
    """Parameters for labels 0 and 1: the mean, the inverse Cholesky factor of the covariance, and
    ``log(prior / det(factor))``. They are computed once and serialized with the task closure.
    """

    means: np.ndarray
    whitening: np.ndarray
    offsets: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        log_joint_0, log_joint_1 = (
            offset - 0.5 * np.square((features - mean) @ whitening.T).sum(1)
            for mean, whitening, offset in zip(self.means, self.whitening, self.offsets)
        )
        return np.exp(-np.logaddexp(0, log_joint_0 - log_joint_1))


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``FEATURES``, treating null text as empty."""
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return select_texts(docs).mapInArrow(_feature_task, schema)


def fit_discriminant(
    examples: DataFrame, pooling: float = 0.3, shrinkage: float = 0.01
) -> DiscriminantModel:
    """Fit the model on the ``FEATURES`` of all rows whose ``label`` is 0 or 1.

    ``pooling`` weights the pooled covariance, and ``shrinkage`` weights the overall variances. If
    either class has no examples, the model always predicts the smoothed prior of label 1.
    """
    n_features = len(FEATURES)
    feature_pairs = list(combinations_with_replacement(FEATURES, 2))
    by_label = examples.filter(col("label").isin(0, 1)).groupBy("label")
    moments = by_label.agg(
        F.count("*"),
        array(*map(avg, FEATURES)),
        array(*(covar_pop(*p) for p in feature_pairs)),
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    class_covs = np.zeros((2, n_features, n_features))
    upper_indices = np.triu_indices(n_features)
    for label, count, mean, covariances in moments.collect():
        counts[label], means[label] = count, mean
        class_covs[label][upper_indices] = class_covs[label].T[upper_indices] = (
            covariances
        )
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return DiscriminantModel(means, np.zeros_like(class_covs), log_priors)

    class_weights = counts / counts.sum()
    pooled_cov = np.tensordot(class_weights, class_covs, 1)
    overall_variances = np.diag(pooled_cov) + class_weights.prod() * np.square(
        means[1] - means[0]
    )
    blended_covs = (1 - pooling) * class_covs + pooling * pooled_cov
    cholesky_factors = np.linalg.cholesky(
        (1 - shrinkage) * blended_covs
        + np.diag(shrinkage * overall_variances + _MIN_VARIANCE)
    )
    half_log_dets = np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(1)
    return DiscriminantModel(
        means, np.linalg.inv(cholesky_factors), log_priors - half_log_dets
    )


def apply_discriminant(features: DataFrame, model: DiscriminantModel) -> DataFrame:
    """Return each row's ``doc_id`` and predicted ``score``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probability(
                np.column_stack([batch[name] for name in FEATURES])
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return features.mapInArrow(score_batches, "doc_id long, score double")


def score_quality(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and assign every row a ``score`` from 0 to 1.

    Texts are never truncated, and null text is treated as empty. Null labels and labels with a null
    or unmatched id are ignored, and the rest are deduplicated. Identical texts get identical scores,
    duplicate rows are preserved, and without labels every score is 0.5.
    """
    features = materialize(extract_document_features(docs))
    distinct_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).distinct()
    return apply_discriminant(
        features, fit_discriminant(features.join(distinct_labels, "doc_id"), **options)
    )


def run_quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7, **options: float
) -> DataFrame:
    """Train the classifier with one of four label folds held out, then score every document."""
    held_out = is_held_out(folds=4)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    return score_quality(read_corpus(spark, data_dir), labels, **options).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def _feature_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in ragged.iter_chunks(batches):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], **_compute_features(chunk["text"])}
        )


def _compute_features(texts: pa.Array) -> dict[str, np.ndarray]:
    n_docs = len(texts)
    data, offsets = ragged.from_binary(texts)
    doc_byte_keys = ragged.parent_indices(np.diff(offsets)) * 256 + data
    byte_counts = np.bincount(doc_byte_keys, minlength=256 * n_docs).reshape(
        n_docs, 256
    )
    # Every UTF-8 character has exactly one byte outside the continuation range 0x80-0xBF.
    n_visible_chars = byte_counts[:, 0x21:0x80].sum(1) + byte_counts[:, 0xC0:].sum(1)
    n_chars = n_visible_chars + _PRIOR_WORDS * _PRIOR_WORD_LENGTH

    words = Words(texts)
    n_words = words.counts + _PRIOR_WORDS
    doc_indices = ragged.parent_indices(words.counts)
    word_ids = words.dictionary()[1]
    doc_word_keys, term_counts = np.unique(
        doc_indices << 32 | word_ids, return_counts=True
    )
    n_distinct = np.bincount(doc_word_keys >> 32, minlength=n_docs) + _PRIOR_WORDS
    max_term_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(max_term_counts, doc_word_keys >> 32, term_counts)
    shingle_docs, starts, lengths = words.shingles(3)
    shingle_hashes = (PhraseHasher(words)(starts, lengths) >> np.uint64(33)).astype(
        np.int64
    )
    n_distinct_shingles = np.bincount(
        ragged.distinct_pairs(shingle_docs, shingle_hashes)[0], minlength=n_docs
    )

    char_features = {
        name: np.sqrt(byte_counts[:, list(class_bytes)].sum(1) / n_chars)
        for name, class_bytes in _CHARACTER_CLASSES.items()
    }
    return char_features | {
        "length": np.log(n_words),
        "word_length": np.log(n_chars / n_words),
        "line_length": np.log(n_words / (byte_counts[:, ord("\n")] + 1)),
        "variety": np.log(n_distinct) / np.log(n_words),
        "top_word": np.sqrt(max_term_counts / n_words),
        "echo": (np.bincount(shingle_docs, minlength=n_docs) - n_distinct_shingles)
        / n_words,
    }
