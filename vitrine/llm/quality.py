"""A text quality classifier: a support vector machine on Naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and Bigrams" (2012). A text is represented by hashed n-gram indicators. Each is
scaled by its log-count ratio between high- and low-quality texts, and a linear hinge-loss model is fitted to the
result.

The n-grams come from three feature groups, normalized separately so they carry equal weight at any text length:

- lowercased words;
- character shapes, where a run of letters or digits collapses to one symbol and punctuation is preserved;
- repetition flags, which indicate whether each word repeats one of the few preceding words.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vitrine.llm.corpus import map_text_bytes
from vitrine.llm.hashing import (
    distinct,
    mark_run_starts,
    top_bits,
    window_hashes,
    word_hashes,
)
from vitrine.llm.svm import (
    SampleLimits,
    SparseVector,
    margin_to_confidence,
    fit_linear_svm,
    sample_labelled_texts,
)

ACCEPT_THRESHOLD = 0.5

_FEATURE_HASH_BITS = 18
_NUM_FEATURE_GROUPS = 3
_NUM_FEATURES = _NUM_FEATURE_GROUPS << _FEATURE_HASH_BITS
_REPEAT_DISTANCE = 4

_BYTE_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class QualityModel:
    """An NBSVM model with log-count ``ratios`` and fitted ``weights``. It takes 6 MB, regardless of corpus size."""

    ratios: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        smoothing: float = 1.0,
    ) -> "QualityModel":
        """Train on a sample, bounded by ``limits``, of the documents whose ``labels.quality`` is 1 (good) or 0.

        Unless the sample contains both classes, every text gets the same score: 0.5 if the sample is empty, and
        otherwise a score that predicts the only class present.
        """
        valid_labels = labels.filter(col("quality").isin(0, 1)).select(
            "doc_id", col("quality").alias("label")
        )
        texts, sample_labels = sample_labelled_texts(docs, valid_labels, limits)
        ngram_indexes = [extract_ngram_indexes(text) for text in texts]

        counts = np.full((2, _NUM_FEATURES), smoothing, np.float32)
        for indexes, label in zip(ngram_indexes, sample_labels):
            counts[int(label), indexes] += 1
        negative_probs, positive_probs = counts / counts.sum(axis=1, keepdims=True)
        ratios = np.log(positive_probs / negative_probs) * (
            len(set(sample_labels)) == 2
        )

        examples = [_build_feature_vector(indexes, ratios) for indexes in ngram_indexes]
        return cls(
            ratios,
            fit_linear_svm(
                examples, [label == 1 for label in sample_labels], _NUM_FEATURES
            ),
        )

    def score_text(self, text: bytes) -> float:
        return float(
            margin_to_confidence(
                _build_feature_vector(extract_ngram_indexes(text), self.ratios).margin(
                    self.weights
                )
            )
        )

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and ``predicted`` (1 if the score is at least 0.5) per row.

        Scores use the full text and no other column, so identical texts get the same score. A null text is scored
        as an empty one, using only the bias term. Empty input returns no rows. No shuffle is required.
        """
        scored = docs.select("doc_id", self._score().alias("score"))
        return scored.withColumn(
            "predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int")
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``scores`` predicts to be high quality, preserving all columns."""
        return docs.filter(self._score() >= ACCEPT_THRESHOLD)

    def _score(self) -> Column:
        return map_text_bytes(self.score_text, "double")


def extract_ngram_indexes(text: bytes) -> np.ndarray:
    """Return the distinct feature indexes of a text's n-grams. Each feature group has its own index range."""
    words = word_hashes(text.lower())

    shape = np.frombuffer(text.translate(_BYTE_SHAPE_TABLE), np.uint8)
    is_non_alnum = (shape != ord("a")) & (shape != ord("A")) & (shape != ord("0"))
    shape = shape[is_non_alnum | mark_run_starts(shape)]

    repeat_flags = np.zeros(len(words), np.uint8)
    for distance in range(1, _REPEAT_DISTANCE + 1):
        repeat_flags[distance:] |= words[distance:] == words[:-distance]

    feature_groups = ((words, (1, 2)), (shape, (2, 4)), (repeat_flags, (8, 16)))
    indexes = [
        top_bits(window_hashes(symbols, n), _FEATURE_HASH_BITS)
        + (group_id << _FEATURE_HASH_BITS)
        for group_id, (symbols, ngram_lengths) in enumerate(feature_groups)
        for n in ngram_lengths
    ]
    return distinct(np.concatenate(indexes))


def _build_feature_vector(indexes: np.ndarray, ratios: np.ndarray) -> SparseVector:
    values = ratios[indexes]
    group_ids = indexes >> _FEATURE_HASH_BITS
    group_norms = np.sqrt(
        np.bincount(group_ids, values**2, _NUM_FEATURE_GROUPS)
    ).astype(np.float32)
    return SparseVector(indexes, values / np.maximum(group_norms, 1)[group_ids])
