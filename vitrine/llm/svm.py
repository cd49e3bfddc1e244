"""Linear support vector machines, fitted to a bounded sample of labelled texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    length,
    shiftrightunsigned,
    xxhash64,
)

from vitrine.llm.corpus import text_bytes
from vitrine.scratch import store


class SparseVector(NamedTuple):
    """A sparse vector stored as distinct ``indexes`` and their ``values``."""

    indexes: np.ndarray
    values: np.ndarray

    def margin(self, weights: np.ndarray) -> np.ndarray:
        """Return the decision value, or one per column if ``weights`` is 2-D. The last row of ``weights`` is the bias."""
        return self.values @ weights.take(self.indexes, axis=0) + weights[-1]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and total text bytes in a training sample. Texts over 1/8 of the byte limit are excluded."""

    rows: int = 6_000
    text_bytes: int = 32 << 20


def fit_linear_svm(
    examples: Sequence[SparseVector],
    is_positive: Sequence[bool],
    num_features: int,
    cost: float = 1.0,
    tolerance: float = 0.05,
    most_passes: int = 40,
) -> np.ndarray:
    """Return the weights, bias last, that minimise ``||w||^2 / 2 + cost * sum(max(0, 1 - y * dot(w, x)))``.

    Uses the dual coordinate descent of Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM"
    (2008), and stops once no projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(num_features + 1, np.float32)
    signs = [1.0 if positive else -1.0 for positive in is_positive]
    hessian_diagonal = [
        float(example.values @ example.values) + 1 for example in examples
    ]
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(most_passes):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            gradient = signs[i] * float(examples[i].margin(weights)) - 1
            new_dual = min(max(duals[i] - gradient / hessian_diagonal[i], 0.0), cost)
            if new_dual != duals[i]:
                step, duals[i], max_gradient = (
                    (new_dual - duals[i]) * signs[i],
                    new_dual,
                    max(max_gradient, abs(gradient)),
                )
                weights[examples[i].indexes] += step * examples[i].values
                weights[-1] += step
        if max_gradient < tolerance:
            break
    return weights


def margin_to_confidence(margin: np.ndarray | float) -> np.ndarray | float:
    """Map decision values to the range 0 to 1: 0.5 on the decision boundary and 0.88 at a margin of 1."""
    return 0.5 + 0.5 * np.tanh(margin, dtype=float)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[list[bytes], list[Any]]:
    """Sample full texts and their labels by a hash of ``doc_id``, so the result is independent of partitioning.

    ``labels`` has ``doc_id`` and ``label``. Each label gets an equal share of ``limits``, or all its documents if
    it has fewer. Rows with a null id or label are dropped. Ids are deduplicated, keeping the minimum text and label.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    sizes = texts.groupBy("doc_id").agg(F.max(length("text")).alias("bytes"))
    doc_labels = labels.dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    eligible = store(
        sizes.join(doc_labels, "doc_id").filter(col("bytes") <= limits.text_bytes // 8)
    )

    # A uniform hash value times the class size approximates the row's rank within its class.
    class_counts = (
        eligible.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(limits.rows)
    )
    rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53 * col("count")
    sampled_rows = (
        eligible.join(broadcast(class_counts), "label")
        .orderBy(rank, "doc_id")
        .limit(limits.rows)
        .collect()
    )
    cumulative_bytes = accumulate(row.bytes for row in sampled_rows)
    label_by_id = {
        row.doc_id: row.label
        for row, total in zip(sampled_rows, cumulative_bytes)
        if total <= limits.text_bytes
    }

    sampled_ids = spark.createDataFrame(
        pa.table({"doc_id": pa.array(list(label_by_id), pa.int64())})
    )
    sampled_texts = (
        texts.join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    sample = sampled_texts.toArrow().sort_by("doc_id")
    return sample["text"].to_pylist(), [
        label_by_id[doc_id] for doc_id in sample["doc_id"].to_pylist()
    ]
