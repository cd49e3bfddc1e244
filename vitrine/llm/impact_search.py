"""Exact top-k inner-product search using score-at-a-time evaluation on an impact-ordered index.

Based on Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (2006). Vectors are hash-partitioned
into shards and queries into blocks, both of bounded size. Each task indexes one shard and computes exact results for
one block of queries. The per-shard results are then merged, map-side first.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from vitrine.llm.hashing import mark_run_starts
from vitrine.operators.picking import top_n_per_group

SHARD_COMPONENTS = 1 << 20
IMPACT_LEVELS = 16

# Fractions of the postings after which pruning is attempted, and the fraction of vectors that may remain as
# candidates for the scan to terminate early.
_BOUND_CHECKPOINTS = (0.55, 0.65, 0.75, 0.85, 1.0)
_RESCORE_FRACTION = 1 / 16
_ROUNDING_MARGIN = 1e-9

# A query batch uses less memory than building the index. Small batches are cheaper to run one query at a time.
_BATCH_BYTES = 8 << 20
_MIN_BATCH_SIZE = 32


def quantise_vector(vector: Column | str, scale: int = 256) -> Column:
    """Apply ``floor(scale * x)`` to each component. Null if the vector is null or has a null or non-finite component."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Self-matches by id are
    excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped, and an empty input
    gives an empty result. Shorter vectors are zero-padded. For duplicate ids, the lexicographically smallest vector
    is used. The job fails if scores could overflow 64 bits.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = _part_count(queries, shard_components)
    num_shards = max(
        _part_count(vectors, shard_components), math.ceil(parallelism / num_blocks)
    )

    def partition_and_replicate(
        rows: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        partition_id = pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
        return rows.select(
            "*", partition_id.alias(partition_col), replica_id.alias(replica_col)
        ).groupBy("shard", "block")

    cogrouped = partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(
        partition_and_replicate(vectors, "shard", num_shards, "block", num_blocks)
    )
    shard_results = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        "query_id long, vec_id long, score long",
    )
    top_k = top_n_per_group(
        shard_results, ["query_id"], [desc("score"), asc("vec_id")], k
    )
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class _ScanSchedule:
    """The order in which a query scans the segments, split into stages by the pruning checkpoints.

    ``stretches`` holds the segments of each stage, and ``shares`` the cumulative fraction of postings read after it.
    ``ceiling`` is the score upper bound for a vector not yet seen in any segment. Each segment that the vector is
    seen in adds its entry in ``gains`` to that bound.
    """

    stretches: list[np.ndarray]
    shares: np.ndarray
    ceiling: float
    gains: np.ndarray


class ImpactIndex:
    """An impact-ordered index that groups each dimension's postings into segments of similar value."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        num_vectors, width = vectors.shape
        postings = np.argsort(vectors.T, axis=1)
        values = np.take_along_axis(vectors.T, postings, axis=1)
        levels = values // (
            np.abs(values).max(axis=1, keepdims=True) // IMPACT_LEVELS + 1
        )
        starts = np.flatnonzero(
            mark_run_starts(np.repeat(np.arange(width), num_vectors), levels.ravel())
        )
        self._segments = np.split(postings.ravel(), starts[1:])
        self._lengths = np.diff(starts, append=postings.size)
        self._dimensions = starts // num_vectors
        self._first_segments = np.flatnonzero(mark_run_starts(self._dimensions))
        self._value_ranges = values.ravel()[
            np.stack([starts, starts + self._lengths - 1])
        ].astype(float)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and exact scores of the top ``k`` vectors. Ties go to the lower index."""
        candidates, _ = self.possible_members(query, k)
        return self._rescore(query, k, candidates)

    def search_all(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``search`` result for each query in order. Batched queries share one scan up to the first checkpoint."""
        # Each query needs a 16-bit accumulator per vector, plus an index, a gain and a 16-bit gain per segment.
        batch_size = max(
            _BATCH_BYTES // (2 * len(self._vectors) + 18 * len(self._segments)), 1
        )
        for batch in np.array_split(
            queries, max(math.ceil(len(queries) / batch_size), 1)
        ):
            if len(batch) >= _MIN_BATCH_SIZE and len(self._vectors) > k:
                yield from self._search_batch(batch, k)
            else:
                yield from (self.search(query, k) for query in batch)

    def possible_members(self, query: np.ndarray, k: int) -> tuple[np.ndarray, float]:
        """Return sorted candidate row indices guaranteed to include the top ``k``, and the fraction of postings read.

        A segment's impact is its maximum contribution to a score. Segments are accumulated in descending order of
        absolute impact, so a dimension in which a vector has not been seen contributes at most its highest impact
        after the first checkpoint. A vector is pruned once this upper bound is below the exact scores of ``k`` others.
        """
        if len(self._vectors) <= k:
            return np.arange(len(self._vectors)), 0.0
        schedule = self._schedule(query)
        return self._prove(
            query, k, schedule, self._accumulate(schedule.stretches[0], schedule.gains)
        )

    def _search_batch(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        schedules = [self._schedule(query) for query in queries]
        for query, schedule, initial_gains in zip(
            queries, schedules, self._accumulate_openings(schedules)
        ):
            candidates, _ = self._prove(query, k, schedule, initial_gains)
            yield self._rescore(query, k, candidates)

    def _schedule(self, query: np.ndarray) -> _ScanSchedule:
        impacts = (self._value_ranges * query[self._dimensions]).max(axis=0)
        order = np.argsort(-np.abs(impacts))
        fraction_read = np.cumsum(self._lengths[order]) / self._vectors.size
        checkpoints = np.unique(np.searchsorted(fraction_read, _BOUND_CHECKPOINTS)) + 1
        margin = _ROUNDING_MARGIN * len(query) * abs(impacts[order[0]])

        remaining_segments = order[checkpoints[0] :]
        unseen_impacts = np.zeros(len(query))
        np.maximum.at(
            unseen_impacts,
            self._dimensions[remaining_segments],
            impacts[remaining_segments],
        )
        gains = impacts - unseen_impacts[self._dimensions]
        return _ScanSchedule(
            np.split(order, checkpoints[:-1]),
            fraction_read[checkpoints - 1],
            unseen_impacts.sum() + margin,
            gains,
        )

    def _accumulate(self, segments: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Sum the gains of the given segments for each vector."""
        postings = np.concatenate(
            [self._segments[segment] for segment in segments.tolist()]
        )
        return np.bincount(
            postings,
            np.repeat(gains[segments], self._lengths[segments]),
            len(self._vectors),
        )

    def _accumulate_openings(
        self, schedules: list[_ScanSchedule]
    ) -> Iterator[np.ndarray]:
        """Accumulate the first stage of every schedule in a single pass over the postings, rounding the sums up."""
        num_vectors, width = self._vectors.shape
        quantised_gains = np.zeros((len(self._segments), len(schedules)), np.int16)
        scales = []
        for column, schedule in zip(quantised_gains.T, schedules):
            # Each vector is in exactly one segment per dimension, so no sum can overflow int16 at this scale.
            max_sum = np.maximum.reduceat(
                np.abs(schedule.gains), self._first_segments
            ).sum()
            scales.append((max_sum or 1) / np.iinfo(np.int16).max)
            column[schedule.stretches[0]] = np.trunc(
                schedule.gains[schedule.stretches[0]] / scales[-1]
            )

        accumulators = np.zeros((num_vectors, len(schedules)), np.int16)
        for segment in np.flatnonzero(quantised_gains.any(axis=1)):
            postings = self._segments[segment]
            accumulators[postings] = (
                accumulators.take(postings, axis=0) + quantised_gains[segment]
            )
        # Truncation loses less than one quantisation step per dimension, so add that back to keep an upper bound.
        return (
            column * scale + width * scale
            for column, scale in zip(accumulators.T, scales)
        )

    def _prove(
        self,
        query: np.ndarray,
        k: int,
        schedule: _ScanSchedule,
        initial_gains: np.ndarray,
    ) -> tuple[np.ndarray, float]:
        """Starting from the first stage's ``initial_gains``, scan and prune until few enough candidates remain."""
        upper_bounds = schedule.ceiling + initial_gains
        for stage, segments in enumerate(schedule.stretches):
            if stage:
                upper_bounds += self._accumulate(segments, schedule.gains)
            threshold = (
                self._vectors[np.argpartition(upper_bounds, -k)[-k:]] @ query
            ).min()
            candidates = np.flatnonzero(upper_bounds >= threshold)
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(self._vectors)):
                break
        return candidates, float(schedule.shares[stage])

    def _rescore(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = self._vectors[candidates] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    typed_row = struct(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<long>").alias("vector"),
    )
    # Use a generator: a filter would be pushed below the expression that computes the vector, evaluating it twice.
    return rows.select(inline(when(is_valid, array(typed_row))))


def _part_count(rows: DataFrame, components_per_partition: int) -> int:
    row_count, width = rows.agg(count("*"), F.max(size("vector"))).first()
    return max(math.ceil(row_count * (width or 1) / components_per_partition), 1)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if block.num_rows and shard.num_rows:
        width = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (block, shard)
            )
        )
        (query_ids, queries), (vec_ids, vectors) = _to_padded_matrix(
            block, width
        ), _to_padded_matrix(shard, width)
        if (
            np.linalg.norm(queries, axis=1).max()
            * np.linalg.norm(vectors, axis=1).max()
            >= 2.0**63
        ):
            raise OverflowError(
                "These vectors are too long for their inner products to fit in 64 bits"
            )
        for query_id, (indices, scores) in zip(
            query_ids, ImpactIndex(vectors).search_all(queries, k + 1)
        ):
            hits = np.stack([np.full(len(indices), query_id), vec_ids[indices], scores])
            results.append(hits[:, vec_ids[indices] != query_id][:, :k])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_padded_matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated ids and a matrix of their vectors, zero-padded to ``width``."""
    ids = rows["vec_id"].to_numpy()
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    vectors = np.zeros((len(ids), width), np.int64)
    vectors[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    order = np.argsort(ids)
    if not mark_run_starts(ids[order]).all():
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[mark_run_starts(ids[order])]
    return ids[order], vectors[order]
