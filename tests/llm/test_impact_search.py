import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpora import assert_matches_sql
from tests.support import create_df, collect_sorted_rows
from vitrine.llm import impact_search, queries, statements
from vitrine.llm.impact_search import ImpactIndex, quantise_vector, top_inner_products


def make_vectors_df(spark, rows):
    conflicting_columns = {
        name: lit(0) for name in ("shard", "block", "score", "rank", "query_id")
    }
    return create_df(spark, "vec_id long, vector array<long>", rows).withColumns(
        conflicting_columns
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 400),
    st.integers(1, 20),
    st.sampled_from([1, 3, 200, 10**8]),
)
def test_index_search_matches_brute_force(seed, num_vectors, dim, max_abs):
    query, *rows = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (num_vectors + 1, dim)
    )
    expected = sorted((-int(row @ query), i) for i, row in enumerate(rows))[:5]
    indices, scores = ImpactIndex(np.array(rows)).search(query, 5)
    assert list(zip(-scores, indices)) == expected


def test_pruning_reduces_postings_read_and_candidates_rescored():
    query, *rows = np.floor(np.random.default_rng(1).normal(0, 32, (8_001, 64))).astype(
        np.int64
    )
    candidates, fraction_read = ImpactIndex(np.array(rows)).possible_members(query, 5)
    assert len(candidates) <= 500 and fraction_read < 0.8


@settings(max_examples=100, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 400),
    st.integers(1, 20),
    st.sampled_from([0, 1, 3, 200, 10**8]),
)
def test_batch_search_matches_brute_force(seed, num_vectors, dim, max_abs):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-max_abs, max_abs + 1, (40 + num_vectors, dim)) // rng.choice(
        [1, 10**6], dim
    )
    matrix[::5], matrix[::7] = matrix[1], 0
    batch, rows = matrix[:40], matrix[40:]
    for query, (indices, scores) in zip(
        batch, ImpactIndex(rows).search_all(batch, 5), strict=True
    ):
        assert (
            list(zip(-scores, indices))
            == sorted(zip(-rows @ query, range(num_vectors)))[:5]
        )


def test_batched_queries_share_posting_list_scans(monkeypatch):
    matrix = np.floor(np.random.default_rng(1).normal(0, 32, (8_000, 64))).astype(
        np.int64
    )
    read_counts = []

    class ReadCountingSegments(list):
        def __getitem__(self, segment):
            postings = super().__getitem__(segment)
            read_counts.append(len(postings))
            return postings

    def make_instrumented_index(rows):
        index = ImpactIndex(rows)
        index._segments = ReadCountingSegments(index._segments)
        return index

    monkeypatch.setattr(impact_search, "ImpactIndex", make_instrumented_index)
    shard = pa.table({"vec_id": range(len(matrix)), "vector": list(matrix)})
    assert impact_search._search_shard(shard[:100], shard, 5).num_rows == 500
    assert 0 < sum(read_counts) < 100 * matrix.size / 5


@pytest.mark.parametrize("shard_components", [1 << 20, 150])
def test_results_are_independent_of_shard_and_block_size(
    spark, many_tasks, shard_components
):
    matrix = np.random.default_rng(2).integers(-3, 4, (300, 4))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    expected = []
    for query_id in range(0, 300, 4):
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(matrix @ matrix[query_id])
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    assert (
        collect_sorted_rows(
            top_inner_products(
                vectors_df.filter("vec_id % 4 = 0"), vectors_df, 5, shard_components
            )
        )
        == expected
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [5]),
        (2, [7]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, (6, [-1] * 900)])
    assert collect_sorted_rows(
        top_inner_products(vectors_df.filter("vec_id IN (1, 4, 5)"), vectors_df)
    ) == [
        (1, 1, 2, 10),
        (1, 2, 3, 0),
        (1, 3, 6, -5),
    ]
    assert top_inner_products(vectors_df, make_vectors_df(spark, [])).count() == 0
    assert top_inner_products(make_vectors_df(spark, []), vectors_df).count() == 0


def test_batch_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [5]),
        (2, [7]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, *[(n, [-1, -1, -1]) for n in range(6, 2_000)]]
    )
    queries_df = make_vectors_df(
        spark, [*[(n, [2, 3]) for n in range(-50, 0)] * 2, (None, [1]), (0, None)]
    )
    top_k = [(1, 1, 13), (2, 2, 10), (3, 3, 0), (4, 6, -5), (5, 7, -5)]
    assert collect_sorted_rows(top_inner_products(queries_df, vectors_df)) == [
        (n, *hit) for n in range(-50, 0) for hit in top_k
    ]


def test_raises_on_score_overflow(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(vectors_df, vectors_df).collect()


def test_quantisation_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([1.0, math.nan],),
        ([-math.inf],),
        ([None, 1.0],),
        (None,),
    ]
    result = create_df(spark, "embedding array<float>", rows).select(
        quantise_vector("embedding")
    )
    assert [row[0] for row in result.collect()] == [
        [128, -1, 0],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, regular_dir):
    assert_matches_sql(
        queries.top_k_search(spark, regular_dir),
        statements.TOP_INNER_PRODUCTS_SQL,
        regular_dir,
    )
