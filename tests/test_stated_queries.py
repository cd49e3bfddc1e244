"""Tests that every query with an exact expected result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import assert_matches_reference_sql
from vitrine.plans import expected
from vitrine.plans.listing import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if expected.has_reference_sql(name)
]
CASES = [
    (dataset, name)
    for dataset in ("regular", "awkward")
    for name in QUERIES_WITH_REFERENCE_SQL
] + [("empty", name) for name in QUERIES]

# These reports return summary rows for their tables, feeds or passes even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "competitor_files_load": 2,
    "load_counts": 1,
    "recovery_rounds": 1,
    "refresh_from_pages": 31,
    "shop_transform_to_staging": 31,
    "warehouse_load": 3,
    "warehouse_refresh": 3,
}


@pytest.fixture(scope="module")
def checks(request, spark, regular_dir, awkward_dir, tmp_path_factory):
    """Yield a future per selected case. Running concurrently is faster and verifies that queries can share a session."""
    empty_dir = EdgeCaseTableGenerator(seed=0).write(
        tmp_path_factory.mktemp("empty"), rows=0
    )
    data_dirs = {"regular": regular_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check_query(dataset: str, name: str) -> None:
        result_df = QUERIES[name](spark, data_dirs[dataset])
        if dataset == "empty":
            assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        else:
            assert_matches_reference_sql(result_df, name, data_dirs[dataset])

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_returns_expected_result(checks, case):
    checks[case].result()
