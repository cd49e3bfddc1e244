"""Tests for warehouse tables on the dataset with nulls, duplicate rows and duplicate keys, without Spark tuning."""

import pytest

from tests.support import assert_matches_reference_sql
from vitrine.plans.listing import discover_queries

LOAD_QUERIES = (
    "competitor_files_load",
    "dim_customers",
    "dim_products",
    "fact_order_items",
    "monthly_revenue",
    "refresh_from_pages",
    "reload_changes",
    "warehouse_refresh",
)


@pytest.mark.parametrize("name", LOAD_QUERIES)
def test_query_matches_reference_sql(spark, configure, odd_dir, name):
    configure(
        {
            "spark.sql.variant.allowDuplicateKeys": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    assert_matches_reference_sql(
        discover_queries()[name](spark, odd_dir), name, odd_dir
    )
