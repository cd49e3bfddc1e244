"""Tests for the physical plan properties that performance on large inputs depends on."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from vitrine.analytics import integrity, products, revenue
from vitrine.forecasting import model, series
from vitrine.jobs import extract
from vitrine.market import comparison, listings, marketplace
from vitrine.operators import joins
from vitrine.scratch import materialize
from vitrine.shop import catalogue, customers, orders, recovery, sales_fact
from vitrine.sources import api, csv_exports
from vitrine.sources.raw import ParquetTables

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def read(spark, small_dir):
    return ParquetTables(spark, small_dir).read


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("transform", "tables", "most_shuffles"),
    [
        (listings.price_fact, ["competitor_listings"], 0),
        (orders.amount_mismatches, ["order_docs"], 0),
        (csv_exports.export_cells, ["competitor_files"], 1),
        (marketplace.order_fact, ["marketplace_lines"], 1),
        (sales_fact.item_fact, ["order_docs"], 1),
        (products.best_sellers, ["order_facts"], 2),
        (integrity.insert_trail, ["order_facts"], 2),
        (orders.address_table, ["order_docs"], 3),
        (revenue.revenue_by_month, ["order_facts"], 3),
        (customers.customer_dimension, ["shop_customers", "order_docs"], 4),
    ],
)
def test_core_transforms_limit_shuffles_and_avoid_expensive_operators(
    read, plan_of, transform, tables, most_shuffles
):
    operators = extract_plan_operators(plan_of(transform(*map(read, tables))))
    assert operators.count("Exchange") <= most_shuffles
    assert not [
        name
        for name in operators
        if re.search("Python|Arrow|Window|Cartesian|Broadcast", name)
    ]


def test_product_dimension_scans_each_input_once(read, plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        catalogue,
        "materialize",
        lambda df: plans.append(plan_of(df)) or materialize(df),
    )
    plans.append(
        plan_of(catalogue.product_dimension(read("shop_products"), read("shop_prices")))
    )
    operators = [name for plan in plans for name in extract_plan_operators(plan)]
    assert "".join(plans).count("ReadSchema") == 2 and operators.count("Exchange") <= 10
    assert not [
        name
        for name in operators
        if re.search("Python|Arrow|Window|Cartesian|Broadcast", name)
    ]


@pytest.mark.parametrize("few_keys, broadcasts", [(joins.BROADCAST_KEYS, 4), (-1, 0)])
def test_title_matching_broadcasts_only_size_checked_lookups(
    read, plan_of, configure, monkeypatch, few_keys, broadcasts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    products_df = read("shop_products")
    prices_df = listings.price_fact(read("competitor_listings"))
    plans = []
    checkpoint = type(products_df).checkpoint
    monkeypatch.setattr(
        type(products_df),
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or checkpoint(df),
    )
    monkeypatch.setattr(joins, "BROADCAST_KEYS", few_keys)
    plans.append(plan_of(comparison.match_products(products_df, prices_df)))
    broadcast_inputs = re.findall(
        r"^\(\d+\) BroadcastExchange\nInput .*", "".join(plans), re.MULTILINE
    )
    assert len(broadcast_inputs) == broadcasts and all(
        re.search("uses#|_salts#", columns) for columns in broadcast_inputs
    )


def test_monthly_revenue_scans_fact_table_once(read, plan_of):
    assert (
        extract_plan_operators(
            plan_of(revenue.revenue_by_month(read("order_facts")))
        ).count("Scan")
        == 1
    )


def test_single_document_orders_skip_shuffle_and_self_join(read, plan_of):
    operators = extract_plan_operators(
        plan_of(sales_fact.sales_fact(read("order_docs")))
    )
    single_doc_ops = operators[: operators.index("Generate")]
    assert "Exchange" not in single_doc_ops and [
        name for name in single_doc_ops if "Join" in name
    ] == ["BroadcastHashJoin"]
    assert operators.count("Exchange") <= 3
    assert not [
        name for name in operators if re.search("Python|Arrow|Window|Cartesian", name)
    ]


@pytest.mark.parametrize("few_keys", [joins.BROADCAST_KEYS, -1])
def test_duplicate_order_self_join_reuses_one_scan(
    read, plan_of, monkeypatch, few_keys
):
    documents_df, plans = read("order_docs"), []
    checkpoint = type(documents_df).checkpoint
    monkeypatch.setattr(
        type(documents_df),
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or checkpoint(df),
    )
    monkeypatch.setattr(joins, "BROADCAST_KEYS", few_keys)
    plans.append(plan_of(sales_fact.sales_fact(documents_df)))
    key_schema, *other_schemas = re.findall("ReadSchema: (.*)", "".join(plans))
    assert key_schema == "struct<numero:bigint>" and len(other_schemas) == 2
    assert not re.search(
        "preco_cheio|produto_pai|envios|endereco", " ".join(other_schemas)
    )


def test_sales_fact_prunes_unused_nested_fields(read, plan_of):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of(sales_fact.sales_fact(read("order_docs"))))
    )
    assert "preco_venda" in read_schemas and not re.search(
        "preco_cheio|produto_pai|envios|endereco", read_schemas
    )


def test_extract_joins_full_first_pass_documents_once(
    spark, small_dir, plan_of, tmp_path, monkeypatch
):
    source = ParquetTables(spark, small_dir)
    captured_dfs = []
    df_class = type(source.read("order_docs"))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df.select("*")) or checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or DataFrameWriter(df)),
    )
    extract.extract_orders(source, str(tmp_path))
    full_scan_pattern = (
        r"order_docs\.parquet.*\n(PushedFilters.*\n)?ReadSchema: .*itens"
    )
    (plan,) = [
        plan
        for plan in map(plan_of, captured_dfs)
        if re.search(full_scan_pattern, plan)
    ]
    assert len(re.findall(r"\) Exchange\nInput .*itens#", plan)) == 1


def test_block_join_with_mark_first_broadcasts_neither_side(read, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    blocks_df = recovery.assign_blocks(
        recovery.parse_order_summaries(read("api_pages"))
    )
    plan = plan_of(
        recovery.join_block_documents(blocks_df, read("order_docs"), mark_first=True)
    )
    assert "SortMergeJoin" in plan and not re.search(
        r"BroadcastExchange\nInput .*(block_no|itens)#", plan
    )


def test_endpoint_filter_is_pushed_down_and_bodies_are_parsed_once(read, plan_of):
    plan = plan_of(
        recovery.parse_order_summaries(read("api_pages")).filter(
            "numero > 0 AND resource_uri <> ''"
        )
    )
    assert "EqualTo(endpoint,pedido)" in plan and plan.count("parseJson(concat(") == 1


@pytest.mark.parametrize(
    "parse, table",
    [(api.record_index, "api_pages"), (api.order_documents, "order_retries")],
)
def test_parsing_avoids_shuffle_and_uses_udf_only_for_unparsed_bodies(
    read, plan_of, parse, table
):
    plan = plan_of(parse(read(table)))
    expensive_ops = [
        name
        for name in extract_plan_operators(plan)
        if re.search("Exchange|Python|Arrow|Window|Cartesian|Broadcast", name)
    ]
    assert expensive_ops == ["ArrowEvalPython"]
    assert re.search(
        r"simplify_refused_json\(CASE WHEN .*isnull\(payload#\d+\)\)? THEN body#\d+ END\)",
        plan,
    )


def test_top_n_limit_is_applied_before_shuffle(read, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        products.best_sellers(read("order_facts"))
    )
    categories_df = catalogue.deduplicate_by_product_id(
        catalogue.get_sellable_products(read("shop_products")), "categoria"
    )
    plan = plan_of(
        products.best_sellers_by_category(
            products.product_units(read("order_facts")), categories_df
        )
    )
    assert "row_number(), 5, Partial" in plan


def test_forecast_fits_once_without_joins(read, plan_of):
    monthly_df = series.item_revenue_series(read("order_facts"), ["categoria"])
    operators = extract_plan_operators(
        plan_of(model.forecast(monthly_df, ["categoria"]))
    )
    assert operators.count("MapInArrow") == operators.count("Scan") == 1 and not [
        name for name in operators if "Join" in name
    ]
