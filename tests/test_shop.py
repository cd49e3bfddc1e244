"""Example-based tests for the shop's dimension and fact tables. Tax IDs and emails are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from tests.support import document, create_df, raw, collect_sorted_rows
from vitrine.analytics.products import best_sellers
from vitrine.analytics.revenue import revenue_by_month
from vitrine.operators import joins
from vitrine.shop import catalogue, customers, recovery
from vitrine.shop.orders import explode_items
from vitrine.shop.sales_fact import item_fact, sales_fact
from vitrine.sources import api
from vitrine.sources.raw import PagedListingSource

# SKU, name, type, list price and promotional price of the products with IDs 1 to 12.
CATALOGUE = [
    ("V10", "Vestido Longo", "normal", 100, None),
    ("V10-Azul-M", None, "v", None, None),
    ("V10-Azul-G", None, "v", 120, 80),
    ("V10-Azul-G", None, "v", 130, 70),
    ("S20-38", None, None, 50, None),
    ("S21-40", None, "v", None, None),
    ("B30-duplicado-P", "Blusa", "v", 10, None),
    ("B31-P", "Blusa Duplicado", "v", 10, None),
    ("produto-rascunho-1", "Teste", "v", None, None),
    (None, "Cinto Fino", "v", 20, None),
    (None, "Bolsa", "v", 30, None),
    ("V10", "Vestido Curto", "v", 90, None),
]


def listings(spark, entries):
    indexed_entries = list(enumerate(entries, start=1))
    products = [
        {
            "id": n,
            "sku": sku,
            "nome": name,
            "tipo": product_type,
            "resource_uri": f"/p/{n}",
        }
        for n, (sku, name, product_type, _, _) in indexed_entries
    ]
    prices = [
        {"produto": f"/p/{n}", "cheio": list_price, "promocional": promo_price}
        for n, (*_, list_price, promo_price) in indexed_entries
    ]
    return raw(spark, "shop_products", products), raw(spark, "shop_prices", prices)


def test_products_inherit_names_and_prices_before_invalid_rows_are_dropped(spark):
    products_df, prices_df = listings(spark, CATALOGUE)
    dimension_df = catalogue.product_dimension(products_df, prices_df)
    assert collect_sorted_rows(
        dimension_df,
        "id_produto",
        "nome_produto",
        "preco_cheio",
        "preco_promocional",
        "categoria",
    ) == [
        (2, "Vestido Longo", 100, 80, "Vestido"),
        (3, "Vestido Longo", 120, 80, "Vestido"),
        (5, None, 50, None, None),
        (6, None, None, None, None),
        (10, "Cinto Fino", 20, None, "Cinto"),
    ]
    assert collect_sorted_rows(
        catalogue.get_rejected_products(products_df), "id", "reason"
    ) == [
        (1, "type_normal"),
        (4, "repeated_sku"),
        (7, "duplicate_marker"),
        (8, "duplicate_marker"),
        (9, "draft"),
        (11, "repeated_sku"),
        (12, "repeated_sku"),
    ]


def test_unnamed_variant_price_propagates_to_all_names_of_its_base_sku(spark):
    entries = [
        ("A", "Saia", "v", None, None),
        ("A-Azul", "Blusa", "v", None, None),
        ("A-M", None, "v", 40, None),
        ("B", "Blusa", "v", None, None),
    ]
    dimension_df = catalogue.product_dimension(*listings(spark, entries))
    expected = [(1, "Saia", 40), (2, "Blusa", 40), (3, "Saia", 40), (4, "Blusa", 40)]
    assert (
        collect_sorted_rows(dimension_df, "id_produto", "nome_produto", "preco_cheio")
        == expected
    )


def test_customer_dimension_uses_first_address_per_tax_id(spark):
    addresses = [
        {},
        {"cpf": "001", "cidade": "Santos"},
        {"cpf": "001", "cidade": "Recife"},
        {"cidade": "Natal"},
    ]
    documents_df = raw(
        spark, "order_docs", [{"endereco_entrega": address} for address in addresses]
    )
    customers_df = raw(
        spark, "shop_customers", [{"cpf": cpf} for cpf in ("001", "001", "002", None)]
    )
    for match_null_cpf, city in ((False, None), (True, "Natal")):
        dimension_df = customers.customer_dimension(
            customers_df, documents_df, match_null_cpf
        )
        assert collect_sorted_rows(dimension_df, "cpf", "cidade_cliente") == [
            (None, city),
            ("001", "Santos"),
            ("002", None),
        ]


def test_identity_resolution_links_accounts_transitively(spark):
    accounts = [
        (4, "123.456.789-01", None),
        (3, "12345678901", " A@Mail.Example"),
        (2, "00000000000", "a@mail.example"),
        (1, "00000000000", "no at sign"),
        (5, None, "no at sign"),
    ]
    customers_df = raw(
        spark,
        "shop_customers",
        [dict(zip(("id", "cpf", "email"), account)) for account in accounts],
    )
    assert collect_sorted_rows(customers.resolve_identity_groups(customers_df)) == [
        (1, 1, 1),
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
        (5, 5, 1),
    ]


def make_sample_orders(spark):
    orders = [
        document(
            1,
            [(2, 1), (3, 2)],
            ["Pix", "Boleto"],
            data_criacao=datetime(2024, 1, 10),
            valor_subtotal=300,
        ),
        document(
            2,
            [(2, 1)],
            [],
            data_criacao=datetime(2024, 1, 31, 23, 30),
            valor_subtotal=100,
        ),
        document(3, [], ["Pix"], data_criacao=datetime(2024, 2, 1), valor_subtotal=50),
    ]
    return raw(spark, "order_docs", orders)


def test_split_payments_duplicate_items_in_sales_fact(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    fact_df = sales_fact(make_sample_orders(spark))
    assert collect_sorted_rows(fact_df.groupBy("id_pedido").count()) == [(1, 4), (2, 1)]
    assert collect_sorted_rows(
        revenue_by_month(fact_df), "mes", "receita_liquida", "y", "receita_pedidos"
    ) == [(1, 1300, 130, 400)]
    assert collect_sorted_rows(
        best_sellers(fact_df), "place", "id_produto", "total_vendido"
    ) == [(1, 3, 4), (2, 2, 3)]


def test_item_fact_counts_each_unit_once(spark):
    fact_df = item_fact(make_sample_orders(spark))
    assert collect_sorted_rows(
        best_sellers(fact_df), "place", "id_produto", "total_vendido"
    ) == [(1, 2, 2), (2, 3, 2)]
    assert collect_sorted_rows(best_sellers(fact_df, count=1), "id_produto") == [(2,)]


def test_duplicate_documents_fan_out_and_null_order_numbers_do_not_match(spark):
    duplicate_docs = [document(1, [(7, 1)], ["Pix"], valor_total=Decimal(5))] * 2
    null_key_docs = [
        document(None, [(8, 1)], ["Pix", "Boleto"], valor_total=Decimal(5))
    ] * 2
    fact_df = sales_fact(raw(spark, "order_docs", duplicate_docs + null_key_docs))
    counts_df = fact_df.groupBy(
        "id_produto", "valor_total_pedido", "forma_pagamento"
    ).count()
    assert collect_sorted_rows(counts_df) == [(7, 5, "Pix", 8), (8, None, None, 2)]


@pytest.mark.parametrize("broadcast_keys", [joins.BROADCAST_KEYS, -1])
def test_sales_fact_combines_fields_across_duplicate_documents(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    documents = [
        document(1, [(7, 1)], valor_total=Decimal(5)),
        document(1, [], ["Pix", None]),
        document(2, [(8, 1)], pagamentos=None),
        document(2, itens=None),
        document(None, [(9, 1)], ["Pix"]),
    ]
    fact_df = sales_fact(raw(spark, "order_docs", documents))
    assert collect_sorted_rows(
        fact_df, "id_pedido", "id_produto", "valor_total_pedido", "forma_pagamento"
    ) == [
        (None, 9, None, None),
        *[(1, 7, total, method) for total, method in product((None, 5), (None, "Pix"))],
        *[(2, 8, None, None)] * 2,
    ]
    assert sales_fact(raw(spark, "order_docs", [])).count() == 0


def test_skewed_order_is_spread_across_partitions(spark, many_tasks):
    num_copies = 20
    documents = [
        document(1, [(n, 1)], [str(n)], valor_total=n) for n in range(num_copies)
    ] + [document(2, [(1, 1)])]
    fact_df = sales_fact(raw(spark, "order_docs", documents))
    expected = [
        (1, item, total, str(method))
        for item, total, method in product(range(num_copies), repeat=3)
    ]
    actual = collect_sorted_rows(
        fact_df, "id_pedido", "id_produto", "valor_total_pedido", "forma_pagamento"
    )
    assert actual == [*sorted(expected), (2, 1, None, None)]
    assert (
        max(
            row_count
            for _, row_count in fact_df.groupBy(spark_partition_id()).count().collect()
        )
        < len(actual) / 2
    )


def test_explode_items_omits_fields_missing_from_schema(spark):
    ddl = "seq long, numero long, itens array<struct<produto: string, nome: string>>"
    items_df = explode_items(
        create_df(
            spark, ddl, [(1, 7, [{"produto": "/api/v1/produto/5", "nome": "Saia"}])]
        )
    )
    assert items_df.first().asDict() == {
        "seq": 1,
        "item_pos": 0,
        "id_pedido": 7,
        "nome_produto": "Saia",
        "id_produto": 5,
    }


def make_duplicated_orders(spark, num_orders: int, num_copies: int):
    template_df = raw(spark, "order_docs", [document(0, [(1, 1)])])
    return template_df.withColumn(
        "seq", explode(sequence(lit(1), lit(num_orders * num_copies)))
    ).withColumn("numero", (col("seq") % num_orders).cast("bigint"))


def min_tasks_by_key_size(df, key: str) -> list[tuple]:
    grouped = df.select(key, spark_partition_id().alias("task")).groupBy(key)
    key_counts_df = grouped.agg(
        F.count("*").alias("rows"), count_distinct("task").alias("tasks")
    )
    return collect_sorted_rows(key_counts_df.groupBy("rows").agg(F.min("tasks")))


@pytest.mark.parametrize("broadcast_keys", [joins.BROADCAST_KEYS, 0])
def test_many_skewed_orders_are_each_spread_across_partitions(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    ((row_count, task_count),) = min_tasks_by_key_size(
        sales_fact(make_duplicated_orders(spark, 1_200, 20)), "id_pedido"
    )
    assert row_count == 20 * 20 and task_count > 1


def test_block_join_spreads_skewed_order_across_partitions(spark):
    blocks_df = spark.range(300).selectExpr(
        "id % 3 AS block_no", "0L AS numero", "'/o/0' AS resource_uri"
    )
    joined_df = recovery.join_block_documents(
        blocks_df, make_duplicated_orders(spark, 1, 200)
    )
    ((row_count, task_count),) = min_tasks_by_key_size(joined_df, "numero")
    assert row_count == 300 * 200 and task_count > 4


def make_order_summaries(spark, count: int):
    summaries = [{"numero": n, "resource_uri": f"/o/{n}"} for n in range(1, count + 1)]
    pages = [
        {
            "endpoint": "pedido",
            "page_offset": 3 * start,
            "http_status": 200,
            "body": json.dumps(summaries[start:][:20]),
        }
        for start in reversed(range(0, count, 20))
    ]
    return recovery.parse_order_summaries(raw(spark, "api_pages", pages))


def test_assign_blocks_fills_blocks_despite_page_offset_gaps(spark, many_tasks):
    blocks_df = recovery.assign_blocks(make_order_summaries(spark, 1001))
    assert collect_sorted_rows(blocks_df, "numero", "block_no") == [
        (n + 1, n // 500 + 1) for n in range(1001)
    ]


def test_recovery_stops_when_no_orders_are_missing(spark):
    def build_ledger(*responses):
        retries = [
            {"retry_round": attempt, "http_status": 200, "body": f'{{"numero": {n}}}'}
            for attempt, n in responses
        ]
        first_pass_df = raw(spark, "order_docs", map(document, (1, 2, 4, 99)))
        recovered_df = api.order_documents(raw(spark, "order_retries", retries))
        return recovery.build_order_ledger(
            make_order_summaries(spark, 5),
            recovery.union_fetched_documents(first_pass_df, recovered_df),
        )

    assert collect_sorted_rows(
        recovery.find_missing_orders(build_ledger((1, 3), (6, 5)))
    ) == [(5,)]
    progress_df = recovery.compute_recovery_progress(
        build_ledger((1, 3), (3, 3), (3, 5))
    )
    assert collect_sorted_rows(progress_df) == [
        (0, 5, 3, 2),
        (1, 2, 1, 1),
        (2, 1, 0, 1),
        (3, 1, 1, 0),
    ]


def test_product_dimension_from_api_pages_matches_raw_tables(spark):
    products_df, prices_df = listings(spark, CATALOGUE)

    def make_page(endpoint, record) -> dict:
        body = json.dumps([record.asDict()], default=str)
        return {
            "endpoint": endpoint,
            "page_offset": record.seq,
            "http_status": 200,
            "body": body,
        }

    records_by_endpoint = {
        api.PRODUCTS_ENDPOINT: products_df.collect(),
        api.PRICES_ENDPOINT: prices_df.collect(),
    }
    pages = [
        make_page(endpoint, record)
        for endpoint, records in records_by_endpoint.items()
        for record in reversed(records)
    ]
    source = PagedListingSource(
        SimpleNamespace(read=lambda name: raw(spark, name, pages))
    )
    actual_df = catalogue.product_dimension(
        source.read("shop_products"), source.read("shop_prices")
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        catalogue.product_dimension(products_df, prices_df)
    )
