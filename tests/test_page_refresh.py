"""Tests for reloading the warehouse from raw API JSON. All pages, including malformed ones, are synthetic."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import arrow_udf, col

from tests.support import create_df, raw, make_raw_arrow_table, collect_sorted_rows
from vitrine.cli import main
from vitrine.functions.json_values import simplified
from vitrine.jobs import extract, refresh
from vitrine.operators.differences import diff_by_key
from vitrine.plans.warehouse import reload_changes
from vitrine.session import ARROW_BATCH_CONF_KEY, LARGE_STATE_SETTINGS
from vitrine.shop.catalogue import product_dimension
from vitrine.shop.sales_fact import item_fact
from vitrine.sources import api
from vitrine.sources.datasets import read_dataset
from vitrine.sources.pages import PagedExtract, read_page_folders
from vitrine.sources.raw import JsonLanding


def make_product(product_id: int, name: str) -> dict:
    return {
        "id": product_id,
        "nome": name,
        "sku": "V1-Azul-M",
        "resource_uri": f"/api/v1/produto/{product_id}",
    }


def make_order(order_number: int | None, city: str) -> dict:
    item = {"produto": "/api/v1/produto/1", "quantidade": "2.00"}
    return {
        "numero": order_number,
        "itens": [item],
        "endereco_entrega": {"cpf": "007", "cidade": city},
    }


def write_files(folder: Path, contents: dict[str, object]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            content if isinstance(content, str) else json.dumps(content, indent=2)
        )
    return str(folder)


@pytest.fixture
def page_folder(tmp_path) -> str:
    pages = {
        "cliente/0.json": {"objects": [{"id": 9, "nome": "Superseded"}]},
        "cliente/0_again.json": {
            "objects": [{"id": "1", "nome": "Ana", "cpf": "007"}, "no record"]
        },
        "cliente/0_last.json": '{"objects": [',
        "cliente/20.json": "",
        "produto/page 100.json": {"results": [make_product(2, "Later")]},
        "produto/page 20.json": "\ufeff"
        + json.dumps([make_product(1, "Vestido Midi")]),
        "produto_preco/0.json": {
            "objects": [{"produto": "/api/v1/produto/1", "cheio": "99.9"}]
        },
        "pedido_bloco/bloco_10.json": [make_order(None, "Natal")],
        "pedido_bloco/bloco_9.json": [make_order(5, "Recife")],
    }
    return write_files(tmp_path / "pages", pages)


def test_refresh_from_pages_loads_all_tables_idempotently(
    spark, page_folder, warehouse, tmp_path
):
    work_dir = str(tmp_path / "work")
    for _ in range(2):
        refresh.refresh_from_pages(
            read_page_folders(spark, page_folder), work_dir, warehouse
        )
        assert collect_sorted_rows(
            warehouse.read("clientes"), "id_cliente", "cidade_cliente"
        ) == [(1, "Recife")]
        assert collect_sorted_rows(
            warehouse.read("produtos").selectExpr(
                "id_produto", "float(preco_cheio) > 99"
            )
        ) == [(1, True)]
        assert collect_sorted_rows(
            warehouse.read("itens_pedidos"), "id_pedido", "qtd_produto"
        ) == [(None, 2), (5, 2)]
        assert collect_sorted_rows(
            read_dataset(spark, work_dir, extract.QUARANTINED_PAGES), "body"
        ) == [("",), ('{"objects": [',)]
        assert collect_sorted_rows(
            read_dataset(spark, work_dir, refresh.LOST_REQUESTS)
        ) == [("cliente", [20], 1)]


def test_preview_reports_changes_without_loading(
    spark, page_folder, warehouse, tmp_path, configure
):
    configure(LARGE_STATE_SETTINGS)
    cli_options = {
        "pages": page_folder,
        "work": tmp_path / "work",
        "output": tmp_path / "changes",
    }
    cli_options |= {"warehouse": warehouse.folder, "namespace": warehouse.namespace}
    main(
        [
            "refresh-pages",
            "--preview",
            *[f"--{name}={value}" for name, value in cli_options.items()],
        ]
    )
    changes_df = spark.read.parquet(str(cli_options["output"]))
    assert collect_sorted_rows(changes_df) == [
        ("clientes", 1, "added", 0, 1, None),
        ("produtos", 1, "added", 0, 1, None),
    ]
    assert not warehouse.exists("clientes")


def test_landing_records_without_seq_are_ordered_by_file_and_position(spark, tmp_path):
    files = {
        "shop_products/part-10.json": json.dumps(make_product(3, "Last")),
        "shop_products/part-9.json": json.dumps(
            [make_product(1, "First"), make_product(2, "Second")]
        ),
        "shop_prices/prices.json": json.dumps(
            {"produto": "/api/v1/produto/1", "cheio": 10}
        ),
    }
    landing = JsonLanding(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(landing.read("shop_products"), "seq", "id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    dimension_df = product_dimension(
        landing.read("shop_products"), landing.read("shop_prices")
    )
    assert collect_sorted_rows(
        dimension_df, "id_produto", "nome_produto", "preco_cheio"
    ) == [(1, "First", 10)]


def test_schema_pruning_applies_to_parsed_documents(
    spark, page_folder, tmp_path, capsys
):
    landing = JsonLanding(
        spark,
        write_files(
            tmp_path, {"order_docs/1.json": json.dumps(make_order(1, "Natal"))}
        ),
    )
    for source in (landing, PagedExtract(read_page_folders(spark, page_folder))):
        item_fact(source.read("order_docs")).explain("formatted")
        (read_schema,) = re.findall("ReadSchema: .*", capsys.readouterr().out)
        assert "preco_venda" in read_schema and not re.search(
            "preco_cheio|envios|endereco", read_schema
        )


def test_diff_by_key_compares_rows_as_multisets(spark, many_tasks):
    old = [
        (1, "a", 1),
        (2, "a", 1),
        (3, "a", 1),
        (3, "b", 2),
        (4, None, 1),
        (5, "a", 1),
        (None, "a", 1),
    ]
    new = [
        (1, "a", 1),
        (2, "a", 1),
        (2, "a", 1),
        (3, "a", 2),
        (3, "b", 1),
        (4, "", 2),
        (6, "a", 1),
        (None, "a", None),
    ]
    assert collect_sorted_rows(
        diff_by_key(
            *[create_df(spark, "k int, s string, n int", rows) for rows in (old, new)],
            "k",
        )
    ) == [
        (None, "changed", 1, 1, "n"),
        (2, "changed", 1, 2, ""),
        (3, "changed", 2, 2, ""),
        (4, "changed", 1, 1, "s,n"),
        (5, "removed", 1, 0, None),
        (6, "added", 0, 1, None),
    ]


def test_large_blocks_reach_fallback_udf_in_small_batches(
    spark, configure, monkeypatch
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    bodies = [
        f'[{{"numero": {number}, "obs": 0, "obs": "{"x" * 1_100_000}"}}]'
        for number in range(12)
    ]
    base_page = {"endpoint": api.ORDER_BLOCKS_ENDPOINT, "http_status": 200}
    pages_df = raw(
        spark,
        "extract_pages",
        [
            {**base_page, "page_offset": n, "body": body}
            for n, body in enumerate(bodies)
        ],
    )
    pages_df = pages_df.repartition(1)
    original_batch_conf = spark.conf.get(ARROW_BATCH_CONF_KEY)
    assert collect_sorted_rows(PagedExtract(pages_df).read("order_docs"), "numero") == [
        (number,) for number in range(12)
    ]
    assert spark.conf.get(ARROW_BATCH_CONF_KEY) == original_batch_conf

    @arrow_udf("string")
    def emit_batch_size(batch: pa.Array) -> pa.Array:
        return pa.array([json.dumps([{"numero": len(batch)}])] * len(batch))

    monkeypatch.setattr(api, "simplified", lambda text, fields: emit_batch_size(text))
    assert (
        collect_sorted_rows(PagedExtract(pages_df).read("order_docs"), "numero")
        == [(2,)] * 12
    )


def test_reload_changes_processes_all_large_blocks_in_bounded_batches(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})

    def make_block(number: int) -> dict:
        address = json.dumps({"cpf": str(number), "cidade": "Natal"})
        body = (
            f'[{{"endereco_entrega": {address}, "obs": 0, "obs": "{"x" * 500_000}"}}]'
        )
        return {
            "endpoint": api.ORDER_BLOCKS_ENDPOINT,
            "page_offset": number,
            "http_status": 200,
            "body": body,
        }

    customers = [{"id": number, "cpf": str(number)} for number in range(20)]
    customer_page = {
        "endpoint": api.CUSTOMERS_ENDPOINT,
        "page_offset": 0,
        "http_status": 200,
        "body": json.dumps(customers),
    }
    tables = {
        "extract_pages": [customer_page, *map(make_block, range(20))],
        "shop_customers": customers,
    }
    for name in ("extract_pages", *refresh.TRANSFORM_INPUTS):
        pq.write_table(
            make_raw_arrow_table(name, tables.get(name, [])),
            tmp_path / f"{name}.parquet",
        )

    @arrow_udf("string")
    def check_batch_size(batch: pa.Array) -> pa.Array:
        if batch.nbytes > 3_000_000:
            raise ValueError(f"{batch.nbytes} bytes reached Python at once")
        return batch

    monkeypatch.setattr(
        api,
        "simplified",
        lambda text, fields: simplified(check_batch_size(text), fields),
    )
    expected = [
        ("clientes", number, "changed", 1, 1, "cidade_cliente") for number in range(20)
    ]
    assert collect_sorted_rows(reload_changes(spark, str(tmp_path))) == expected


def test_fallback_udf_splits_large_input_into_small_output_batches(spark):
    long_name, cases = "x" * 300_000, []
    for number in range(18):
        recoverable_case = (
            f'{{"id": {number}, "obs": 0, "obs": 1, "nome": "{long_name}"}}',
            f'{{"id":{number},"nome":"{long_name}"}}',
        )
        cases += [recoverable_case, (None, None), ("", None), ('{"id": ', None)]
    cases_df = create_df(spark, "text string, wanted string", cases).repartition(1)

    @arrow_udf("string")
    def check_batch_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if batch.nbytes > 2_000_000:
                raise ValueError(f"{batch.nbytes} bytes of results were held at once")
            yield batch

    results = cases_df.select(
        check_batch_sizes(simplified(col("text"), {"id", "nome"})), "wanted"
    ).collect()
    assert [actual == expected for actual, expected in results] == [True] * len(cases)
