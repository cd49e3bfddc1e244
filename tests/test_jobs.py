"""Tests for batch job side outputs, idempotency and restarts. The CSV exports are synthetic."""

import json
from dataclasses import astuple
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_matches_reference_sql,
    document,
    raw,
    collect_sorted_rows,
)
from vitrine.analytics import revenue
from vitrine.jobs import competitors, extract, merges, refresh
from vitrine.market import listings
from vitrine.schemas import CUSTOMER
from vitrine.shop.sales_fact import sales_fact
from vitrine.sources import csv_exports
from vitrine.sources.archive import OrderArchive
from vitrine.sources.batch_tables import KeyedTable
from vitrine.sources.datasets import read_dataset
from vitrine.sources.raw import JsonLanding, ParquetTables
from vitrine.sources.staging import IncompleteStagingError, Staging
from vitrine.sources.warehouse import COMPETITOR_PRICES_TABLE, CUSTOMERS_TABLE


def test_extract_rerun_replaces_all_outputs(spark, regular_dir, awkward_dir, tmp_path):
    extract.extract_orders(ParquetTables(spark, regular_dir), str(tmp_path))
    assert len(list(tmp_path.glob("order_blocks/v000001/block_no=*"))) > 1

    source = ParquetTables(spark, awkward_dir)
    extracted_df, counts = extract.extract_orders(source, str(tmp_path))
    assert [
        block.name for block in tmp_path.glob("order_blocks/v000002/block_no=*")
    ] == ["block_no=1"]
    source_rows_by_seq = {row.seq: row for row in source.read("order_docs").collect()}
    archived = OrderArchive(spark, str(tmp_path)).read().drop("block_no").collect()
    first_pass = extracted_df.filter("retry_round = 0").drop("retry_round").collect()
    assert (
        archived
        and first_pass
        and all(row == source_rows_by_seq[row.seq] for row in archived + first_pass)
    )
    for dataset_name in (extract.QUARANTINED_PAGES, extract.QUARANTINED_RESPONSES):
        assert (
            read_dataset(spark, str(tmp_path), dataset_name)
            .filter("reason = 'corrupt_body'")
            .count()
            > 0
        )

    pending_df, reconciled_counts = extract.reconcile(source, str(tmp_path))
    assert (
        counts == reconciled_counts and counts.listed == counts.fetched + counts.missing
    )
    assert (
        counts.missing_before_recovery
        > counts.missing
        == pending_df.select("numero").distinct().count()
    )


@pytest.mark.parametrize("block_size", [3, None])
def test_duplicate_listing_entries_do_not_duplicate_documents(
    spark, many_tasks, tmp_path, block_size
):
    # The order listing and retry responses are synthetic.
    entries = [
        (1, None),
        (1, "/o"),
        (1, "/o"),
        (1, "/o"),
        (2, ""),
        (None, "/o"),
        (3, "/o"),
        (4, "/o"),
        (5, "/o"),
    ]
    listing_body = json.dumps(
        [{"numero": numero, "resource_uri": uri} for numero, uri in entries]
    )
    retries = [(1, 1), (1, 2), (2, 3), (2, 3), (3, 3), (6, 5)]
    tables = {
        "api_pages": [
            {
                "endpoint": "pedido",
                "page_offset": 0,
                "http_status": 200,
                "body": listing_body,
            }
        ],
        "order_docs": [*map(document, (1, 1, 2, None, 4, 99)), document(4, seq=5)],
        "order_retries": [
            {"retry_round": r, "http_status": 200, "body": f'{{"numero": {n}}}'}
            for r, n in retries
        ],
    }
    source = SimpleNamespace(read=lambda name: raw(spark, name, tables[name]))
    extracted_df, counts = extract.extract_orders(source, str(tmp_path), block_size)
    assert extracted_df.columns == [*source.read("order_docs").columns, "retry_round"]
    expected = [(0, 1, 1), (0, 2, 1), (0, 5, 4), (0, 5, 4), (2, 3, 3), (2, 4, 3)]
    assert collect_sorted_rows(
        extracted_df, "retry_round", "seq", "numero"
    ) == expected and astuple(counts) == (5, 4, 2, 1)
    if block_size:
        archived = collect_sorted_rows(
            OrderArchive(spark, str(tmp_path)).read(), "block_no", "seq"
        )
        assert archived == [
            (1, 1),
            (1, 1),
            (1, 2),
            (1, 2),
            (2, 1),
            (2, 2),
            (3, 5),
            (3, 5),
        ]


def test_empty_listing_extracts_and_archives_no_orders(spark, tmp_path):
    source = SimpleNamespace(
        read=lambda name: raw(
            spark, name, [document(1)] if name == "order_docs" else []
        )
    )
    extracted_df, counts = extract.extract_orders(source, str(tmp_path))
    assert (
        extracted_df.count()
        == counts.listed
        == OrderArchive(spark, str(tmp_path)).read().count()
        == 0
    )


def test_incomplete_staging_leaves_warehouse_unchanged(spark, warehouse, tmp_path):
    warehouse.replace(CUSTOMERS_TABLE, spark.range(3))
    staging = Staging(spark, str(tmp_path))
    staging.write({CUSTOMERS_TABLE: spark.range(5)})
    with pytest.raises(IncompleteStagingError):
        refresh.load(staging, warehouse)
    assert warehouse.read(CUSTOMERS_TABLE).count() == 3


def test_json_refresh_resumes_after_staging_and_is_idempotent(
    spark, awkward_dir, warehouse, tmp_path, monkeypatch
):
    landing = JsonLanding(spark, str(tmp_path / "landing"))
    work_dir = str(tmp_path / "work")
    landing.copy_from(
        ParquetTables(spark, awkward_dir),
        ["api_pages", "order_retries", *refresh.TRANSFORM_INPUTS],
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "load", raise_interrupted)
        refresh.refresh(landing, work_dir, warehouse, run_id="monday")
    assert not warehouse.exists(CUSTOMERS_TABLE)

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "extract_orders", raise_interrupted)
        refresh.refresh(landing, work_dir, warehouse, run_id="monday")
    assert_matches_reference_sql(
        refresh.compute_control_totals(warehouse), "warehouse_refresh", awkward_dir
    )

    reports = refresh.refresh(landing, work_dir, warehouse, run_id="tuesday")
    assert all(report.rows_before == report.rows_after for report in reports)
    assert_matches_reference_sql(
        refresh.compute_control_totals(warehouse), "warehouse_refresh", awkward_dir
    )


def test_merge_orders_inserts_updates_and_deletes(spark, tmp_path):
    initial = [
        document(1, [(1, 1)]),
        document(2, [(2, 1), (3, 1)]),
        document(3, [(4, 1)]),
        document(None, [(5, 1)]),
    ]
    initial_df = sales_fact(raw(spark, "order_docs", initial))
    fact_table = KeyedTable(spark, str(tmp_path), initial_df.schema, ["id_pedido"])
    fact_table.upsert(initial_df)
    updates = [
        document(2, [(9, 1)]),
        document(2, [(6, 1)]),
        document(3),
        document(4, [(7, 1)]),
        document(None, [(8, 1)]),
    ]
    for expected_counts in ((1, 1, 1), (0, 2, 0)):
        assert (
            astuple(merges.merge_orders(fact_table, raw(spark, "order_docs", updates)))
            == expected_counts
        )
        assert collect_sorted_rows(fact_table.read(), "id_pedido", "id_produto") == [
            (None, 5),
            (1, 1),
            (2, 6),
            (4, 7),
        ]


def test_merge_customers_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), CUSTOMER, ["id"])
    table.upsert(
        raw(
            spark,
            "shop_customers",
            [{"id": 1, "nome": "A", "sexo": "f"}, {"id": 2, "nome": "B"}],
        )
    )
    body = json.dumps(
        [{"id": 3, "nome": "old"}, {"id": "1", "nome": "A"}, {"id": 3, "nome": "C"}]
    )
    pages_df = raw(
        spark, "api_pages", [{"endpoint": "cliente", "http_status": 200, "body": body}]
    )
    for expected_outcomes in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
        merged = collect_sorted_rows(
            merges.merge_customers(table, pages_df), "id", "nome", "sexo", "outcome"
        )
        assert merged == list(zip((1, 2, 3), "ABC", [None] * 3, expected_outcomes))


def test_upsert_load_summary_is_idempotent(spark, tmp_path):
    def make_load_df(month: int):
        sale = {"data_pedido": datetime(2024, 1, 5), "valor_subtotal_pedido": 10}
        return raw(
            spark,
            "order_facts",
            [{**sale, "inserted_at": datetime(2024, month, 9)}] * 2,
        )

    summary_table = KeyedTable(
        spark,
        str(tmp_path),
        revenue.summarize_loads(make_load_df(1)).schema,
        ["load_month"],
    )
    for month in (1, 3, 3):
        merges.upsert_load_summary(summary_table, make_load_df(month))
    restatements = collect_sorted_rows(
        revenue.compute_restatements(summary_table.read()),
        "load_month",
        "receita_liquida",
        "restated",
    )
    assert restatements == [(date(2024, 1, 1), 20, False), (date(2024, 3, 1), 40, True)]


def test_csv_folder_load_matches_export_table_load(
    spark, awkward_dir, warehouse, tmp_path
):
    for export in pq.read_table(f"{awkward_dir}/competitor_files.parquet").to_pylist():
        (tmp_path / export["feed"]).mkdir(exist_ok=True)
        (tmp_path / export["feed"] / f"{export['file_id']:04}.csv").write_bytes(
            export["csv_text"].encode()
        )
    folders = [str(tmp_path / name) for name in ("listings", "marketplace", "work")]
    for _ in range(2):
        report_df = competitors.load_export_folders(*folders, warehouse)
        assert_matches_reference_sql(report_df, "competitor_files_load", awkward_dir)
    quarantined = read_dataset(
        spark, str(tmp_path / "work"), competitors.QUARANTINED_FILES
    ).collect()
    assert len(quarantined) == sum(row.files_rejected for row in report_df.collect())
    assert {row.reason.split(":")[0] for row in quarantined} == {
        "colliding_columns",
        "missing_columns",
    }


def test_extra_listing_columns_are_preserved_in_wide_exports(spark):
    base_columns = ["price_brl", "cor", "lote", listings.UNNAMED_COLUMN]
    extra_columns = [f"c{n}" for n in range(600)]
    wide_csv = "price_brl,{0}\n3,{0}".format(",".join(extra_columns))
    csv_texts = [
        "Price (BRL),Cor,Lote\n1,Azul,007",
        "cor,price_brl,%\nNA,2,x",
        wide_csv,
    ]
    exports_df = raw(
        spark,
        "competitor_files",
        [{"feed": "listings", "csv_text": text} for text in csv_texts],
    )
    parsed_df = listings.parse_listing_exports(
        exports_df,
        csv_exports.materialize_export_validation(
            exports_df, competitors.REQUIRED_COLUMNS
        ),
    )
    assert sorted(parsed_df.dtypes) == sorted(
        (name, "string") for name in [*base_columns, *extra_columns]
    )
    expected = [
        (1, "Azul", "007", None, None),
        (2, None, None, "x", None),
        (3, None, None, None, "c599"),
    ]
    assert (
        collect_sorted_rows(listings.price_fact(parsed_df), *base_columns, "c599")
        == expected
    )


def test_large_export_is_read_in_chunks_and_counted_once(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    folders = [tmp_path / name for name in ("listings", "marketplace", "work")]
    for folder in folders:
        folder.mkdir()
    (folders[0] / "large.csv").write_text(
        "Price (BRL),Note\n" + "".join(f'{n},"a\n{n}"\n' for n in range(2_000))
    )
    report_df = competitors.load_export_folders(*map(str, folders), warehouse)
    assert collect_sorted_rows(report_df, "feed", "files_loaded", "row_count") == [
        ("listings", 1, 2_000),
        ("marketplace", 0, 0),
    ]
    assert collect_sorted_rows(warehouse.read(COMPETITOR_PRICES_TABLE)) == [
        (n, f"a\n{n}") for n in range(2_000)
    ]


def test_load_price_file_preserves_record_order(spark, warehouse, tmp_path):
    (tmp_path / "prices.csv").write_text(
        'Title,Price (BRL)\n"two\nlines","R$ 1.000,50"\n,\n\nlast,N/A'
    )
    fact_df = competitors.load_price_file(str(tmp_path / "prices.csv"), warehouse)
    assert fact_df.columns == ["record_no", "title", "price_brl"]
    assert collect_sorted_rows(fact_df) == [
        (1, "two\nlines", 1000.5),
        (2, None, None),
        (3, "last", None),
    ]


def test_failed_strict_load_preserves_existing_fact_table(spark, warehouse):
    listings_df = raw(
        spark, "competitor_listings", [{"price_brl": "R$ 5"}, {"price_brl": "N/A"}]
    )
    competitors.load_prices(listings_df, warehouse, strict=True)
    with pytest.raises(PySparkException, match="sob consulta"):
        competitors.load_prices(
            raw(spark, "competitor_listings", [{"price_brl": "sob consulta"}]),
            warehouse,
            True,
        )
    assert collect_sorted_rows(
        warehouse.read(COMPETITOR_PRICES_TABLE), "price_brl"
    ) == [(None,), (5,)]


def test_marketplace_lines_are_aggregated_and_invalid_lines_quarantined_unchanged(
    spark, warehouse, tmp_path
):
    columns = "id_pedido id_produto situacao_pedido cidade_cliente soma_de_preco_real soma_de_preco_frete_real".split()
    rows = [
        ("a", "p1", "delivered", None, "R$ 1.000,00", "R$ 10,00"),
        ("a", "p2", "DELIVERED", "Santos", "R$ 50,00", None),
        ("a", "p3", "canceled", "Recife", "R$ 5,00", "R$ 1,00"),
        ("b", "NA", "delivered", "Natal", "R$ 20,00", "grátis"),
        (None, "p1", "delivered", "Natal", "R$ 9,00", "R$ 1,00"),
    ]
    lines_df = raw(
        spark, "marketplace_lines", [dict(zip(columns, row)) for row in rows]
    )
    fact_df = competitors.load_marketplace(lines_df, warehouse).drop(
        "id_cliente", "data_pedido", "estado"
    )
    assert collect_sorted_rows(fact_df) == [
        ("a", "Santos", 1050, 10, 2, 525),
        ("b", "Natal", 20, 0, 0, None),
    ]
    assert collect_sorted_rows(
        competitors.quarantine_lines(lines_df, str(tmp_path)), *columns
    ) == [rows[3]]
    with pytest.raises(PySparkException, match="grátis"):
        competitors.load_marketplace(lines_df, warehouse, strict=True)
