"""End-to-end tests that invoke the CLI as a scheduler would."""

import pytest

from tests.support import assert_matches_reference_sql, collect_sorted_rows
from vitrine.cli import main
from vitrine.market.listings import price_fact
from vitrine.session import LARGE_STATE_SETTINGS
from vitrine.sources.database import Database
from vitrine.sources.datasets import read_dataset
from vitrine.sources.raw import read_table
from vitrine.sources.warehouse import (
    COMPETITOR_PRICES_TABLE,
    MARKETPLACE_ORDERS_TABLE,
    Warehouse,
)
from vitrine.streaming.inbox import Inbox


@pytest.fixture(autouse=True)
def restore_state_settings(configure):
    """Restore the state settings after each test, since the CLI changes them on the shared session."""
    configure(LARGE_STATE_SETTINGS)


def options(**values) -> list[str]:
    return [f"--{name}={value}" for name, value in values.items()]


def test_nightly_jobs_run_end_to_end(spark, small_dir, tmp_path, configure, capsys):
    warehouse_args = options(warehouse=tmp_path / "warehouse", namespace="night")
    main(
        [
            "refresh",
            *options(raw=small_dir, work=tmp_path / "work"),
            *warehouse_args,
            "--archive",
        ]
    )
    main(["forecast", *warehouse_args, "--horizon=3", "--anchor=month_end"])
    assert "2024-07-31" in capsys.readouterr().out

    query = "SELECT count(*) FROM {tabela_previsao} WHERE data > :day"
    main(
        [
            "sql",
            query,
            *warehouse_args,
            *options(parameters='{"day": "2024-05-01"}', output=tmp_path / "answer"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "answer")).collect() == [(3,)]

    database = Database.in_memory(spark)
    configure({"spark.vitrine.jdbc.url": database.url})
    main(["publish", "produtos", "itens_pedidos", *warehouse_args])
    main(["forecast-database", "--horizon=4"])
    assert "2024-09-01" in capsys.readouterr().out
    assert_matches_reference_sql(
        database.read("produtos", split_by="id_produto"), "dim_products", small_dir
    )


def test_etl_steps_run_separately(spark, small_dir, tmp_path):
    main(["extract", *options(raw=small_dir, work=tmp_path / "work")])
    pending_df = read_dataset(spark, str(tmp_path / "work"), "pending_orders")
    assert_matches_reference_sql(pending_df, "reconcile_orders", small_dir)
    main(["transform", *options(raw=small_dir, staging=tmp_path / "staging")])
    main(
        [
            "load",
            *options(
                staging=tmp_path / "staging",
                warehouse=tmp_path / "warehouse",
                namespace="steps",
            ),
        ]
    )
    customers_df = Warehouse(spark, str(tmp_path / "warehouse"), "steps").read(
        "clientes"
    )
    assert_matches_reference_sql(customers_df, "dim_customers", small_dir)


@pytest.mark.parametrize("flags", [[], ["--uniform"]])
def test_competitor_files_are_loaded(spark, small_dir, warehouse, tmp_path, flags):
    for feed, table in (
        ("listings", "competitor_listings"),
        ("marketplace", "marketplace_lines"),
    ):
        feed_df = read_table(spark, small_dir, table).orderBy("line_no").drop("line_no")
        (tmp_path / feed).mkdir()
        feed_df.toPandas().rename(columns=str.title).to_csv(
            tmp_path / feed / "export of maio.csv", index=False
        )
    dirs = {name: tmp_path / name for name in ("listings", "marketplace", "work")}
    main(
        [
            "competitors",
            *options(warehouse=warehouse.folder, namespace=warehouse.namespace, **dirs),
            *flags,
        ]
    )
    assert_matches_reference_sql(
        warehouse.read(MARKETPLACE_ORDERS_TABLE), "fact_marketplace_orders", small_dir
    )
    prices_df = price_fact(read_table(spark, small_dir, "competitor_listings")).drop(
        "line_no"
    )
    assert collect_sorted_rows(
        warehouse.read(COMPETITOR_PRICES_TABLE), *prices_df.columns
    ) == collect_sorted_rows(prices_df)


def test_stream_processes_inbox_backlog(spark, small_dir, tmp_path):
    Inbox(spark, str(tmp_path / "inbox"), "order_facts").deliver(
        read_table(spark, small_dir, "order_facts")
    )
    dirs = {name: tmp_path / name for name in ("inbox", "work", "warehouse", "output")}
    main(
        [
            "stream",
            "category-leaders",
            *options(raw=small_dir, namespace="streamed", **dirs),
        ]
    )
    assert_matches_reference_sql(
        spark.read.parquet(str(dirs["output"])), "stream_top_products", small_dir
    )


def test_query_command_lists_queries_and_prints_results(spark, small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "The best-selling products by units." in capsys.readouterr().out
    main(["query", "top_products", *options(raw=small_dir)])
    assert "total_vendido" in capsys.readouterr().out
