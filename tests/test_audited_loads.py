"""Tests that batch loads and merges write exactly one audit entry per inserted row, even when interrupted."""

from collections import Counter

import pytest

from tests.support import document, connect_duckdb, raw, collect_sorted_rows
from vitrine.jobs.audited_loads import AuditedFactTable, summarize_audit_log
from vitrine.jobs.merges import merge_orders
from vitrine.plans import expected
from vitrine.plans.warehouse import audited_fact_loads
from vitrine.shop.sales_fact import FACT_COLUMNS
from vitrine.sources.batch_tables import KeyedTable


def make_fact_rows(spark, *order_ids: int | None):
    return raw(
        spark, "order_facts", [{"id_pedido": order_id} for order_id in order_ids]
    ).select(*FACT_COLUMNS)


def test_audit_log_matches_inserted_rows_for_each_load(spark, data_dir):
    inserted_rows_sql = f"""
        WITH documents AS ({expected.statement("latest_documents")})
        SELECT 1, id_pedido, id_cliente FROM order_facts
        UNION ALL SELECT 2, id_pedido, id_cliente FROM ({expected.statement("sales_of_documents")})
    """
    audit_rows = audited_fact_loads(spark, data_dir).collect()
    assert {row[:3]: row.entry_count for row in audit_rows} == Counter(
        connect_duckdb(data_dir).sql(inserted_rows_sql).fetchall()
    )
    first_load, second_load = (
        [row for row in audit_rows if row.load_no == load_no] for load_no in (1, 2)
    )
    assert max(row.last_id for row in first_load) < min(
        row.first_id for row in second_load
    )
    assert (
        len({row.data_log for row in audit_rows}) == 2
        and first_load[0].data_log < second_load[0].data_log
    )


def test_retry_completes_interrupted_load_idempotently(
    spark, warehouse, tmp_path, monkeypatch
):
    def open_fact_table() -> AuditedFactTable:
        return AuditedFactTable(str(tmp_path), make_fact_rows(spark).schema, warehouse)

    def raise_interrupted(*_):
        raise InterruptedError

    documents_df = raw(spark, "order_docs", [document(1, [(7, 1)]), document(2)])
    assert open_fact_table().insert(make_fact_rows(spark, 1, 1, 2, None), load_no=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        merge_orders(open_fact_table(), documents_df, load_no=2)
    entries_before_retry = collect_sorted_rows(summarize_audit_log(warehouse))
    with pytest.raises(RuntimeError, match="Load 2"):
        open_fact_table().insert(make_fact_rows(spark, 3), load_no=3)

    for _ in range(2):
        merge_orders(open_fact_table(), documents_df, load_no=2)
        assert not open_fact_table().insert(
            make_fact_rows(spark, 1, 1, 2, None), load_no=1
        )
    assert collect_sorted_rows(summarize_audit_log(warehouse)) == entries_before_retry

    open_fact_table().insert(make_fact_rows(spark, 1, None), load_no=3)
    assert collect_sorted_rows(open_fact_table().read(), "id_pedido") == [
        (None,),
        (None,),
        (1,),
        (1,),
    ]
    counts = collect_sorted_rows(
        summarize_audit_log(warehouse), "load_no", "pedido_id", "entry_count"
    )
    assert counts == [
        (1, None, 1),
        (1, 1, 2),
        (1, 2, 1),
        (2, 1, 1),
        (3, None, 1),
        (3, 1, 1),
    ]
