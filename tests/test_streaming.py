"""Tests for streaming jobs under restarts, replays, empty batches and out-of-order arrival."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_reference_sql,
    document,
    create_df,
    raw,
    collect_sorted_rows,
)
from vitrine.plans.streams import audit_log_stream
from vitrine.sources import batch_tables, files
from vitrine.sources.raw import ParquetTables, read_table
from vitrine.sources.warehouse import Warehouse
from vitrine.streaming import setups
from vitrine.streaming.audit import AuditLog
from vitrine.streaming.backfill import ARRIVAL_ORDER_COLUMNS, split_by_arrival_order
from vitrine.streaming.inbox import Inbox

ORDER_INDEPENDENT_JOBS = {
    "stream_competitor_files": setups.LISTING_PRICES,
    "stream_daily_sales": setups.DAILY_SALES,
    "stream_marketplace_orders": setups.MARKETPLACE_ORDERS,
    "stream_monthly_revenue": setups.MONTHLY_REVENUE,
    "stream_order_state": setups.ORDER_STATE,
    "stream_pending_orders": setups.PENDING_ORDERS,
    "stream_top_products": setups.CATEGORY_LEADERS,
}


class StreamingJobRunner:
    """Test harness that feeds rows to a streaming job and restarts the job on every run."""

    def __init__(self, setup, context, inbox_folder):
        self.setup = setup
        self.places = context
        self.inbox_folder = inbox_folder

    def deliver(self, *input_dfs):
        for table, df in zip(self.setup.tables, input_dfs):
            Inbox(df.sparkSession, self.inbox_folder, table).deliver(df)
        return self

    def run(self):
        job = self.setup.on_inboxes(self.inbox_folder, self.places)
        job.catch_up()
        return job

    def crash_before_commit(self):
        """Fail after the batch is written but before Spark commits it, so the next run replays it."""
        job = self.setup.on_inboxes(self.inbox_folder, self.places)
        original_store = job.store

        def store_and_fail(batch_df, batch_no):
            original_store(batch_df, batch_no)
            raise InterruptedError("stopped by the test")

        job.store = store_and_fail
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up()
        return self


@pytest.fixture
def runner(spark, awkward_dir, warehouse, tmp_path):
    context = setups.StreamPlaces(
        str(tmp_path / "job"), warehouse, ParquetTables(spark, awkward_dir)
    )
    return lambda setup: StreamingJobRunner(setup, context, str(tmp_path / "inbox"))


@pytest.mark.parametrize("query", ORDER_INDEPENDENT_JOBS)
def test_matches_reference_after_out_of_order_batches_and_crash(
    spark, awkward_dir, runner, query
):
    stream = runner(ORDER_INDEPENDENT_JOBS[query])
    tables = [
        (read_table(spark, awkward_dir, name), ARRIVAL_ORDER_COLUMNS[name])
        for name in stream.setup.tables
    ]
    first, second, third = zip(
        *[split_by_arrival_order(df, arrival_order, 3) for df, arrival_order in tables]
    )
    stream.deliver(*third).run()
    stream.deliver(*second).crash_before_commit()
    assert_matches_reference_sql(
        stream.deliver(*first).run().read(), query, awkward_dir
    )


def test_audit_log_has_one_entry_per_inserted_row(spark, data_dir):
    log_df = audit_log_stream(spark, data_dir)
    assert (
        log_df.schema.simpleString()
        == "struct<id:bigint,pedido_id:bigint,cliente_id:bigint,data_log:timestamp_ntz>"
    )
    entries = sorted(log_df.collect())
    inserted_rows = (
        read_table(spark, data_dir, "order_facts")
        .select("id_pedido", "id_cliente")
        .collect()
    )
    assert Counter(entry[1:3] for entry in entries) == Counter(
        map(tuple, inserted_rows)
    )
    assert entries[0].id > 0 and len({entry.id for entry in entries}) == len(entries)
    timestamps = [entry.data_log for entry in entries]
    assert timestamps == sorted(timestamps) and len(set(timestamps)) == 3


def test_audit_log_is_append_only_and_idempotent(spark, runner):
    def create_facts(*order_ids):
        return raw(
            spark, "order_facts", [{"id_pedido": order_id} for order_id in order_ids]
        )

    stream = runner(setups.AUDIT_LOG)
    initial_entries = collect_sorted_rows(
        stream.deliver(create_facts(1, 1, None).repartition(3)).run().read()
    )
    assert (
        len(initial_entries) == 3
        and collect_sorted_rows(stream.run().read()) == initial_entries
    )
    stream.deliver(create_facts()).run()
    final_entries = collect_sorted_rows(
        stream.deliver(create_facts(2, 2)).crash_before_commit().run().read()
    )
    assert final_entries[:3] == initial_entries and [
        entry[1] for entry in final_entries[3:]
    ] == [2, 2]
    assert len({entry[0] for entry in final_entries}) == 5

    warehouse_without_metastore = Warehouse(
        spark, stream.places.warehouse.folder, "later_session"
    )
    assert (
        collect_sorted_rows(
            warehouse_without_metastore.query(
                "SELECT id, pedido_id, cliente_id, data_log FROM {log_pedidos}"
            )
        )
        == final_entries
    )


def test_appends_and_logs_only_first_document_per_order(spark, runner):
    def create_documents(start_seq, *orders):
        return raw(
            spark,
            "order_docs",
            [{**order, "seq": start_seq + i} for i, order in enumerate(orders)],
        )

    stream = runner(setups.NEW_ORDER_FACTS)
    stream.deliver(
        create_documents(
            0, document(1, [(7, 1)] * 2), document(1, [(8, 1)]), document(2)
        )
    ).run()
    stream.deliver(
        create_documents(
            10, document(2, [(8, 1)]), document(3, [(9, 1)]), document(None, [(8, 1)])
        )
    )
    job = (
        stream.crash_before_commit()
        .deliver(create_documents(20, document(3, [(8, 1)])))
        .run()
    )
    assert collect_sorted_rows(job.read(), "id_pedido", "id_produto") == [
        (1, 7),
        (1, 7),
        (3, 9),
    ]
    assert collect_sorted_rows(job.audit_log.read(), "pedido_id") == [(1,), (1,), (3,)]
    assert collect_sorted_rows(job.read_set_aside(), "seq") == [(12,)]


def test_routes_late_and_undated_rows_to_side_output(spark, runner):
    ordered_at = datetime(2024, 3, 1, 12)
    delays = [timedelta(hours=168), timedelta(hours=168, microseconds=1)]
    rows = [
        {"id_pedido": i, "data_pedido": ordered_at, "inserted_at": ordered_at + delay}
        for i, delay in enumerate(delays)
    ]
    job = (
        runner(setups.DAILY_SALES)
        .deliver(raw(spark, "order_facts", [*rows, {"id_pedido": 2}]))
        .run()
    )
    assert collect_sorted_rows(job.read()) == [(ordered_at.date(), 1, 1, 0, 1)]
    assert collect_sorted_rows(job.read_set_aside(), "id_pedido", "reason") == [
        (1, "late"),
        (2, "undated"),
    ]


def get_keys_rewritten_by_second_batch(spark, job, key_column: str) -> list[tuple]:
    return collect_sorted_rows(
        spark.read.parquet(f"{job.folder}/table/changes/batch_no=1/v000001")
        .select(key_column)
        .distinct()
    )


def test_late_row_rewrites_only_affected_day(spark, runner):
    def create_sales(*orders: tuple[int, int, int]):
        rows = [
            (order_id, datetime(2024, 3, order_day), datetime(2024, 3, insert_day))
            for order_id, order_day, insert_day in orders
        ]
        return raw(
            spark,
            "order_facts",
            [
                dict(zip(("id_pedido", "data_pedido", "inserted_at"), row))
                for row in rows
            ],
        )

    stream = runner(setups.DAILY_SALES)
    stream.deliver(create_sales(*[(day, day, day) for day in range(1, 21)])).run()
    job = stream.deliver(create_sales((50, 1, 20), (20, 20, 20), (51, 20, 20))).run()
    assert [
        day.day for (day,) in get_keys_rewritten_by_second_batch(spark, job, "dia")
    ] == [1, 20]
    first, *_, last = collect_sorted_rows(
        job.read(), "dia", "row_count", "order_count", "late_rows"
    )
    assert (first[1:], last[1:]) == ((1, 1, 1), (3, 2, 0))


def test_reranks_only_affected_categories(spark, runner):
    def create_sales(units_by_product: dict[int, int]):
        return raw(
            spark,
            "order_facts",
            [
                {"id_produto": product_id, "qtd_produto": units}
                for product_id, units in units_by_product.items()
            ],
        )

    stream = runner(setups.CATEGORY_LEADERS)
    stream.places.categories = create_df(
        spark, "id_produto long, categoria string", enumerate("AAAAAABB")
    )
    stream.deliver(
        create_sales({product_id: 10 + product_id for product_id in range(8)})
    ).run()
    job = stream.deliver(create_sales({5: -15})).run()
    assert get_keys_rewritten_by_second_batch(spark, job, "categoria") == [("A",)]
    assert [
        product_id
        for *_, product_id in collect_sorted_rows(job.read().drop("total_vendido"))
    ] == [4, 3, 2, 1, 0, 7, 6]


def test_file_listing_cost_stays_constant_as_audit_log_grows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batch_tables, "REMEMBERED_BATCHES", 2)
    original_child_names = files.child_names
    listed_names = []
    monkeypatch.setattr(
        files,
        "child_names",
        lambda *args: listed_names.extend(names := original_child_names(*args))
        or names,
    )
    inserted_df = raw(spark, "order_facts", [{"id_pedido": 1}])
    listing_counts = []
    for batch_no in range(7):
        listed_names.clear()
        AuditLog(warehouse).record(inserted_df, batch_no)
        AuditLog(Warehouse(spark, warehouse.folder, "without_a_metastore"))
        listing_counts.append(len(listed_names))
    assert len(set(listing_counts[1:])) == 1
    assert (
        Warehouse(spark, warehouse.folder, "without_a_metastore")
        .read("log_pedidos")
        .count()
        == 7
    )


def test_quarantines_invalid_exports_once(spark, runner):
    # Synthetic exports: one valid, one missing the listing code, and one with colliding column names.
    csv_texts = [
        "Listing Code,Price (BRL)\nc1,5",
        "Price (BRL)\n5",
        "listing_code,price_brl,Price BRL\nc1,1,2",
    ]
    stream = runner(setups.LISTING_PRICES)
    stream.deliver(
        raw(
            spark,
            "competitor_files",
            [{"feed": "listings", "csv_text": text} for text in csv_texts],
        )
    ).run()
    job = stream.run()
    assert collect_sorted_rows(job.read()) == [("c1", 5, 1, 5, 1)]
    expected_reasons = [(2, "missing_columns: listing_code"), (3, "colliding_columns")]
    assert (
        collect_sorted_rows(job.read_set_aside(), "file_id", "reason")
        == expected_reasons
    )


def test_polling_job_ingests_new_files_while_running(spark, runner):
    stream = runner(setups.ORDER_STATE)
    job = stream.setup.on_inboxes(stream.inbox_folder, stream.places)
    (query,) = job.start(every="100 milliseconds")
    try:
        for seq in (1, 2):
            stream.deliver(raw(spark, "order_docs", [document(7, seq=seq)]))
            query.processAllAvailable()
            assert collect_sorted_rows(
                job.read(), "numero", "last_seq", "doc_count"
            ) == [(7, seq, seq)]
    finally:
        query.stop()
