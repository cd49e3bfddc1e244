"""Tests for readers and writers. The malformed files, responses and credentials are synthetic."""

import json
import random
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.support import create_df, raw, collect_sorted_rows
from vitrine import scratch
from vitrine.schemas import RAW_TABLES
from vitrine.sources import api, csv_exports, csv_files, files
from vitrine.sources.batch_tables import BatchLog, KeyedTable
from vitrine.sources.database import Database
from vitrine.sources.raw import JsonLanding, ParquetTables
from vitrine.sources.staging import IncompleteStagingError, Staging
from vitrine.sources.warehouse import Warehouse

KEY_VALUE_SCHEMA = "k int, v string"


def page(body, status=200) -> dict:
    text = body if isinstance(body, str) else json.dumps(body)
    return {"endpoint": "pedido", "page_offset": 0, "http_status": status, "body": text}


def test_record_index_unwraps_all_envelope_formats_and_skips_bad_pages(spark):
    bodies = [
        {"objects": [{"numero": 1}], "results": [{"numero": 9}]},
        {"objects": [], "meta": {"limit": 20}},
        '{"objects": [{"numero": 9}',
        {"objects": [], "results": [{"numero": "2"}]},
        [{"numero": 3}, None],
    ]
    pages_df = raw(
        spark,
        "api_pages",
        [*map(page, bodies), page([{"numero": 9}], 500), page("", None)],
    )
    assert collect_sorted_rows(
        api.record_index(pages_df), "page_id", "record_pos", "record_id"
    ) == [
        (1, 0, 1),
        (4, 0, 2),
        (5, 0, 3),
        (5, 1, None),
    ]
    expected_reasons = [(3, "corrupt_body"), (6, "http_error"), (7, "http_error")]
    assert (
        collect_sorted_rows(api.bad_pages(pages_df), "page_id", "reason")
        == expected_reasons
    )


def test_strict_mode_raises_on_bad_page(spark):
    assert (
        api.record_index(
            raw(spark, "api_pages", [page([{}]), page({})]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="Bad page 2: corrupt_body"):
        api.record_index(
            raw(spark, "api_pages", [page([{}]), page("<html>")]), strict=True
        ).count()


def test_each_response_is_parsed_or_quarantined(spark):
    responses = [
        (200, '{"numero": "7"}'),
        (200, "{}"),
        (200, '{"numero": 7'),
        (404, '{"numero": 7}'),
    ]
    responses_df = raw(
        spark,
        "order_retries",
        [{"http_status": status, "body": body} for status, body in responses],
    )
    assert collect_sorted_rows(api.order_documents(responses_df), "seq", "numero") == [
        (1, 7)
    ]
    assert collect_sorted_rows(
        api.get_rejected_responses(responses_df), "seq", "body", "reason"
    ) == [
        (2, "{}", "no_order_number"),
        (3, '{"numero": 7', "corrupt_body"),
        (4, '{"numero": 7}', "http_error"),
    ]


@pytest.mark.parametrize("session_allows_repeats", ["false", "true"])
def test_unknown_field_values_do_not_drop_pages_or_orders(
    spark, configure, session_allows_repeats
):
    configure({"spark.sql.variant.allowDuplicateKeys": session_allows_repeats})
    unknown_field_values = [
        '{"a": 1, "a": 2}',
        f'"{"x" * 21_000_000}"',
        "9" * 1_100,
        "[" * 1_200 + "]" * 1_200,
    ]
    valid_bodies = [
        f'{{"numero": 0, "obs": {value}, "numero": 7, "valor_total": 10.005}}'
        for value in unknown_field_values
    ]
    malformed_bodies = [
        valid_bodies[0][:-1],
        valid_bodies[0] + " trailing",
        valid_bodies[0].replace("10.005", "NaN"),
    ]

    responses_df = raw(
        spark,
        "order_retries",
        [
            {"http_status": 200, "body": body}
            for body in valid_bodies + malformed_bodies
        ],
    )
    assert (
        collect_sorted_rows(api.order_documents(responses_df), "numero", "valor_total")
        == [(7, Decimal("10.01"))] * 4
    )
    pages_df = raw(
        spark,
        "api_pages",
        [page(f'{{"objects": [{body}]}}') for body in valid_bodies + malformed_bodies],
    )
    assert collect_sorted_rows(api.record_index(pages_df), "page_id", "record_id") == [
        (1, 7),
        (2, 7),
        (3, 7),
        (4, 7),
    ]
    for quarantined_df in (
        api.bad_pages(pages_df),
        api.get_rejected_responses(responses_df),
    ):
        assert collect_sorted_rows(quarantined_df, "reason") == [("corrupt_body",)] * 3


def test_oversized_schema_field_has_distinct_rejection_reason(spark):
    pages_df = raw(
        spark,
        "api_pages",
        [page([{"nome": "x" * 21_000_000}]), page(f'[{{"numero": {"9" * 1_100}}}]')],
    )
    assert collect_sorted_rows(api.bad_pages(pages_df), "page_id", "reason") == [
        (1, "oversized_field")
    ]
    assert collect_sorted_rows(api.record_index(pages_df), "page_id", "record_id") == [
        (2, None)
    ]


def test_json_lines_round_trip_preserves_values(spark, awkward_dir, tmp_path):
    parquet_source = ParquetTables(spark, awkward_dir)
    json_source = JsonLanding(spark, str(tmp_path))
    json_source.copy_from(parquet_source, list(RAW_TABLES))
    for name in RAW_TABLES:
        assert sorted(map(repr, json_source.read(name).collect())) == sorted(
            map(repr, parquet_source.read(name).collect())
        )


def test_json_lines_source_accepts_quoted_numbers_and_missing_fields(spark, tmp_path):
    (tmp_path / "shop_prices").mkdir()
    json_path = tmp_path / "shop_prices" / "night.json"
    json_path.write_text(
        '{"seq": "1", "cheio": "9.995", "other": 1}\n{"seq": 2, "cheio": 10, "promocional": "none"}\n'
    )
    json_source = JsonLanding(spark, str(tmp_path))
    assert collect_sorted_rows(json_source.read("shop_prices")) == [
        (1, None, 10, None),
        (2, None, 10, None),
    ]
    json_path.write_text('{"seq": 1')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        json_source.scan("shop_prices").collect()


def test_uniform_csv_is_read_as_strings_in_file_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text("Código,Preço (R$)\n3,x\n")
    (tmp_path / "a.csv").write_bytes(
        '\ufeffCódigo,Preço (R$)\r\n007,"1,5 ""a""\nb\\"\r\n2,N/A\r\n'.encode()
    )
    csv_df = (
        csv_exports.read_uniform_csv(spark, str(tmp_path))
        .orderBy("line_no")
        .drop("line_no")
    )
    assert csv_df.columns == ["codigo", "preco_r"]
    assert csv_df.collect() == [("007", '1,5 "a"\nb\\'), ("2", None), ("3", "x")]


@pytest.mark.parametrize("range_bytes", [23, 101, 2_000])
def test_csv_parsing_is_independent_of_split_boundaries(
    spark, tmp_path, configure, range_bytes
):
    def quote_cell(cell: str) -> str:
        needs_quotes = cell.startswith('"') or any(char in cell for char in ",\r\n")
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell

    rng = random.Random(1)
    fragments = [
        "a",
        " ",
        "ç😀",
        ",",
        '"',
        '"',
        "\n",
        "\r\n",
        "\\",
        "\n\nlong line" * 3,
    ]
    records = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(3)]
        for _ in range(120)
    ]
    text = "".join(
        ",".join(map(quote_cell, record)) + rng.choice(["\n", "\r\n", "\n\r\n"])
        for record in records
    )
    path = tmp_path / "large.csv"
    path.write_bytes(f'\ufeff"First\nname",B,C\n{text}'.encode())

    configure({"spark.sql.files.maxPartitionBytes": str(range_bytes)})
    assert csv_files.scan_lines(spark.read, str(path)).rdd.getNumPartitions() > 1
    actual = collect_sorted_rows(
        csv_exports.read_uniform_csv(spark, str(path)),
        "line_no.record_no",
        "first_name",
        "b",
        "c",
    )
    assert actual == [
        (record_no, *[cell or None for cell in record])
        for record_no, record in enumerate(records, start=1)
    ]


def test_uniform_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("b,a\n1,2\n")
    with pytest.raises(ValueError, match="one header"):
        csv_exports.read_uniform_csv(spark, str(tmp_path))


def test_staging_read_raises_on_missing_table_or_partial_write(spark, tmp_path):
    staging = Staging(spark, str(tmp_path))
    df = create_df(spark, "cpf string", [("00000000001",)])
    staging.write({"a": df}, run_id="monday")
    assert staging.holds_run("monday") and not staging.holds_run("tuesday")
    assert staging.read(["a"])["a"].collect() == [("00000000001",)]
    with pytest.raises(IncompleteStagingError, match="b"):
        staging.read(["a", "b"])

    with pytest.raises(PySparkException):
        staging.write(
            {"a": df, "b": df.selectExpr("CAST(raise_error(cpf) AS INT) AS n")},
            run_id="tuesday",
        )
    with pytest.raises(IncompleteStagingError, match="did not finish"):
        staging.read(["a"])


def test_replace_overwrites_schema_and_append_preserves_rows(spark, warehouse):
    warehouse.append("t", create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    assert collect_sorted_rows(
        warehouse.append("t", create_df(spark, "v string, k int", [("b", 2)]))
    ) == [(1, "a"), (2, "b")]
    assert warehouse.replace(
        "t", create_df(spark, "n int", [(3,)])
    ).first().asDict() == {"n": 3}
    with pytest.raises(LookupError):
        warehouse.read("absent")
    with pytest.raises(ValueError):
        warehouse.replace("../t", create_df(spark, KEY_VALUE_SCHEMA, []))


def test_replace_preserves_existing_files_and_readers(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "notes.txt").write_text("keep me")
    warehouse = Warehouse(spark, str(tmp_path), "borrowed")
    previous_df = warehouse.replace("t", spark.range(1))
    paths_before = set(tmp_path.rglob("*"))
    assert warehouse.replace("t", spark.range(2)).count() == 2
    assert paths_before <= set(tmp_path.rglob("*")) and previous_df.count() == 1


def test_replace_rejects_catalog_table_at_different_location(spark, tmp_path):
    owner_warehouse, other_warehouse = (
        Warehouse(spark, str(tmp_path / folder), "shared")
        for folder in ("their tables", "ours")
    )
    owner_warehouse.replace("t", spark.range(1))
    with pytest.raises(FileExistsError):
        other_warehouse.replace("t", spark.range(2))
    assert owner_warehouse.replace("t", spark.range(3)).count() == 3


def test_existing_tables_are_discovered_without_metastore(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "first_session").append(
        "t", create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    )
    assert (
        Warehouse(spark, str(tmp_path), "second_session")
        .append("t", create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
        .count()
        == 2
    )


def test_catalog_table_name_can_be_overridden(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "renaming", {"t": "known_to_dashboards"}).replace(
        "t", spark.range(2)
    )
    assert spark.table("renaming.known_to_dashboards").count() == 2


def test_replace_rows_preserves_column_types_and_query_binds_parameters(
    spark, warehouse
):
    for value in ("old", "it's {t}"):
        warehouse.ensure_table("t", StructType.fromDDL("k bigint, v string"))
        warehouse.replace_rows("t", create_df(spark, "v string, k int", [(value, 1)]))
    result_df = warehouse.query(
        "SELECT k, v = :wanted AS found FROM {t}", {"wanted": "it's {t}"}
    )
    assert result_df.dtypes[0] == ("k", "bigint") and result_df.collect() == [(1, True)]


def test_database_round_trip_preserves_rows_and_values(spark):
    ddl = "k long, name string, amount decimal(18,4), at timestamp_ntz"
    records = [
        (
            1,
            "Calça 😀 " + "x" * 40_000,
            Decimal("-0.0001"),
            datetime(2024, 1, 31, 23, 30, 0, 123456),
        ),
        (2**62, "", Decimal("99999999999999.9999"), None),
        (None, None, None, None),
    ]
    database = Database.in_memory(spark)
    database.replace("round_trip", create_df(spark, KEY_VALUE_SCHEMA, [(9, "old")]))
    database.replace("round_trip", create_df(spark, ddl, records))
    database.append("round_trip", create_df(spark, ddl, records))
    stored_df = database.read("round_trip", split_by="k")
    assert stored_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        create_df(spark, ddl, records * 2)
    )


def test_database_writes_are_atomic_under_task_retries_and_failures(spark, monkeypatch):
    database = Database.in_memory(spark)
    numbers_df = spark.range(0, 8, 1, 4)
    original_write = Database._write
    pending_retries = [numbers_df.limit(2)]

    def write_with_task_retry(self, table, df, mode):
        original_write(self, table, df, mode)
        if mode == "overwrite" and pending_retries:
            original_write(self, table, pending_retries.pop(), "append")

    monkeypatch.setattr(Database, "_write", write_with_task_retry)
    database.append("numbers", numbers_df)
    for failing_write in (database.append, database.replace):
        with pytest.raises(PySparkException):
            failing_write("numbers", numbers_df.selectExpr("id div (7 - id) AS id"))
    assert not pending_retries and collect_sorted_rows(
        database.read("numbers", split_by="id")
    ) == collect_sorted_rows(numbers_df)
    assert (
        database.query(
            "SELECT tablename FROM sys.systables WHERE tablename LIKE 'NUMBERS%'"
        ).count()
        == 1
    )


def test_database_reads_session_config_and_omits_password_from_repr(spark, configure):
    with pytest.raises(ValueError, match="spark.vitrine.jdbc.url"):
        Database.from_settings(spark)
    configure(
        {
            "spark.vitrine.jdbc.url": "jdbc:example://db",
            "spark.vitrine.jdbc.password": "made-up",
        }
    )
    database = Database.from_settings(spark)
    assert (database.url, database.options) == (
        "jdbc:example://db",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)


def test_batch_log_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA))
    assert log.read().count() == 0
    log.append(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]), 0)
    log.append(create_df(spark, KEY_VALUE_SCHEMA, [(1, "again")]), 0)
    (tmp_path / "batch_no=1" / "v000001").mkdir(parents=True)
    (tmp_path / "batch_no=1" / "v000001" / "part-0.parquet").write_text(
        "left by a stopped write"
    )
    assert collect_sorted_rows(log.read()) == [(1, "a")]
    log.append(create_df(spark, KEY_VALUE_SCHEMA, [(2, "b")]), 1)
    assert collect_sorted_rows(log.read()) == [
        (1, "a"),
        (2, "b"),
    ] and collect_sorted_rows(log.read_latest()) == [(2, "b")]
    files.write_text_file(spark, str(tmp_path / "_recent_batches"), "0")
    assert log.batches() == [0, 1]


@pytest.mark.parametrize("snapshot_every", [1, 2, 32])
def test_keyed_table_upsert_replaces_and_deletes_all_rows_for_key(
    spark, tmp_path, snapshot_every
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark,
            str(tmp_path),
            StructType.fromDDL(KEY_VALUE_SCHEMA),
            ["k"],
            snapshot_every,
        )

    open_table().upsert(
        create_df(
            spark,
            KEY_VALUE_SCHEMA,
            [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")],
        )
    )
    open_table().upsert(
        create_df(spark, KEY_VALUE_SCHEMA, [(2, "f"), (4, "g")]),
        deleted=create_df(spark, "k int", [(3,)]),
    )
    assert collect_sorted_rows(open_table().read()) == [
        (None, "e"),
        (1, "a"),
        (1, "a"),
        (2, "f"),
        (4, "g"),
    ]
    open_table().upsert(
        create_df(spark, KEY_VALUE_SCHEMA, [(3, "h"), (None, "i")]),
        deleted=create_df(spark, "k int", [(4,)]),
    )
    assert not open_table().upsert(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "replayed")]), batch_no=2
    )
    assert collect_sorted_rows(open_table().read()) == [
        (None, "i"),
        (1, "a"),
        (1, "a"),
        (2, "f"),
        (3, "h"),
    ]


def test_scratch_folder_is_created_under_checkpoint_dir(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert scratch.create_scratch_folder(spark).startswith(f"file:{tmp_path}/")


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
