"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.plans import expected
from vitrine.schemas import ARRIVAL_COLUMNS, RAW_TABLES

DEFAULT_TIMESTAMP = datetime(2024, 1, 1, 3)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a raw table's schema. Omitted columns are null, but ingestion metadata gets defaults."""
    schema = RAW_TABLES[table_name]
    records_with_defaults = [
        {
            **dict.fromkeys(ARRIVAL_COLUMNS, row_number),
            "fetched_at": DEFAULT_TIMESTAMP,
            "inserted_at": DEFAULT_TIMESTAMP,
            **record,
        }
        for row_number, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(records_with_defaults, to_arrow_schema(schema))


def raw(spark: SparkSession, table_name: str, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_raw_arrow_table(table_name, records), RAW_TABLES[table_name]
    )


def document(
    numero: int | None,
    items: Sequence[tuple] = (),
    methods: Sequence[str] = (),
    **fields,
) -> dict:
    """Build an order document from (product ID, quantity) items and payment method names."""
    return {
        "numero": numero,
        "itens": [
            {
                "produto": f"/api/v1/produto/{product_id}",
                "quantidade": Decimal(quantity),
            }
            for product_id, quantity in items
        ],
        "pagamentos": [{"forma_pagamento": {"nome": method}} for method in methods],
        **fields,
    }


def evaluate_expression(
    spark: SparkSession, expression: Column, *texts: str | None
) -> list:
    """Evaluate the expression for each input string, supplied as the ``text`` column."""
    return [
        row[0]
        for row in create_df(spark, "text string", [(text,) for text in texts])
        .select(expression)
        .collect()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _sort_key(row: Sequence) -> list:
    """Build a sort key that uses floats only as tiebreakers, so rounding errors cannot reorder rows."""
    without_floats = [0 if isinstance(value, float) else value for value in row]
    return [(value is not None, value) for value in (*without_floats, *row)]


def assert_same_rows(
    actual_rows: Iterable[Sequence], expected_rows: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected_rows)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in RAW_TABLES:
        path = Path(data_dir) / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def assert_matches_reference_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the query's reference SQL run in DuckDB."""
    expected_table = (
        connect_duckdb(data_dir).sql(expected.statement(query_name)).to_arrow_table()
    )
    actual_schema = df.schema.simpleString()
    expected_schema = from_arrow_schema(expected_table.schema, True).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(
        df.collect(), zip(*(column.to_pylist() for column in expected_table.columns))
    )
