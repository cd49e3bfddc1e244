"""Readers for raw tables stored as Parquet, landed JSON Lines or API pages. All use explicit schemas."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    struct,
)

from vitrine.functions import json_values, uris
from vitrine.operators.running import with_row_number
from vitrine.schemas import ARRIVAL_COLUMNS, RAW_TABLES
from vitrine.scratch import store
from vitrine.session import run_concurrently
from vitrine.sources import api, files
from vitrine.sources.pages import ENDPOINTS

# By default, Spark writes TIMESTAMP_NTZ values with only millisecond precision.
JSON_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_LISTING_TABLES = ("shop_customers", "shop_products", "shop_prices")


class RawSource(Protocol):
    """Interface through which jobs read raw tables."""

    def read(self, name: str) -> DataFrame: ...


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table at ``<folder>/<name>.parquet``, which may be a file or a folder of files."""
    return spark.read.schema(RAW_TABLES[name]).parquet(
        files.join(folder, f"{name}.parquet")
    )


@dataclass(frozen=True)
class ParquetTables:
    """A folder with one Parquet file or subfolder per raw table."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


@dataclass(frozen=True)
class JsonLanding:
    """A folder with one subfolder of JSON Lines files per raw table."""

    spark: SparkSession
    folder: str
    _parsed: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table as of the first read. It is parsed once and cached as Parquet for later scans.

        If any record has no arrival sequence number, as with records landed directly from the API, all records are
        renumbered. They are ordered by existing sequence number with nulls last, then by the natural sort order of
        the file name and the position within the file.
        """
        if name not in self._parsed:
            records_df = store(self.scan(name))
            arrival_column = RAW_TABLES[name].names[0]
            if (
                arrival_column in ARRIVAL_COLUMNS
                and not records_df.filter(col(arrival_column).isNull()).isEmpty()
            ):
                numbered_df = with_row_number(
                    records_df,
                    [asc_nulls_last(arrival_column), "origin"],
                    name="_arrival",
                )
                records_df = store(
                    numbered_df.withColumn(arrival_column, col("_arrival"))
                )
            self._parsed[name] = records_df.select(*RAW_TABLES[name].names)
        return self._parsed[name]

    def scan(self, name: str) -> DataFrame:
        """Parse the table's records and add each one's source file and position as ``origin``.

        Each line must be a record or an array of records; anything else fails the job. Numbers may be quoted or
        unquoted, and missing fields are null.
        """
        target_schema = RAW_TABLES[name]
        wire_schema = json_values.wire_type(target_schema)
        raw_df = self.spark.read.json(
            files.join(self.folder, name), schema=wire_schema, mode="FAILFAST"
        )
        origin = struct(
            uris.natural_sort_key(col("_metadata.file_path")).alias("file_numbers"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("position"),
        )
        return raw_df.withColumn("origin", origin).withColumns(
            {
                f.name: json_values.convert_from_wire_type(
                    col(f.name), wire_schema[f.name].dataType, f.dataType
                )
                for f in target_schema
            }
        )

    def add(self, name: str, df: DataFrame) -> None:
        """Append records to the table as JSON Lines files."""
        df.write.options(**JSON_WRITE_OPTIONS).json(
            files.join(self.folder, name), mode="append"
        )

    def copy_from(self, source: RawSource, names: Sequence[str]) -> None:
        """Append the full contents of the named tables from another source, preserving all values."""
        run_concurrently(
            self.spark, *[partial(self.add, name, source.read(name)) for name in names]
        )


@dataclass(frozen=True)
class PagedListingSource:
    """A source wrapper that parses customers, products and prices from the full listings in its API pages."""

    source: RawSource

    def read(self, name: str) -> DataFrame:
        if name not in _LISTING_TABLES:
            return self.source.read(name)
        endpoint, schema = ENDPOINTS[name]
        records_df = api.parse_endpoint_records(
            self.source.read("api_pages"), endpoint, schema
        )
        return store(
            records_df.select(
                struct("page_offset", "page_id", "record_pos").alias("seq"),
                *schema.names,
            )
        )
