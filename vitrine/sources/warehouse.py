"""Data warehouse of Parquet tables in a single namespace of the session catalog."""

import atexit
import json
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.scratch import create_scratch_folder
from vitrine.sources import datasets, files
from vitrine.sources.batch_tables import (
    BATCH_COLUMN,
    BatchLog,
    get_batch_location,
    list_committed_batches,
    list_recent_batches,
)

NAMESPACE = "dw"

# Table names that dashboards and downstream SQL rely on.
CUSTOMERS_TABLE = "clientes"
PRODUCTS_TABLE = "produtos"
SALES_TABLE = "itens_pedidos"
FORECAST_TABLE = "tabela_previsao"
AUDIT_TABLE = "log_pedidos"
COMPETITOR_PRICES_TABLE = "fato_precos_concorrente"
MARKETPLACE_ORDERS_TABLE = "fato_pedidos_marketplace"
INSERTS_TABLE = "fato_pedidos"
DASHBOARD_TABLE = "resumo_vendas"
SKETCHES_TABLE = "resumo_mensal"
MODELS_TABLE = "modelos_previsao"

_PARTITIONS_PER_STATEMENT = 500


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a plain SQL identifier: {name!r}")
    return name


def _drop_temporary_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop a temporary warehouse's namespace from a persistent metastore, if the session is still active."""
    if SparkSession.getActiveSession() is not None:
        spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")


class Warehouse:
    """A catalog namespace, created if it does not exist, whose tables are stored under ``<folder>/<table>``.

    Data files persist independently of the catalog, so a session without a metastore can re-register the tables.
    ``catalog_names`` overrides the catalog name of any table, for dashboards that expect a different one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        namespace: str = NAMESPACE,
        catalog_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.catalog_names = dict(catalog_names or {})
        self.folder = files.qualify_path(spark, folder)
        self.namespace = _validate_identifier(namespace)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION :folder",
            {"folder": self.folder},
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, isolated from production tables."""
        warehouse = cls(
            spark, create_scratch_folder(spark), f"{NAMESPACE}_{uuid.uuid4().hex}"
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_temporary_namespace, spark, warehouse.namespace)
        return warehouse

    def full_name(self, table: str) -> str:
        return f"{self.namespace}.{_validate_identifier(self.catalog_names.get(table, table))}"

    def location(self, table: str) -> str:
        return files.join(self.folder, _validate_identifier(table))

    def exists(self, table: str) -> bool:
        self._register(table)
        return self.spark.catalog.tableExists(self.full_name(table))

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise LookupError(f"The warehouse has no table {self.full_name(table)}")
        return self.spark.table(self.full_name(table))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's schema and rows, and return it. The old data stays visible until the write completes."""
        self._refuse_foreign(table)
        version_path = datasets.write_version(
            self.spark, df.write, self.location(table)
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")
        return self.spark.catalog.createTable(
            self.full_name(table), version_path, "parquet", df.schema.toNullable()
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows by column name, creating the table if it does not exist, and return the full table."""
        if not self.exists(table):
            return self.replace(table, df)
        df.write.saveAsTable(self.full_name(table), format="parquet", mode="append")
        return self.read(table)

    def ensure_table(self, table: str, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists(table):
            self._create(
                self.full_name(table),
                schema,
                datasets.next_version_path(self.spark, self.location(table)),
            )

    def ensure_batch_table(self, table: str, schema: StructType) -> None:
        """Expose the ``BatchLog`` in the table's folder as a catalog table partitioned by batch.

        Only the latest batch can be committed but not yet registered as a partition. If the whole table is missing
        from the catalog, it is re-registered on first read, so writer startup time is independent of the batch count.
        """
        if recent_batches := list_recent_batches(self.spark, self.location(table)):
            self.show_batch(table, recent_batches[-1])
        else:
            self._create(
                self.full_name(table),
                schema,
                self.location(table),
                f"PARTITIONED BY ({BATCH_COLUMN})",
            )

    def show_batch(self, table: str, batch_no: int) -> None:
        """Register a committed batch as a table partition, making it visible to readers."""
        if self.spark.catalog.tableExists(self.full_name(table)):
            self._add_partitions(
                self.full_name(table), self.location(table), [batch_no]
            )

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Overwrite the rows of an existing table, preserving its schema."""
        self.replace(table, df.to(self.read(table).schema))

    def query(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run SQL in which ``{table}`` is a placeholder for a warehouse table and ``:name`` is a bound parameter."""

        def resolve_table_name(placeholder: re.Match) -> str:
            table = placeholder.group(1)
            return self.full_name(table) if self.exists(table) else placeholder.group()

        return self.spark.sql(
            re.sub(r"\{([A-Za-z_]\w*)\}", resolve_table_name, sql),
            args=dict(parameters or {}),
        )

    def _create(
        self, name: str, schema: StructType, location: str, partition_clause: str = ""
    ) -> None:
        files.make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION :location",
            {"location": location},
        )

    def _add_partitions(
        self, name: str, folder: str, batch_numbers: Sequence[int]
    ) -> None:
        for start in range(0, len(batch_numbers), _PARTITIONS_PER_STATEMENT):
            chunk = batch_numbers[start : start + _PARTITIONS_PER_STATEMENT]
            location_params = {
                f"at{batch_no}": get_batch_location(self.spark, folder, batch_no)
                for batch_no in chunk
            }
            partition_specs = " ".join(
                f"PARTITION ({BATCH_COLUMN} = {batch_no:d}) LOCATION :at{batch_no}"
                for batch_no in chunk
            )
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}",
                location_params,
            )

    def _register(self, table: str) -> None:
        """Re-register a table that has data files but no catalog entry."""
        name = self.full_name(table)
        folder = self.location(table)
        if self.spark.catalog.tableExists(name):
            return
        if version_path := datasets.current_version_path(self.spark, folder):
            self.spark.catalog.createTable(name, version_path, "parquet")
        elif batch_numbers := list_committed_batches(self.spark, folder):
            latest_batch_df = self.spark.read.parquet(
                get_batch_location(self.spark, folder, batch_numbers[-1])
            )
            # Use a temporary name until all partitions are added, so readers never see a partial table.
            temp_table = f"{name}_{uuid.uuid4().hex[:8]}"
            self._create(
                temp_table,
                BatchLog(self.spark, folder, latest_batch_df.schema).schema,
                folder,
                f"PARTITIONED BY ({BATCH_COLUMN})",
            )
            self._add_partitions(temp_table, folder, batch_numbers)
            self.spark.sql(f"ALTER TABLE {temp_table} RENAME TO {name}")

    def _refuse_foreign(self, table: str) -> None:
        """Raise if the catalog table is stored outside its location in this warehouse.

        Warehouse tables are external, so dropping one keeps its files. Dropping any other table could delete data.
        """
        name = self.full_name(table)
        if self.spark.catalog.tableExists(name):
            description = json.loads(
                self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
            )
            if not description.get("location", "").startswith(
                f"{self.location(table)}/"
            ):
                raise FileExistsError(
                    f"{name} is not stored in {self.folder} and will not be replaced"
                )
