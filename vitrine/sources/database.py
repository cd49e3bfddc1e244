"""Parallel reads and writes of relational database tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from vitrine.scratch import is_local_mode

JDBC_CONF_PREFIX = "spark.vitrine.jdbc."
JDBC_URL_CONF = JDBC_CONF_PREFIX + "url"

_MAX_WRITE_ATTEMPTS = 3
_RENAME_COMMAND_URL_PREFIXES = ("jdbc:db2:", "jdbc:derby:")


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    ``connections`` limits the number of tasks that access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """The database that ``spark.vitrine.jdbc.url`` names; other settings of that prefix become options."""
        options = {
            key.removeprefix(JDBC_CONF_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONF_PREFIX)
        }
        if "url" not in options:
            raise ValueError(f"Set {JDBC_URL_CONF} to the database's JDBC URL")
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, options.pop("url"), options, connections)

    @classmethod
    def in_memory(cls, spark: SparkSession) -> "Database":
        """Return Spark's embedded Derby database, for local experiments. It is not visible to other processes."""
        if not is_local_mode(spark):
            raise ValueError(
                f"On a cluster, set {JDBC_URL_CONF} to a database that every executor can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, "jdbc:derby:memory:vitrine;create=true")

    @classmethod
    def configured_or_in_memory(cls, spark: SparkSession) -> "Database":
        return (
            cls.from_settings(spark)
            if spark.conf.get(JDBC_URL_CONF, None)
            else cls.in_memory(spark)
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table's schema and rows. The old data stays visible until the write completes.

        Tasks write to a staging table, which is then swapped with the target by renaming in a single transaction.
        """
        with self._side_table(table, df) as staging_table:
            self._write(table, df.limit(0), "ignore")
            swap_table = _unique_name(table)
            self._execute(
                self._rename(table, swap_table),
                self._rename(staging_table, table),
                self._rename(swap_table, staging_table),
            )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows atomically, creating the table if it does not exist.

        Tasks write to a staging table, which is then copied to the target with a single INSERT.
        """
        columns = ", ".join(map(self._quoted, df.columns))
        with self._side_table(table, df) as staging_table:
            self._write(table, df.limit(0), "ignore")
            self._execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )

    @contextmanager
    def _side_table(self, prefix: str, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table whose name starts with ``prefix``, yield the name, and drop it on exit.

        Each task commits independently, so a task that fails just after committing writes duplicates when retried.
        A row count check detects this, and the table is then rewritten.
        """
        table = _unique_name(prefix)
        expected_count = df.count()
        self._write(table, df.limit(0), "error")
        try:
            for _ in range(_MAX_WRITE_ATTEMPTS):
                self._write(table, df, "overwrite")
                if self._aggregate(table, "COUNT(*) AS stored")[0] == expected_count:
                    break
            else:
                raise RuntimeError(
                    f"{table} does not hold the {expected_count} rows that were written to it"
                )
            yield table
        finally:
            self._execute(f"DROP TABLE {table}")

    @contextmanager
    def temporary_schema(self, *tables: str) -> Iterator[str]:
        """Create a schema and yield its name. On exit, drop it along with any of ``tables`` created in it."""
        schema = _unique_name("vitrine")
        self._execute(f"CREATE SCHEMA {schema}")
        try:
            yield schema
        finally:
            for table in tables:
                self._write(f"{schema}.{table}", self.spark.range(0), "ignore")
            self._execute(
                *[f"DROP TABLE {schema}.{table}" for table in tables],
                f"DROP SCHEMA {schema} RESTRICT",
            )

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read the table over parallel connections, range-partitioned on the integer column ``split_by``."""
        column = self._quoted(split_by)
        lower_bound, upper_bound = self._aggregate(
            table, f"MIN({column}) AS lowest, MAX({column}) AS highest"
        )
        partition_options = {
            "lowerBound": lower_bound or 0,
            "upperBound": upper_bound or 0,
            "numPartitions": self.connections,
        }
        return (
            self._reader()
            .options(dbtable=table, partitionColumn=split_by, **partition_options)
            .load()
        )

    def daily_sums(self, table: str, time_column: str, amount_column: str) -> DataFrame:
        """Sum ``amount_column`` by the date of ``time_column`` in the database, keeping both column names."""
        day = f"CAST({self._quoted(time_column)} AS DATE)"
        total = f"SUM(CAST({self._quoted(amount_column)} AS DECIMAL(28, 2)))"
        return self.query(
            f"SELECT {day} AS on_day, {total} AS total FROM {table} GROUP BY {day}"
        ).toDF(time_column, amount_column)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database. The result is fetched over a single connection, so keep it small."""
        return self._reader().option("query", sql).load()

    def _aggregate(self, table: str, expressions: str) -> Row:
        return self.query(f"SELECT {expressions} FROM {table}").first()

    def _reader(self) -> DataFrameReader:
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        return self.spark.read.format("jdbc").options(url=self.url, **options)

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        df.write.jdbc(self.url, table, mode, options)

    def _rename(self, table: str, new_name: str) -> str:
        unqualified_name = new_name.rpartition(".")[2]
        if self.url.startswith(_RENAME_COMMAND_URL_PREFIXES):
            return f"RENAME TABLE {table} TO {unqualified_name}"
        return f"ALTER TABLE {table} RENAME TO {unqualified_name}"

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.options)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"
