"""Append-only audit log of rows inserted into the order fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    localtimestamp,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructField, StructType

from vitrine.functions.numbers import zero_if_null
from vitrine.schemas import ID, LOCAL_TIME
from vitrine.sources.batch_tables import BATCH_COLUMN, BatchLog
from vitrine.sources.warehouse import AUDIT_TABLE, Warehouse
from vitrine.streaming.base import StreamJob

AUDIT_ENTRY_SCHEMA = StructType(
    [
        StructField("id", ID),
        StructField("pedido_id", ID),
        StructField("cliente_id", ID),
        StructField("data_log", LOCAL_TIME),
    ]
)

_MAX_TASKS = 1 << 14
_ROW_IN_TASK_MASK = (1 << 33) - 1


def build_audit_entries(
    inserted_df: DataFrame, previous_entries_df: DataFrame
) -> DataFrame:
    """Build one audit entry per inserted row, with higher ids and no earlier timestamp than ``previous_entries_df``.

    Ids are interleaved across partitions to avoid a shuffle or a counting pass, so the sequence has gaps.
    """
    row_in_partition = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
    id_offset = row_in_partition * _MAX_TASKS + spark_partition_id() + 1
    return inserted_df.coalesce(_MAX_TASKS).select(
        (zero_if_null(previous_entries_df.agg(F.max("id")).scalar()) + id_offset).alias(
            "id"
        ),
        col("id_pedido").alias("pedido_id"),
        col("id_cliente").alias("cliente_id"),
        greatest(
            localtimestamp(), previous_entries_df.agg(F.max("data_log")).scalar()
        ).alias("data_log"),
    )


class AuditLog:
    """The warehouse's audit table. A batch becomes visible only once it is fully written.

    Supports a single writer: either one stream or one sequence of batch loads.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._entries = BatchLog(
            warehouse.spark, warehouse.location(AUDIT_TABLE), AUDIT_ENTRY_SCHEMA
        )
        warehouse.ensure_batch_table(AUDIT_TABLE, self._entries.schema)

    def record(self, inserted_df: DataFrame, batch_no: int) -> None:
        # Skip empty batches so that the latest stored batch always contains the maximum id.
        if not inserted_df.isEmpty():
            self._entries.append(
                build_audit_entries(inserted_df, self._entries.read_latest()), batch_no
            )
            self._warehouse.show_batch(AUDIT_TABLE, batch_no)

    def latest_batch(self) -> int:
        """Return the number of the latest non-empty batch, or -1 if there is none."""
        return max(self._entries.latest(), default=-1)

    def read(self) -> DataFrame:
        return self._warehouse.read(AUDIT_TABLE).drop(BATCH_COLUMN)


class InsertAuditJob(StreamJob):
    """Logs every row of a stream of fact table inserts exactly once."""

    def __init__(self, inserts_df: DataFrame, warehouse: Warehouse):
        super().__init__(
            inserts_df.select("id_pedido", "id_cliente"),
            warehouse.location(AUDIT_TABLE),
        )
        self._log = AuditLog(warehouse)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self._log.record(batch_df, batch_no)

    def read(self) -> DataFrame:
        return self._log.read()
