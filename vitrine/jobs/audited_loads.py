"""Batch loads of the order fact table that record every inserted row in the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from vitrine.operators.joins import lookup_join
from vitrine.sources.batch_tables import BATCH_COLUMN, KeyedTable
from vitrine.sources.warehouse import AUDIT_TABLE, Warehouse
from vitrine.streaming.audit import AuditLog


class AuditedFactTable(KeyedTable):
    """A fact table keyed by ``id_pedido`` whose loads, numbered in ascending order, are recorded in the audit log.

    A load writes to the audit log first and to the table second, each at most once per load number. Loads are
    therefore idempotent, whether they completed or were interrupted. An interrupted load must be rerun before the
    next one can start.
    """

    def __init__(self, folder: str, schema: StructType, warehouse: Warehouse):
        super().__init__(warehouse.spark, folder, schema, ["id_pedido"])
        self._log = AuditLog(warehouse)

    def insert(self, df: DataFrame, load_no: int) -> bool:
        """Append ``df``, keeping existing rows for the same orders. Return False if the load was already committed."""
        if not self._log_first(df, load_no):
            return False
        existing_df = lookup_join(
            self.read(),
            df.select(*self.keys).distinct(),
            self.keys,
            "left_semi",
            match_nulls=True,
        )
        return super().upsert(
            existing_df.union(df.select(*existing_df.columns)), load_no
        )

    def upsert(
        self,
        rows: DataFrame,
        batch_no: int | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        return self._log_first(rows, batch_no) and super().upsert(
            rows, batch_no, deleted
        )

    def _log_first(self, df: DataFrame, load_no: int | None) -> bool:
        """Record a load in the audit log and return whether its rows still need to be written to the table."""
        if load_no is None:
            raise ValueError(
                "An audited load needs a number, by which a rerun is recognised"
            )
        last_committed = self.latest_batch()
        last_logged = self._log.latest_batch()
        if load_no <= last_committed:
            return False
        if last_committed < last_logged != load_no:
            raise RuntimeError(
                f"Load {last_logged} was logged but not stored; run it again before load {load_no}"
            )
        self._log.record(df, load_no)
        return True


def summarize_audit_log(warehouse: Warehouse) -> DataFrame:
    """Aggregate the audit log by load, order and customer."""
    audit_log = warehouse.read(AUDIT_TABLE)
    return audit_log.groupBy(
        col(BATCH_COLUMN).cast("int").alias("load_no"), "pedido_id", "cliente_id"
    ).agg(
        count("*").alias("entry_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.max("data_log").alias("data_log"),
    )
