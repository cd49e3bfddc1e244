"""Archive of raw order documents, stored as JSON Lines and partitioned by order listing block."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from vitrine.schemas import ID, RAW_TABLES
from vitrine.sources import datasets, files
from vitrine.sources.raw import JSON_WRITE_OPTIONS

ARCHIVED_DOCUMENT = StructType([*RAW_TABLES["order_docs"], StructField("block_no", ID)])

_DATASET = "order_blocks"


@dataclass(frozen=True)
class OrderArchive:
    """Reads and writes the ``order_blocks`` dataset in a job's output folder."""

    spark: SparkSession
    folder: str

    def replace(self, documents: DataFrame) -> None:
        # Rebalance to write one file per block while still splitting blocks skewed by a heavily duplicated order.
        rebalanced = documents.select(*ARCHIVED_DOCUMENT.names).hint(
            "rebalance", "block_no"
        )
        writer = rebalanced.write.partitionBy("block_no").options(**JSON_WRITE_OPTIONS)
        datasets.write_version(
            self.spark, writer, files.join(self.folder, _DATASET), "json"
        )

    def read(self) -> DataFrame:
        path = datasets.current_version_path(
            self.spark, files.join(self.folder, _DATASET)
        )
        if path is None:
            raise FileNotFoundError(f"{self.folder} has no order archive")
        return self.spark.read.json(path, schema=ARCHIVED_DOCUMENT, mode="FAILFAST")
