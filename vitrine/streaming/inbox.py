"""Landing folders used as streaming file sources."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import RAW_TABLES
from vitrine.sources import files


@dataclass(frozen=True)
class Inbox:
    """The landing folder ``<folder>/<table>`` for a raw table's Parquet files."""

    spark: SparkSession
    folder: str
    table: str

    def stream(self) -> DataFrame:
        files.make_folder(self.spark, self._path)
        reader = self.spark.readStream.schema(RAW_TABLES[self.table])
        return reader.parquet(self._path, recursiveFileLookup=True)

    def deliver(self, df: DataFrame) -> None:
        """Publish ``df`` atomically, so that the stream sees all of its rows at once."""
        self.release(self.prepare(df))

    def prepare(self, df: DataFrame) -> str:
        """Stage ``df`` in a hidden subfolder and return the delivery id to pass to ``release``."""
        delivery_id = uuid.uuid4().hex
        df.write.parquet(files.join(self._path, f"_{delivery_id}"))
        return delivery_id

    def release(self, delivery_id: str) -> None:
        files.rename(
            self.spark,
            files.join(self._path, f"_{delivery_id}"),
            files.join(self._path, delivery_id),
        )

    @property
    def _path(self) -> str:
        return files.join(self.folder, self.table)
