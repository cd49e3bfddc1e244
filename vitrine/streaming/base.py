"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitrine.sources import files
from vitrine.sources.batch_tables import KeyedTable


class StreamJob(ABC):
    """A streaming job that stores micro-batches by batch number, so that replays are idempotent.

    The optional ``set_aside`` stream holds rejected rows, which are appended exactly once to a quarantine dataset.
    Checkpoints are kept in the job's folder because batch numbers must stay in sync with the stored batches.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str,
        output_mode: str = "append",
        set_aside: DataFrame | None = None,
    ):
        self.spark = stream_df.sparkSession
        self.folder = folder
        self._stream = stream_df
        self._output_mode = output_mode
        self._set_aside = set_aside

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch. Must be idempotent, as the same batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def read_set_aside(self) -> DataFrame:
        return self.spark.read.schema(self._set_aside.schema).parquet(
            self._path("set_aside")
        )

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [writer.trigger(**trigger).start() for writer in self._writers()]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _writers(self) -> list[DataStreamWriter]:
        writers = {
            "main": self._stream.writeStream.outputMode(self._output_mode).foreachBatch(
                self.store
            )
        }
        if self._set_aside is not None:
            writers["set_aside"] = self._set_aside.writeStream.format("parquet").option(
                "path", self._path("set_aside")
            )
        return [
            writer.option("checkpointLocation", self._path(f"_checkpoints/{name}"))
            for name, writer in writers.items()
        ]

    def _path(self, name: str) -> str:
        return files.join(self.folder, name)


def materialize_batch(batch_df: DataFrame) -> None:
    """Force evaluation of an already stored batch, since Spark only commits its state when it is computed."""
    batch_df.write.format("noop").mode("append").save()


class IncrementalAggregateJob(StreamJob):
    """A streaming aggregation whose changed groups are upserted into a stored table.

    There is no watermark because these tables must accept arbitrarily late data. State is one small row per key.
    """

    def __init__(
        self,
        aggregate_df: DataFrame,
        keys: Sequence[str],
        folder: str,
        set_aside: DataFrame | None = None,
    ):
        super().__init__(aggregate_df, folder, "update", set_aside)
        self._table = KeyedTable(
            self.spark, self._path("table"), aggregate_df.schema, keys
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        if not self._table.upsert(batch_df, batch_no):
            materialize_batch(batch_df)

    def read(self) -> DataFrame:
        return self._table.read()
