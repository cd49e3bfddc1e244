"""Staging area for passing named, typed datasets between jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import run_concurrently
from vitrine.sources import files
from vitrine.sources.datasets import read_dataset, replace_dataset

_STATUS_UNFINISHED = "unfinished"
_STATUS_FINISHED_PREFIX = "finished run "


class IncompleteStagingError(RuntimeError):
    """A staged dataset is missing, or the job that wrote it did not finish."""


@dataclass(frozen=True)
class Staging:
    """A folder of related datasets. A status file distinguishes a complete write from a partial one."""

    spark: SparkSession
    folder: str

    def write(
        self,
        datasets: Mapping[str, DataFrame | Callable[[], DataFrame]],
        run_id: str = "",
    ) -> None:
        """Write the datasets concurrently. Pass a callable for any dataset whose construction triggers Spark jobs."""

        def stage_dataset(
            name: str, df_or_factory: DataFrame | Callable[[], DataFrame]
        ) -> None:
            replace_dataset(
                df_or_factory() if callable(df_or_factory) else df_or_factory,
                self.folder,
                name,
            )

        files.write_text_file(self.spark, self._status_path, _STATUS_UNFINISHED)
        run_concurrently(
            self.spark,
            *[partial(stage_dataset, *dataset) for dataset in datasets.items()],
        )
        files.write_text_file(
            self.spark, self._status_path, _STATUS_FINISHED_PREFIX + run_id
        )

    def holds_run(self, run_id: str) -> bool:
        return (
            files.read_text_file(self.spark, self._status_path)
            == _STATUS_FINISHED_PREFIX + run_id
        )

    def read(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read the named datasets with their stored schemas. Raise if any is missing or the last write is incomplete."""
        if files.read_text_file(self.spark, self._status_path) == _STATUS_UNFINISHED:
            raise IncompleteStagingError(
                f"The last write to {self.folder} did not finish"
            )
        try:
            return {name: read_dataset(self.spark, self.folder, name) for name in names}
        except FileNotFoundError as exc:
            raise IncompleteStagingError(str(exc)) from exc

    @property
    def _status_path(self) -> str:
        return files.join(self.folder, "_status")
