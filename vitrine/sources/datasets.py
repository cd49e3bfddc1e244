"""Versioned datasets that are replaced without deleting existing files.

Each write goes to a new subfolder ``v000001``, ``v000002`` and so on, and the current version is the highest one
that was committed. A failed write therefore leaves the previous version current, and readers of older versions
are unaffected. Cleanup of old versions is left to the storage's retention policy.
"""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from vitrine.sources import files

# Some clusters disable the _SUCCESS marker, which is needed to identify committed versions.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _list_version_numbers(spark: SparkSession, dataset_path: str) -> list[int]:
    names = files.child_names(spark, dataset_path)
    return sorted(
        (int(name[1:]) for name in names if re.fullmatch("v[0-9]{6,}", name)),
        reverse=True,
    )


def _version_path(dataset_path: str, version: int) -> str:
    return files.join(dataset_path, f"v{version:06}")


def current_version_path(spark: SparkSession, dataset_path: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    paths = (
        _version_path(dataset_path, version)
        for version in _list_version_numbers(spark, dataset_path)
    )
    return next(
        (path for path in paths if files.exists(spark, files.join(path, "_SUCCESS"))),
        None,
    )


def next_version_path(spark: SparkSession, dataset_path: str) -> str:
    """Return the path for the next version, after all existing ones, whether committed or not."""
    return _version_path(
        dataset_path, max(_list_version_numbers(spark, dataset_path), default=0) + 1
    )


def write_version(
    spark: SparkSession,
    writer: DataFrameWriter,
    dataset_path: str,
    file_format: str = "parquet",
) -> str:
    """Write the dataset's next version and return its path."""
    path = next_version_path(spark, dataset_path)
    writer.options(**_SUCCESS_MARKER_OPTIONS).save(path, file_format)
    return path


def replace_dataset(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a new version of the Parquet dataset ``name`` in a job's output folder, and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        write_version(spark, df.write, files.join(folder, name))
    )


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of the Parquet dataset ``name`` in a job's output folder, using its stored schema."""
    path = current_version_path(spark, files.join(folder, name))
    if path is None:
        raise FileNotFoundError(f"{folder} has no dataset {name}")
    return spark.read.parquet(path)
