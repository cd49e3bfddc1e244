"""Intermediate storage that survives executor loss.

All data is written under the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import run_concurrently
from vitrine.sources import files

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(_create_temp_folder(spark, tempfile.gettempdir()))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    return _create_temp_folder(spark, get_shared_folder(spark))


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(
        spark, files.join(parent, f"vitrine-{uuid.uuid4().hex}")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so later reads benefit from column pruning and size statistics."""
    spark = rows.sparkSession
    path = files.join(create_scratch_folder(spark), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
