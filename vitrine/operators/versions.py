"""Build SCD Type 2 history, with validity periods, from repeated observations of a value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    call_function,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from vitrine.scratch import materialize

SEQUENCE_SPAN = 1 << 18


def build_value_history(
    df: DataFrame,
    key: str,
    sequence: str,
    value: str,
    time: str,
    bucket_size: int = SEQUENCE_SPAN,
) -> DataFrame:
    """Return one row per run of consecutive equal ``value``, ordered by ``sequence``, an integer unique per key.

    Returns ``key``, ``version_no``, ``value``, ``valid_from``, ``valid_to``, ``is_current`` and
    ``observations``. Runs are detected within buckets of ``bucket_size`` sequence numbers and then merged
    using one summary row per bucket, so no window holds more than ``bucket_size`` observations.
    """
    bucket_keys = [key, "_stretch"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(sequence)
    is_changed = (row_number().over(bucket_window) > 1) & ~col(value).eqNullSafe(
        lag(value).over(bucket_window)
    )
    runs_df = materialize(
        df.withColumn("_stretch", call_function("div", col(sequence), lit(bucket_size)))
        .withColumn("_changed", is_changed)
        .withColumn("_run", count_if("_changed").over(bucket_window))
        .groupBy(*bucket_keys, "_run", value)
        .agg(min_by(time, sequence).alias("_since"), count("*").alias("_observations"))
    )

    bucket_summaries_df = runs_df.groupBy(*bucket_keys).agg(
        min_by(value, "_run").alias("_opening"),
        max_by(value, "_run").alias("_closing"),
        F.max("_run").alias("_changes"),
    )
    key_window = Window.partitionBy(key).orderBy("_stretch")
    continues_previous_run = (row_number().over(key_window) > 1) & col(
        "_opening"
    ).eqNullSafe(lag("_closing").over(key_window))
    version_counts_df = bucket_summaries_df.withColumn(
        "_begun", (~continues_previous_run).cast("int") + col("_changes")
    )
    first_versions_df = version_counts_df.select(
        *bucket_keys,
        (F.sum("_begun").over(key_window) - col("_changes")).alias("_first_version")
    )

    # Emit each run twice: once for its own version and once to set valid_to on the previous version.
    is_own_version = col("_own")
    exploded_runs_df = runs_df.join(first_versions_df, bucket_keys).withColumn(
        "_own", explode(lit([True, False]))
    )
    version_no = col("_first_version") + col("_run") - (~is_own_version).cast("int")
    return (
        exploded_runs_df.withColumn("version_no", version_no.cast("int"))
        .filter(col("version_no") > 0)
        .groupBy(key, "version_no")
        .agg(
            F.max(when(is_own_version, col(value))).alias(value),
            min_by("_since", when(is_own_version, col("_stretch"))).alias("valid_from"),
            min_by("_since", when(~is_own_version, col("_stretch"))).alias("valid_to"),
            bool_and(is_own_version).alias("is_current"),
            F.sum(when(is_own_version, col("_observations"))).alias("observations"),
        )
    )
