"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from vitrine.scratch import materialize

BROADCAST_KEYS = 500_000
ROWS_PER_SALT = 500

SALT_COLUMN = "_salt"


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` on ``keys``. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle
    and nothing downstream relies on their partitioning. With plain equality, a lookup that was just aggregated
    by the join key does not qualify. Null-safe equality hashes different expressions than the bare keys, which
    gives the join its own shuffles, unless it is directly followed by another lookup on the same keys.
    Spark still broadcasts a lookup that it measures to be small.

    Null keys match each other only if ``match_nulls`` is set.
    """
    if not match_nulls:
        for key in keys:
            lookup_df = lookup_df.filter(col(key).isNotNull())
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is low, ignoring size estimates."""
    return broadcast(df) if df.count() <= BROADCAST_KEYS else df


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join of ``rows``, unless the other side has a broadcast hint.

    Spark estimates the size of exploded and checkpointed data from its compressed source files. It may therefore
    mistake an arbitrarily large side for a small one and collect it on the driver.
    """
    return rows.hint("merge")


class JoinSalter:
    """Salts join keys with a high fan-out.

    Such keys produce a large output from a small input, so AQE does not detect them as skewed. Each row on one
    side is assigned one of its key's salts, and the rows on the other sides are replicated across all of them.
    """

    def __init__(self, counts_df: DataFrame, key: str):
        """Compute the number of salts for each key in ``counts_df``.

        ``counts_df`` may hold any number of keys, each with its count of ``rows`` to salt and ``matches`` per row.
        """
        self._key = key
        self._tasks = int(
            counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        desired_salts = ceil(
            col("rows").cast("double") * col("matches") / ROWS_PER_SALT
        )
        salt_counts_df = materialize(
            counts_df.select(
                key, least(desired_salts, "rows", lit(4 * self._tasks)).alias("_salts")
            )
        )
        key_count, self._salted_keys = salt_counts_df.agg(
            count("*"), count_if(col("_salts") > 1)
        ).first()
        self._salts = (
            broadcast(salt_counts_df)
            if key_count <= BROADCAST_KEYS
            else force_shuffle_join(salt_counts_df)
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or missing from the key counts."""
        return lookup_join(rows, self._salts, [self._key], "left_anti")

    def counted(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a counted key, adding its salt count so ``spread`` and ``copy`` can skip the join."""
        return self._with_salts(rows, "inner")

    def spread(self, rows: DataFrame, by: str, how: str = "inner") -> DataFrame:
        """Add ``SALT_COLUMN`` by hashing the column ``by``. With ``how="left"``, uncounted keys are kept with salt 0."""
        salt = pmod(xxhash64(by), coalesce("_salts", lit(1)))
        salted_df = (
            self._with_salts(rows, how).withColumn(SALT_COLUMN, salt).drop("_salts")
        )
        # An explicit partition count stops AQE from coalescing these small partitions.
        return (
            salted_df.repartition(self._tasks, self._key, SALT_COLUMN)
            if self._salted_keys
            else salted_df
        )

    def copy(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Replicate each row once per salt of its key, adding ``SALT_COLUMN``."""
        exploded_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
        return (
            self._with_salts(rows, how)
            .withColumn(SALT_COLUMN, exploded_salts)
            .drop("_salts")
        )

    def _with_salts(self, rows: DataFrame, how: str) -> DataFrame:
        return (
            rows
            if "_salts" in rows.columns
            else lookup_join(rows, self._salts, [self._key], how)
        )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, shuffle: bool = False
) -> DataFrame:
    """Run a many-to-many inner join, salting high fan-out keys to spread their output across tasks.

    ``spread_by`` is the column of ``left`` that is hashed to assign salts. With ``shuffle``, neither side is
    broadcast, regardless of Spark's size estimates.
    """
    tagged_keys_df = (
        left.select(key, lit(True).alias("is_left"))
        .union(right.select(key, lit(False)))
        .dropna()
    )
    counts_df = tagged_keys_df.groupBy(key).agg(
        count_if("is_left").alias("rows"), count_if(~col("is_left")).alias("matches")
    )
    salter = JoinSalter(
        counts_df.filter(col("rows").cast("double") * col("matches") > ROWS_PER_SALT),
        key,
    )
    replicated_df = salter.copy(right, "left")
    return (
        salter.spread(left, spread_by, "left")
        .join(
            force_shuffle_join(replicated_df) if shuffle else replicated_df,
            [key, SALT_COLUMN],
        )
        .drop(SALT_COLUMN)
    )


def anti_join_recent_keys(
    rows: DataFrame,
    excluded_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Run a null-safe anti-join that shuffles little of ``rows`` when most excluded keys are among the highest.

    This is typical of changes to a table with increasing ids. The lowest ``max_broadcast_keys`` excluded keys,
    possibly all of them, are broadcast; only rows from the cutoff key upwards are shuffled against the rest.
    """

    def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return lookup_join(df, keys_df, keys, "left_anti", match_nulls=True)

    distinct_keys_df = excluded_df.select(*keys).distinct()
    leading_key = col(keys[0])
    if excluded_df.count() <= max_broadcast_keys:
        return anti_join(rows, broadcast(distinct_keys_df))
    cutoff = (
        distinct_keys_df.orderBy(leading_key)
        .limit(max_broadcast_keys)
        .agg(F.max(leading_key))
        .first()[0]
    )
    if cutoff is None:
        return anti_join(rows, distinct_keys_df)
    below_cutoff = leading_key.isNull() | (leading_key < lit(cutoff))
    older_df = anti_join(
        rows.filter(below_cutoff), broadcast(distinct_keys_df.filter(below_cutoff))
    )
    return older_df.union(
        anti_join(rows.filter(~below_cutoff), distinct_keys_df.filter(~below_cutoff))
    )
