"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.operators.frames import create_local_df

# Tables up to this size are broadcast even if the session disables automatic broadcast joins.
ALWAYS_SMALL_BYTES = 128 * 1024
# Hot keys are detected from a sample, which only affects partitioning, never the results.
PROBE_FRACTION = 0.01
MIN_PROBED_ROWS = 8
CHUNKS_PER_PARTITION = 4

# A proxy for a DataFrame that is expensive to compute. Takes key column names and returns a
# cheaper DataFrame that contains all of the original's keys with a similar distribution.
KeySource = Callable[..., DataFrame]

SPLIT_COUNT_COLUMN = "_ways"
_KEY_HASH_COLUMN = "_key_hash"
_SALT_COLUMN = "_salt"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and triggers no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= max(threshold, ALWAYS_SMALL_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that would each fill over half a shuffle partition, or None if none would.

    Each row holds a key hash and its split count. By definition there are fewer than two hot keys
    per shuffle partition, regardless of table size, so the result is safe to broadcast.
    """
    if is_broadcastable(df):
        return None
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    sampled = df.sample(PROBE_FRACTION, seed=0).select(
        F.xxhash64(*keys).alias(_KEY_HASH_COLUMN)
    )
    key_counts = sampled.rollup(_KEY_HASH_COLUMN).count().orderBy(F.desc("count"))
    top_counts = dict(key_counts.take(2 * num_partitions + 1))
    rows_per_partition = top_counts.pop(None, 0) / num_partitions
    hot_keys = [
        (key_hash, math.ceil(CHUNKS_PER_PARTITION * count / rows_per_partition))
        for key_hash, count in top_counts.items()
        if count >= MIN_PROBED_ROWS and count > rows_per_partition / 2
    ]
    return (
        create_local_df(
            spark, hot_keys, f"{_KEY_HASH_COLUMN} bigint, {SPLIT_COUNT_COLUMN} int"
        )
        if hot_keys
        else None
    )


def with_split_count(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add ``SPLIT_COUNT_COLUMN`` from :func:`find_hot_keys`; it is null for non-skewed keys."""
    join_condition = F.xxhash64(*keys) == F.col(_KEY_HASH_COLUMN)
    return df.join(F.broadcast(hot_keys), join_condition, "left").drop(_KEY_HASH_COLUMN)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_like: KeySource | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join whose left side may have hot keys, including null.

    A small ``lookup`` is broadcast. Otherwise both sides are shuffled: each hot key is salted
    across several tasks, and its lookup rows are replicated for every salt value.
    If ``keys_like`` is given, hot keys are detected from it instead of ``df``.
    """
    keys = list(keys)
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    hot_keys = find_hot_keys(keys_like(*keys) if keys_like else df, keys)
    if hot_keys is None:
        return df.join(lookup, keys, how)
    # Salting by input partition ID spreads even identical rows and, unlike a random salt, is
    # deterministic across task retries.
    split_count = F.coalesce(F.col(SPLIT_COUNT_COLUMN), F.lit(1))
    salted = with_split_count(df, keys, hot_keys).withColumn(
        _SALT_COLUMN, F.spark_partition_id() % split_count
    )
    replicated = with_split_count(lookup, keys, hot_keys).withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), split_count - 1))
    )
    return (
        salted.drop(SPLIT_COUNT_COLUMN)
        .join(replicated.drop(SPLIT_COUNT_COLUMN), [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )
