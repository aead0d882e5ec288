"""Deduplication and top-N-per-group operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles only ``n``
    rows per task. Null keys are grouped like any other value.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. ``order_by`` must break every tie that matters to the caller."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, each with its ``count``."""
    counts_df = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    return counts_df.filter(F.col("count") > 1)


def count_non_null_columns(*columns: str) -> Column:
    """Count how many of the given columns are non-null in each row."""
    return sum(F.col(name).isNotNull().cast("int") for name in columns)
