"""Many-to-one lookup joins and helpers for building dimension tables."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.dates import Period, date_literal
from lodgemart.operators.frames import union_all
from lodgemart.operators.skew import KeySource, is_broadcastable, skew_join
from lodgemart.sources.scratch import materialize

AUDIT_COLUMNS = ("created_at", "updated_at")


def join_lookup(
    df: DataFrame,
    source_col: str,
    lookup_df: DataFrame,
    target_col: str,
    default: Column | None = None,
    keys_like: KeySource | None = None,
) -> DataFrame:
    """Set ``target_col`` to the lookup value for ``source_col``, falling back to ``default``.

    ``lookup_df`` has two columns: a unique join key and its value. Null keys never match, and no
    rows are dropped or duplicated. The same table can be joined under different column names, as
    with a role-playing dimension.
    """
    lookup_value = F.col("_found")
    joined_df = skew_join(
        df, lookup_df.toDF(source_col, "_found"), [source_col], keys_like=keys_like
    )
    value = lookup_value if default is None else F.coalesce(lookup_value, default)
    return joined_df.withColumn(target_col, value).drop("_found")


def flag_members(
    df: DataFrame,
    key: str,
    members_df: DataFrame,
    flag_col: str,
    keys_like: KeySource | None = None,
) -> DataFrame:
    """Set ``flag_col`` to whether ``key`` is in ``members_df``, one column of distinct values.

    When ``members_df`` is too large to broadcast, there are usually few unmatched keys. If
    ``keys_like`` is given, an anti join finds those first, shuffling only the keys. If they can be
    broadcast, ``df`` is not shuffled at all.
    """
    members_df = members_df.toDF(key)
    if keys_like is None or is_broadcastable(members_df):
        return join_lookup(
            df, key, members_df.select(key, F.lit(True)), flag_col, F.lit(False)
        )
    unmatched_df = materialize(
        keys_like(key).select(key).distinct().join(members_df, key, "left_anti")
    )
    lookup_df = unmatched_df.select(key, F.lit(False))
    return join_lookup(df, key, lookup_df, flag_col, F.isnotnull(key), keys_like)


def conformed_values(source_dfs: Iterable[DataFrame], column: str) -> DataFrame:
    """Return the distinct non-null values of a column across all sources."""
    values_df = union_all(df.select(column) for df in source_dfs)
    return values_df.filter(F.col(column).isNotNull()).distinct()


def build_member_row(
    dimension_df: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Build one row with the dimension's schema, using null for unspecified columns."""
    columns = [
        values.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in dimension_df.schema
    ]
    return dimension_df.sparkSession.range(1, numPartitions=1).select(*columns)


def date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Generate one ``date_day`` row for each day of the period."""
    day = F.date_add(date_literal(period.first), F.col("id").cast("int"))
    return spark.range(period.days, numPartitions=1).select(day.alias("date_day"))


def with_audit_timestamps(df: DataFrame, built_at: datetime | None = None) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to ``built_at``, defaulting to the current time."""
    return df.withColumns(
        dict.fromkeys(AUDIT_COLUMNS, F.lit(built_at or datetime.now(UTC)))
    )
