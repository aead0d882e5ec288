"""Ordered calculations within groups, where one group may be too large for a single task.

A window sorts each group in a single task. Regular groups use a plain window, while groups with
hot keys are first range-partitioned into chunks. Each chunk is scanned independently and then
offset by the totals of the preceding chunks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.operators.frames import explode_records
from lodgemart.operators.skew import (
    SPLIT_COUNT_COLUMN,
    find_hot_keys,
    is_broadcastable,
    with_split_count,
)
from lodgemart.sources.scratch import materialize

_CHUNK_COLUMN = "_piece"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following the current row of a group."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    after: bool = False


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Sum over the preceding rows; 0 for the first row."""
    return RunningAggregate(F.sum, _null_safe_add, value)


def sum_after(value: Column) -> RunningAggregate:
    """Sum over the following rows; 0 for the last row."""
    return RunningAggregate(F.sum, _null_safe_add, value, after=True)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum of preceding rows. Acts as ``lag`` on a struct with the sort key first."""
    return RunningAggregate(F.max, F.greatest, value)


def min_before(value: Column) -> RunningAggregate:
    """Take the minimum of preceding rows. Acts as ``first`` on a struct with the sort key first."""
    return RunningAggregate(F.min, F.least, value)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum of following rows. Acts as ``lead`` on a struct with the sort key first."""
    return RunningAggregate(F.min, F.least, value, after=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each group, in ascending order with nulls first."""
    if is_broadcastable(df):
        return _scan(df, keys, order_by, measures)
    df = materialize(df)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return _scan(df, keys, order_by, measures)
    flagged = with_split_count(df, keys, hot_keys)
    is_hot = F.col(SPLIT_COUNT_COLUMN).isNotNull()
    non_skewed = _scan(
        flagged.filter(~is_hot).drop(SPLIT_COUNT_COLUMN), keys, order_by, measures
    )
    return non_skewed.unionByName(
        _scan_in_chunks(
            flagged.filter(is_hot).drop(SPLIT_COUNT_COLUMN), keys, order_by, measures
        )
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    offsets: Column | None = None,
) -> DataFrame:
    window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    # An unbounded following frame is quadratic in Spark, so reverse the sort order instead.
    asc_window = window.orderBy(*order_by)
    desc_window = window.orderBy(*map(F.desc, order_by))
    return df.withColumns(
        {
            name: measure.combine(
                measure.aggregate(measure.value).over(
                    desc_window if measure.after else asc_window
                ),
                F.lit(None) if offsets is None else offsets[name],
            )
            for name, measure in measures.items()
        }
    )


def _scan_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Including the input partition ID lets runs of identical rows be split too. Range boundaries
    # are sampled, so materialize the chunks to ensure both consumers below see the same ones.
    partitioned = df.withColumn(
        _CHUNK_COLUMN, F.spark_partition_id()
    ).repartitionByRange(*keys, *order_by, _CHUNK_COLUMN)
    chunks = materialize(partitioned.withColumn(_CHUNK_COLUMN, F.spark_partition_id()))

    # Safe to broadcast: at most one row per hot key plus one per partition.
    chunk_totals = chunks.groupBy(*keys, _CHUNK_COLUMN).agg(
        *[
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    offset_measures = {
        name: replace(measure, value=F.col(name)) for name, measure in measures.items()
    }
    offsets = _scan(chunk_totals, keys, [_CHUNK_COLUMN], offset_measures).select(
        F.struct(*keys, _CHUNK_COLUMN).alias("_into"),
        F.struct(*measures).alias("_carried"),
    )
    joined = chunks.join(
        F.broadcast(offsets), F.struct(*keys, _CHUNK_COLUMN) == F.col("_into")
    )
    scanned = _scan(
        joined.drop("_into"),
        [*keys, _CHUNK_COLUMN],
        order_by,
        measures,
        F.col("_carried"),
    )
    return scanned.drop(_CHUNK_COLUMN, "_carried")


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with their frequencies and ranks.

    ``copies`` is the value's frequency, ``through`` its cumulative count (its highest rank) and
    ``size`` the group's row count. Use :func:`value_at_rank` on the result for exact quantiles.
    """
    frequency = F.col("copies")
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    ranked = with_running_aggregates(
        counts,
        keys,
        [value_col],
        below=sum_before(frequency),
        above=sum_after(frequency),
    )
    max_rank = F.col("below") + frequency
    return ranked.select(
        *keys,
        value_col,
        frequency,
        max_rank.alias("through"),
        (max_rank + F.col("above")).alias("size"),
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate :func:`rank_distinct_values` output to the value at ``ceil(rank)``."""
    return F.min(F.when(F.col("through") >= rank, F.col(value_col)))


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return each group's ``size`` and its ``lower`` and ``upper`` middle values.

    The median is the mean of the two middle values. ``extra_aggs`` are additional aggregates over
    the output of :func:`rank_distinct_values`.
    """
    size = F.col("size")
    return (
        rank_distinct_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.max(size).alias("size"),
            value_at_rank(value_col, size / 2).alias("lower"),
            value_at_rank(value_col, (size + 1) / 2).alias("upper"),
            *extra_aggs,
        )
    )


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each probe row to its key's latest version with ``valid_from_col`` <= ``time_col``.

    A null ``valid_from_col`` means no lower bound. A probe with a null key or time gets nulls, as
    does one that precedes every version. Both sides are unioned into one timeline, so a probe never
    matches more than one version.
    """
    attributes = [
        name for name in versions.columns if name not in (*keys, valid_from_col)
    ]
    version_starts = versions.dropna(subset=list(keys)).select(
        *keys,
        F.col(valid_from_col).alias(time_col),
        F.lit(False).alias("_is_probe"),
        F.struct(valid_from_col, *attributes).alias("_version"),
    )
    timeline = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        version_starts, True
    )
    scanned = with_running_aggregates(
        timeline, keys, [time_col, "_is_probe"], _held=max_before(F.col("_version"))
    )
    active_version = F.when(F.col(time_col).isNotNull(), F.col("_held"))
    return scanned.filter("_is_probe").select(
        *probes.columns,
        *[active_version[name].alias(name) for name in (valid_from_col, *attributes)],
    )


def count_overlaps(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """For each distinct half-open interval, count the others in its group that overlap it.

    The count is the number of intervals that start before it ends, minus those that have ended by
    its start, so one sweep over the endpoints replaces a pairwise comparison.
    """
    is_start = F.col("_opens")
    endpoints = intervals.select(
        "*",
        explode_records(
            {"_at": F.col(start_col), "_opens": F.lit(1)},
            {"_at": F.col(end_col), "_opens": F.lit(0)},
        ),
    )
    running_counts = with_running_aggregates(
        endpoints,
        keys,
        ["_at", "_opens"],
        _started=sum_before(is_start),
        _ended=sum_before(1 - is_start),
    )
    overlap_delta = F.when(is_start == 1, -F.col("_ended")).otherwise(
        F.col("_started") - 1
    )
    return running_counts.groupBy(*intervals.columns).agg(
        F.sum(overlap_delta).alias(output_col)
    )
