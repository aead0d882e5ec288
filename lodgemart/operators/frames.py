"""Helpers for composing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Ordered ``withColumns`` mappings. Each step may reference columns from earlier steps.
ColumnSteps = Iterable[dict[str, Column]]


def apply_column_steps(df: DataFrame, steps: ColumnSteps) -> DataFrame:
    """Add or replace columns step by step. Catalyst prunes any that are unused downstream."""
    for columns in steps:
        df = df.withColumns(columns)
    return df


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def explode_records(*records: Mapping[str, Column]) -> Column:
    """Return a generator that explodes each input row into one row per record, in a single scan."""
    return F.inline(F.array(*[F.struct(*alias_columns(record)) for record in records]))


def select_with_pushdown_barrier(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select computed columns, blocking predicate pushdown so later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the expression of every referenced
    column, which re-parses a date for each comparison. It cannot push those below a generator.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
