"""Column profiles of the raw tables."""

import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lodgemart.functions.numbers import sum_or_zero
from lodgemart.functions.text import trim_ws
from lodgemart.operators.frames import (
    create_local_df,
    alias_columns,
    explode_records,
    union_all,
)
from lodgemart.sources.schemas import RAW_SCHEMAS, REAL, TEXT, WHOLE
from lodgemart.sources.tables import read_table

_VALUE_COLUMN_TYPES = {"text": TEXT, "whole": WHOLE, "real": REAL}


def _unpivot_cells(df: DataFrame, column_ids: Iterator[int]) -> DataFrame:
    """Unpivot to one row per cell, with a column id (``number``) and one value column per type."""

    def build_cell(field: StructField) -> dict[str, Column]:
        value_columns = {
            name: (
                F.col(field.name)
                if field.dataType == data_type
                else F.lit(None).cast(data_type)
            )
            for name, data_type in _VALUE_COLUMN_TYPES.items()
        }
        return {"number": F.lit(next(column_ids)), **value_columns}

    return df.select(explode_records(*map(build_cell, df.schema)))


def _aggregate_profiles(cells_df: DataFrame) -> DataFrame:
    text = F.col("text")
    trimmed = F.col("trimmed")
    count = F.col("count")
    is_not_null = F.col("filled")
    return (
        cells_df.groupBy("number", *_VALUE_COLUMN_TYPES)
        .count()
        .withColumns(
            {
                "filled": F.greatest(*map(F.isnotnull, _VALUE_COLUMN_TYPES)),
                "trimmed": trim_ws(text),
            }
        )
        .groupBy("number")
        .agg(
            F.sum(F.when(~is_not_null, count)).alias("null_rows"),
            F.count_if(is_not_null).alias("distinct_values"),
            F.max(F.when(is_not_null, count)).alias("top_rows"),
            F.min(F.when(is_not_null, F.struct(-count, text)))["text"].alias(
                "top_value"
            ),
            F.sum(F.when(trimmed == "", count)).alias("blank_rows"),
            F.sum(F.when((trimmed != "") & (trimmed != text), count)).alias(
                "padded_rows"
            ),
            F.max(F.length(text)).cast("long").alias("max_length"),
        )
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile each column's nulls, exact cardinality, most frequent value, blanks and padding.

    Each table is scanned once, and the value counts for all columns share a single shuffle.
    """
    column_ids = itertools.count()
    cells_df = union_all(_unpivot_cells(df, column_ids) for df in tables.values())
    column_metadata = [
        (table, field.name, field.dataType == TEXT)
        for table, df in tables.items()
        for field in df.schema
    ]
    columns_df = create_local_df(
        cells_df.sparkSession,
        [(column_id, *metadata) for column_id, metadata in enumerate(column_metadata)],
        "number int, table_name string, column_name string, is_text boolean",
    )
    counts = {
        name: F.zeroifnull(name)
        for name in ("null_rows", "distinct_values", "top_rows")
    }
    text_counts = {
        name: F.when(F.col("is_text"), F.zeroifnull(name))
        for name in ("blank_rows", "padded_rows")
    }
    # There is at most one profile per column, so they are always small enough to broadcast.
    return columns_df.join(
        F.broadcast(_aggregate_profiles(cells_df)), "number", "left"
    ).select(
        "table_name",
        "column_name",
        *alias_columns(counts),
        "top_value",
        *alias_columns(text_counts),
        "max_length"
    )


def compute_control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, empty strings and characters per column for source reconciliation."""

    def build_totals(field: StructField) -> Column:
        value = F.col(field.name)
        is_text = field.dataType == TEXT
        null_long = F.lit(None).cast("long")
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            (F.count_if(value == "") if is_text else null_long).alias("empty_count"),
            (sum_or_zero(F.length(value)) if is_text else null_long).alias(
                "total_chars"
            ),
        )

    return union_all(
        df.agg(F.array(*map(build_totals, df.schema)).alias("totals")).select(
            F.lit(table).alias("table_name"), F.inline("totals")
        )
        for table, df in tables.items()
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column to inform the choice of cleaning rules."""
    return profile_columns(
        {table: read_table(spark, data_dir, table) for table in RAW_SCHEMAS}
    )
