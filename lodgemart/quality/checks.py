"""Declarative data tests: unique, not null and relationships."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.numbers import sum_or_zero
from lodgemart.operators.frames import (
    create_local_df,
    alias_columns,
    explode_records,
    union_all,
)
from lodgemart.parallel import map_concurrently

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"
_HEX_KEY_PATTERN = r"^[0-9a-f]{32}\z"

# Takes a model name and column names, and returns a DataFrame with at least those columns.
ModelReader = Callable[..., DataFrame]


@dataclass(frozen=True)
class Check:
    """A data test on one column. ``parent`` is the (model, column) a relationship references."""

    model: str
    column: str
    test: str
    parent: tuple[str, str] | None = None


class CheckResult(NamedTuple):
    """The result of a check. ``row_count`` is the total number of rows in the model."""

    model: str
    column_name: str
    test: str
    failures: int
    passed: bool
    row_count: int


def unique(model: str, column: str) -> Check:
    """Build a uniqueness check that counts one failure per duplicated non-null value."""
    return Check(model, column, UNIQUE)


def not_null(model: str, column: str) -> Check:
    """Build a not-null check that counts one failure per row with a null value."""
    return Check(model, column, NOT_NULL)


def relationship(model: str, column: str, parent: str, parent_column: str) -> Check:
    """Build a foreign key check that counts rows whose non-null value is not in the parent."""
    return Check(model, column, RELATIONSHIPS, (parent, parent_column))


def run_checks(
    spark: SparkSession, checks: Iterable[Check], read_model: ModelReader
) -> list[CheckResult]:
    """Run all checks without stopping on failure. Checks on one model share scans and shuffles."""

    def run_group(group: Sequence[Check]) -> list[CheckResult]:
        counts_df, failure_exprs = _evaluate_checks_by_value(group, read_model)
        first_column_rows = F.when(
            F.col("column_name") == group[0].column, F.col("row_count")
        )
        row_count, *failure_counts = counts_df.agg(
            *map(sum_or_zero, [first_column_rows, *failure_exprs])
        ).first()
        return [
            CheckResult(
                check.model, check.column, check.test, count, count == 0, row_count
            )
            for check, count in zip(group, failure_counts)
        ]

    return [
        result
        for results in map_concurrently(
            spark, run_group, _group_checks_by_pass(checks)
        ).values()
        for result in results
    ]


def results_to_df(spark: SparkSession, results: Iterable[CheckResult]) -> DataFrame:
    """Convert check results to a DataFrame for storage or display."""
    return create_local_df(
        spark,
        results,
        "model string, column_name string, test string, failures bigint, passed boolean, "
        "row_count bigint",
    )


def find_failing_values(
    spark: SparkSession, checks: Iterable[Check], read_model: ModelReader
) -> DataFrame:
    """Return the values that fail each check, with their row counts."""

    def find_group_failures(group: Sequence[Check]) -> DataFrame:
        counts_df, failure_exprs = _evaluate_checks_by_value(group, read_model)
        failed_tests = [
            F.when(count > 0, check.test) for check, count in zip(group, failure_exprs)
        ]
        return (
            counts_df.filter(F.coalesce(*failed_tests).isNotNull())
            .withColumns(
                {
                    "model": F.lit(group[0].model),
                    "test": F.explode(F.array(*failed_tests)),
                }
            )
            .filter(F.isnotnull("test"))
            .select("model", "column_name", "test", "value", "row_count")
        )

    return union_all(
        map_concurrently(
            spark, find_group_failures, _group_checks_by_pass(checks)
        ).values()
    )


def _group_checks_by_pass(checks: Iterable[Check]) -> list[tuple[Check, ...]]:
    """Group checks by model, with a separate group for each unique column.

    A unique column's high cardinality would degrade partial aggregation for the other columns.
    """
    checks, groups = list(checks), {}
    for check in checks:
        is_unique = unique(check.model, check.column) in checks
        groups.setdefault((check.model, is_unique and check.column), []).append(check)
    return [tuple(group) for group in groups.values()]


def _pack_keys(df: DataFrame) -> DataFrame:
    """Move each ``value`` that is a hex key into the binary column ``key``."""
    keyed_df = df.withColumn(
        "key", F.when(F.col("value").rlike(_HEX_KEY_PATTERN), F.unhex("value"))
    )
    return keyed_df.withColumn("value", F.when(F.isnull("key"), F.col("value")))


def _unpack_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("value", F.coalesce("value", F.lower(F.hex("key")))).drop(
        "key"
    )


def _evaluate_checks_by_value(
    checks: Sequence[Check], read_model: ModelReader
) -> tuple[DataFrame, list[Column]]:
    """Return a model's row counts by column and value, and a failure count expression per check.

    Parent keys are unioned and grouped with the foreign keys to avoid a join. Partial aggregation
    means a hot key is shuffled only once per task. A unique column is shuffled in full, so its hex
    keys are packed as binary to reduce the shuffle size.
    """

    def build_cell(
        tested_column: str, source_column: str, parent_bit: int
    ) -> dict[str, Column]:
        value = F.col(source_column).cast("string")
        return {
            "column_name": F.lit(tested_column),
            "value": value,
            "parents": F.lit(parent_bit),
        }

    columns = list(dict.fromkeys(check.column for check in checks))
    parent_bits = {
        check: 1 << index for index, check in enumerate(c for c in checks if c.parent)
    }
    model_cells_df = read_model(checks[0].model, *columns).select(
        explode_records(*[build_cell(c, c, 0) for c in columns])
    )
    parent_key_dfs = [
        read_model(*check.parent).select(
            alias_columns(build_cell(check.column, check.parent[1], bit))
        )
        for check, bit in parent_bits.items()
    ]
    parent_mask = F.col("parents")
    row_count = F.col("row_count")
    is_not_null = F.isnotnull("value")
    cells_df = union_all([model_cells_df, *parent_key_dfs])
    agg_exprs = F.count_if(parent_mask == 0).alias("row_count"), F.bit_or(
        parent_mask
    ).alias("parents")
    if any(check.test == UNIQUE for check in checks):
        packed_df = _pack_keys(cells_df).groupBy("key", "value").agg(*agg_exprs)
        counts_df = _unpack_keys(packed_df).withColumn("column_name", F.lit(columns[0]))
    else:
        counts_df = cells_df.groupBy("column_name", "value").agg(*agg_exprs)

    def build_failure_expr(check: Check) -> Column:
        is_tested_column = F.col("column_name") == check.column
        if check.test == UNIQUE:
            return F.when(is_tested_column & is_not_null & (row_count > 1), 1)
        if check.test == NOT_NULL:
            return F.when(is_tested_column & ~is_not_null, row_count)
        return F.when(
            is_tested_column
            & is_not_null
            & (parent_mask.bitwiseAND(parent_bits[check]) == 0),
            row_count,
        )

    return counts_df, [build_failure_expr(check) for check in checks]
