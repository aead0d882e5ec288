"""Helpers for comparing results and for writing small source tables."""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lodgemart.operators import skew
from lodgemart.operators.frames import create_local_df
from lodgemart.sources.schemas import SCHEMAS
from lodgemart.sources.warehouse import TableCommit, Warehouse
from lodgemart.sql_specs import build_standalone_sql

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "decimal(38,9)": "DECIMAL(38,9)",
    "array<string>": "VARCHAR[]",
}


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with multiple partitions to mimic a real table."""
    return create_local_df(spark, rows, schema).repartition(4)


def evaluate(
    spark: SparkSession,
    transform: Callable[..., Column],
    schema: str,
    rows: Iterable[Sequence],
) -> list:
    """Evaluate a column function on each row of arguments, exercising Spark's codegen path."""
    input_df = create_local_df(spark, rows, schema).coalesce(1)
    return [
        row[0]
        for row in input_df.select(transform(*map(F.col, input_df.columns))).collect()
    ]


def assert_column_transform(
    spark: SparkSession,
    transform: Callable[[Column], Column],
    cases: Mapping,
    dtype: str = "string",
) -> None:
    """Assert that a single-column transform maps each key of ``cases`` to its value."""
    results = evaluate(
        spark, transform, f"value {dtype}", [(value,) for value in cases]
    )
    assert dict(zip(cases, results)) == cases


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet with a source table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a full set of source tables, empty unless rows are given."""
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> tuple[dict[str, str], list[tuple]]:
    """Query the source tables in DuckDB and return the result's schema and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        result = connection.sql(sql)
        return dict(zip(result.columns, map(str, result.types))), result.fetchall()


def run_spec_sql(spec_name: str, data_dir: str) -> list[dict]:
    """Run the named SQL spec in DuckDB and return its rows as dicts."""
    columns, rows = run_sql(build_standalone_sql(spec_name), data_dir)
    return [dict(zip(columns, row)) for row in rows]


def _sort_key(row: Sequence) -> tuple:
    exact_values = [str(cell) for cell in row if not isinstance(cell, float)]
    rounded_floats = [f"{cell + 0.0:.7e}" for cell in row if isinstance(cell, float)]
    return exact_values, [cell is None for cell in row], rounded_floats


def _cells_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual_rows = sorted(actual, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(map(_cells_equal, left, right)), (
            tuple(left),
            right,
        )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB result."""
    columns, rows = run_sql(sql, data_dir)
    assert [(name, DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes] == list(
        columns.items()
    )
    assert_same_rows(result_df.collect(), rows)


def assert_matches_spec(result_df: DataFrame, spec_name: str, data_dir: str) -> None:
    assert_matches_sql(result_df, build_standalone_sql(spec_name), data_dir)


@contextmanager
def large_table_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans on small inputs by disabling broadcasts and splitting hot keys."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ALWAYS_SMALL_BYTES", -1)
        patch.setattr(skew, "PROBE_FRACTION", 1.0)
        patch.setattr(skew, "MIN_PROBED_ROWS", 2)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


class SimulatedJobKill(BaseException):
    """Simulates a killed job. Extends ``BaseException`` so that retry logic does not catch it."""


@contextmanager
def stopping(
    when: Callable[[str, TableCommit], bool],
    error: type[BaseException] = SimulatedJobKill,
    published: bool = False,
) -> Iterator[None]:
    """Inject a failure once a commit's files are on disk, just before or after it is published."""
    original_publish = Warehouse.publish

    def publish_with_failure(
        warehouse: Warehouse, name: str, commit: TableCommit
    ) -> None:
        should_fail = when(name, commit)
        if published or not should_fail:
            original_publish(warehouse, name, commit)
        if should_fail:
            raise error("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "publish", publish_with_failure)
        yield


def run_checks_concurrently(
    check: Callable[[str], None], names: Iterable[str]
) -> dict[str, Future]:
    """Run a check for each job concurrently, since a single job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
