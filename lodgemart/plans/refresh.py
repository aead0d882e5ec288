"""End-to-end pipeline: CSV extracts to raw tables, staging views, star schema and data tests."""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from lodgemart.marts.star import Star
from lodgemart.operators.frames import create_local_df
from lodgemart.parallel import map_concurrently
from lodgemart.plans.build import MARTS, BuildReport, build_star
from lodgemart.quality.checks import results_to_df
from lodgemart.sources.extracts import (
    MalformedExtract,
    extract_fingerprints,
    extract_path,
    load_extracts,
)
from lodgemart.sources.files import exists
from lodgemart.sources.schemas import LOOKUP_SCHEMAS, RAW_SCHEMAS
from lodgemart.sources.tables import read_table
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.layer import STAGING_MODELS, Staging

log = logging.getLogger(__name__)
Result = TypeVar("Result")

SOURCE_TABLES = (*RAW_SCHEMAS, *LOOKUP_SCHEMAS)
MART_TABLES = tuple(model.name for model in MARTS)
REFRESH_LOG = "refresh_log"
TEST_RESULTS = "data_test_results"


class DataTestsFailed(RuntimeError):
    """Raised when tests fail in a gated refresh. ``report`` lists failures and skipped models."""

    def __init__(self, report: BuildReport) -> None:
        super().__init__(
            f"data tests failed for {', '.join(sorted(report.failed))}; "
            f"not published: {', '.join(sorted(report.skipped)) or 'nothing'}"
        )
        self.report = report


def refresh_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    gate: bool = True,
    **options: Any,
) -> DataFrame:
    """Run :func:`refresh` on the warehouse in ``output_dir``."""
    return refresh(Warehouse(spark, output_dir), input_dir, gate, **options)


def refresh(
    warehouse: Warehouse,
    input_dir: str,
    gate: bool = True,
    retry_delay: float = 0,
    unknown_members: bool = False,
    facts_by_day: bool = False,
    lists_dir: str | None = None,
) -> DataFrame:
    """Load the four extracts in ``input_dir`` and rebuild the warehouse from them.

    Each manually maintained lookup table is loaded from its own extract if present, otherwise from
    ``lists_dir``. If neither is available, the existing table is kept or an empty one is created.

    The load and build stages are each retried once, ``retry_delay`` seconds after a failure. If the
    last refresh was interrupted and the extracts are unchanged, its completed tables are reused.
    If ``gate`` is true, a failing test blocks downstream tables from being published and raises
    :class:`DataTestsFailed`. See :class:`Star` for ``unknown_members`` and ``facts_by_day``.
    Returns one row per table with its row count and test counts.
    """
    spark = warehouse.spark
    lookup_extracts = [
        name for name in LOOKUP_SCHEMAS if exists(spark, extract_path(input_dir, name))
    ]
    fingerprints = extract_fingerprints(
        spark, input_dir, [*RAW_SCHEMAS, *lookup_extracts]
    )
    star_options = {"unknown_members": unknown_members, "facts_by_day": facts_by_day}
    request = {"extracts": fingerprints, "lists": lists_dir, **star_options}
    run_metadata = _begin_attempt(warehouse, input_dir, request)

    def get_completed_tables(tables: tuple[str, ...]) -> set[str]:
        return {
            table
            for table in tables
            if _get_run_id(warehouse, table) == run_metadata["run"]
        }

    def load() -> dict[str, int]:
        pending = set(SOURCE_TABLES) - get_completed_tables(SOURCE_TABLES)
        row_counts = load_extracts(
            warehouse, input_dir, sorted(pending & fingerprints.keys()), **run_metadata
        )
        for table in pending - fingerprints.keys():
            _ensure_lookup_table(warehouse, table, lists_dir, run_metadata)
        return row_counts

    def build() -> BuildReport:
        star = Star(Staging.kept_in(warehouse), **star_options)
        return build_star(
            star,
            warehouse,
            gate=gate,
            keep=get_completed_tables(MART_TABLES),
            notes=run_metadata,
        )

    log.info("loaded rows: %s", _retry_once(load, retry_delay))
    report = _retry_once(build, retry_delay)
    # Written last, so its receipt also serves as the run's completion marker.
    warehouse.replace(
        TEST_RESULTS, results_to_df(spark, report.results).coalesce(1), **run_metadata
    )
    if gate and report.failed:
        raise DataTestsFailed(report)
    return _build_summary(warehouse, report)


def list_table_attempts(warehouse: Warehouse) -> DataFrame:
    """List each raw and mart table with the refresh attempt that wrote it and its row count."""
    row_counts = map_concurrently(
        warehouse.spark, warehouse.row_count, (*RAW_SCHEMAS, *MART_TABLES)
    )
    rows = [
        (table, warehouse.receipt(table).notes.get("attempt"), row_count)
        for table, row_count in row_counts.items()
    ]
    return create_local_df(
        warehouse.spark, rows, "table_name string, attempt int, row_count bigint"
    )


def _get_run_id(warehouse: Warehouse, table: str) -> int | None:
    return warehouse.receipt(table).notes.get("run")


def _ensure_lookup_table(
    warehouse: Warehouse, table: str, lists_dir: str | None, run_metadata: dict
) -> None:
    spark = warehouse.spark
    if lists_dir:
        warehouse.replace(table, read_table(spark, lists_dir, table), **run_metadata)
    elif not warehouse.exists(table):
        log.warning("there is no list %s, so lines keep their own values", table)
        warehouse.replace(
            table,
            create_local_df(spark, [], LOOKUP_SCHEMAS[table].toDDL()),
            **run_metadata,
        )


def _begin_attempt(
    warehouse: Warehouse, input_dir: str, request: dict
) -> dict[str, int]:
    """Log the next attempt of an incomplete run, or the first attempt of a new run."""
    last_attempt = warehouse.receipt(REFRESH_LOG).notes
    if (
        last_attempt.get("request") == request
        and _get_run_id(warehouse, TEST_RESULTS) != last_attempt["run"]
    ):
        run_id = last_attempt["run"]
        attempt = last_attempt["attempt"] + 1
    else:
        run_id = last_attempt.get("run", 0) + 1
        attempt = 1
    log_entry = create_local_df(
        warehouse.spark,
        [(run_id, attempt, input_dir, datetime.now(UTC))],
        "run int, attempt int, input_dir string, started_at timestamp",
    )
    warehouse.append(
        REFRESH_LOG, log_entry, run=run_id, attempt=attempt, request=request
    )
    return {"run": run_id, "attempt": attempt}


def _retry_once(stage: Callable[[], Result], delay: float) -> Result:
    try:
        return stage()
    except MalformedExtract:
        raise
    except Exception as error:
        log.warning("the %s stage failed and is tried again: %s", stage.__name__, error)
        time.sleep(delay)
        return stage()


def _build_summary(warehouse: Warehouse, report: BuildReport) -> DataFrame:
    layers = {"raw": RAW_SCHEMAS, "staging": STAGING_MODELS, "mart": MART_TABLES}
    raw_row_counts = map_concurrently(warehouse.spark, warehouse.row_count, RAW_SCHEMAS)
    rows = [
        (
            table,
            layer,
            raw_row_counts[table] if layer == "raw" else report.row_count(table),
            report.tests_run(table),
            report.tests_failed(table),
        )
        for layer, tables in layers.items()
        for table in tables
    ]
    return create_local_df(
        warehouse.spark,
        rows,
        "table_name string, layer string, row_count bigint, tests_run bigint, tests_failed bigint",
    )
