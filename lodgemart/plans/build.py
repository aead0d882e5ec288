"""Build the star schema layer by layer, with data tests between the layers."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import UNKNOWN
from lodgemart.functions.keys import member_key
from lodgemart.marts.design import (
    BOOKINGS,
    DIMENSIONS,
    FACTS,
    MARKETING,
    POS,
    Dimension,
    Fact,
)
from lodgemart.marts.star import Star
from lodgemart.operators.frames import create_local_df
from lodgemart.parallel import map_concurrently, run_concurrently
from lodgemart.quality.checks import Check, CheckResult, run_checks
from lodgemart.quality.suite import DATA_TESTS, KEY_TESTS
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.layer import STAGING_MODELS, Staging

MARTS = (*DIMENSIONS, *FACTS)
MODEL_NAMES = (*STAGING_MODELS, *(model.name for model in MARTS))
# The amount column summed for each fact table's control total.
CONTROL_AMOUNTS = {
    BOOKINGS: "net_revenue_idr",
    POS: "total_amount",
    MARKETING: "spend_idr",
}


@dataclass
class BuildReport:
    """The outcome of a build: its test results and skipped models."""

    results: list[CheckResult] = field(default_factory=list)
    skipped: set[str] = field(default_factory=set)

    @property
    def failed(self) -> set[str]:
        """The models with a failing test."""
        return {result.model for result in self.results if not result.passed}

    def status(self, model: str) -> str:
        """Return the model's status: 'passed', 'failed' or 'skipped'."""
        if model in self.skipped:
            return "skipped"
        return "failed" if model in self.failed else "passed"

    def tests_run(self, model: str) -> int:
        """Return the number of tests run for the model."""
        return sum(result.model == model for result in self.results)

    def tests_failed(self, model: str) -> int:
        """Return the number of failed tests for the model."""
        return sum(
            result.model == model and not result.passed for result in self.results
        )

    def row_count(self, model: str) -> int | None:
        """Return the row count recorded by the model's tests, or None if none ran."""
        return next(
            (result.row_count for result in self.results if result.model == model), None
        )


def build_star(
    star: Star,
    warehouse: Warehouse,
    checks: Sequence[Check] = DATA_TESTS,
    gate: bool = True,
    keep: Collection[str] = (),
    notes: Mapping[str, Any] | None = None,
) -> BuildReport:
    """Register the staging models as views, then write the dimensions followed by the facts.

    If ``gate`` is true, each layer is tested before the next is built. A failing model is still
    published, but its downstream models are skipped and keep their previous tables. Otherwise, all
    tests run together at the end. Tables named in ``keep`` are already up to date, so they are
    tested but not rewritten. ``notes`` are recorded in the receipt of each table written.
    """
    spark = warehouse.spark
    built_at = datetime.now(UTC)
    report = BuildReport()

    def read_model(model: str, *columns: str) -> DataFrame:
        if model in STAGING_MODELS:
            return star.staging.model(model, *columns)
        return warehouse.read(model)

    def run_tests(models: Collection[str]) -> None:
        model_checks = [check for check in checks if check.model in models]
        report.results += run_checks(spark, model_checks, read_model)

    def write_model(model: Dimension | Fact) -> DataFrame:
        if model.name not in keep:
            star.store(model, warehouse, built_at, **(notes or {}))
        return warehouse.read(model.name)

    star.staging.create_views()
    if gate:
        run_tests(STAGING_MODELS)
    if any(POS.staging in model.inputs for model in MARTS if model.name not in keep):
        star = replace(star, staging=star.staging.sharing_pos())

    for layer in (DIMENSIONS, FACTS):
        blocked = report.failed | report.skipped
        runnable = [model for model in layer if blocked.isdisjoint(model.inputs)]
        report.skipped.update(model.name for model in layer if model not in runnable)
        stored = {
            model.name: df
            for model, df in map_concurrently(spark, write_model, runnable).items()
        }
        star = replace(star, stored=stored)
        if gate:
            run_tests(stored)
    if not gate:
        run_tests(MODEL_NAMES)
    return report


def control_total(model: Dimension | Fact) -> Column:
    """Return the sum of a fact's main amount column, or null for a dimension."""
    amount = F.col(CONTROL_AMOUNTS[model]) if model in CONTROL_AMOUNTS else F.lit(None)
    return F.sum(amount.cast("double"))


def star_schema_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all eight mart tables without data tests and return their control totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_star(Star.of(spark, data_dir), warehouse, checks=())

    def compute_totals(model: Dimension | Fact) -> tuple:
        distinct_keys = F.count_distinct(F.unhex(model.key))
        totals = warehouse.read(model.name).agg(
            F.count("*"), distinct_keys, control_total(model)
        )
        return model.name, *totals.first()

    return create_local_df(
        spark,
        map_concurrently(spark, compute_totals, MARTS).values(),
        "table_name string, row_count bigint, distinct_keys bigint, total_idr double",
    )


def gated_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build with the quality gate enabled and report each model as passed, failed or skipped."""
    report = build_star(Star.of(spark, data_dir), Warehouse(spark, warehouse_dir))
    outcomes = [
        (
            name,
            report.status(name),
            report.row_count(name),
            None if name in report.skipped else report.tests_failed(name),
        )
        for name in MODEL_NAMES
    ]
    return create_local_df(
        spark,
        outcomes,
        "model string, status string, row_count bigint, failed_tests bigint",
    )


def unknown_member_star(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the star schema with unknown members and check the facts for orphaned keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_star(
        Star(Staging.of(spark, data_dir), unknown_members=True), warehouse, checks=()
    )

    def count_rows(model: Dimension | Fact) -> dict[str, int]:
        fallback_counts = [
            F.count_if(F.col(link.key) == member_key(link.fallback or UNKNOWN)).alias(
                link.key
            )
            for link in (model.links if isinstance(model, Fact) else ())
        ]
        df = warehouse.read(model.name)
        return df.agg(F.count("*").alias("rows"), *fallback_counts).first().asDict()

    counts_by_model, results = run_concurrently(
        spark,
        lambda: map_concurrently(spark, count_rows, MARTS),
        lambda: run_checks(spark, KEY_TESTS, lambda model, *_: warehouse.read(model)),
    )
    orphan_counts = Counter()
    for result in results:
        orphan_counts[result.model, result.column_name] += result.failures
    foreign_key_stats = [
        (
            fact.name,
            link.key,
            counts_by_model[link.dimension]["rows"],
            counts_by_model[fact]["rows"],
            counts_by_model[fact][link.key],
            orphan_counts[fact.name, link.key],
        )
        for fact in FACTS
        for link in fact.links
    ]
    return create_local_df(
        spark,
        foreign_key_stats,
        "fact string, key_column string, dimension_rows bigint, fact_rows bigint, "
        "fallback_rows bigint, orphan_rows bigint",
    )
