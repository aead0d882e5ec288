"""Tests for the quality-gated build and the end-to-end refresh from CSV extracts."""

import pytest

from lodgemart.marts.design import DIMENSIONS, FACTS
from lodgemart.plans.build import gated_build
from lodgemart.plans.refresh import (
    MART_TABLES,
    TEST_RESULTS,
    DataTestsFailed,
    refresh_warehouse,
    list_table_attempts,
)
from lodgemart.sources.extracts import MalformedExtract, load_extracts
from lodgemart.sources.schemas import RAW_SCHEMAS
from lodgemart.staging.layer import STAGED_LINES, Staging
from tests.support import SimulatedJobKill, assert_matches_spec, stopping, write_tables
from tests.worked_example import (
    BOOKINGS,
    ROWS_BY_TABLE,
    VALID_ROWS_BY_TABLE,
    tables,
    write_extracts,
)

FACT_TABLES = [fact.name for fact in FACTS]


def test_failed_data_test_skips_only_downstream_models(spark, tmp_path, warehouse):
    valid_dir = write_tables(tmp_path / "sound", **tables(VALID_ROWS_BY_TABLE))
    assert {
        row.status for row in gated_build(spark, valid_dir, warehouse.root).collect()
    } == {"passed"}
    assert spark.table("stg_bookings").count() == 2

    with_duplicates = tables(VALID_ROWS_BY_TABLE | {"raw_bookings": BOOKINGS[:1] * 3})
    status_df = gated_build(
        spark, write_tables(tmp_path / "repeated", **with_duplicates), warehouse.root
    )
    skipped_tables = ["dim_hotel", *FACT_TABLES]
    assert {
        row.model: row.status for row in status_df.collect() if row.status != "passed"
    } == {
        "stg_bookings": "failed",
        **dict.fromkeys(skipped_tables, "skipped"),
    }
    versions = {name: warehouse.receipt(name).version for name in MART_TABLES}
    assert versions == {
        name: 1 if name in skipped_tables else 2 for name in MART_TABLES
    }
    assert warehouse.row_count("fact_bookings") == 2


def test_interrupted_refresh_resumes_from_committed_tables(
    spark, tmp_path, warehouse, example_data
):
    extracts_dir = write_extracts(tmp_path / "extracts")
    with stopping(lambda name, _: name in FACT_TABLES), pytest.raises(SimulatedJobKill):
        refresh_warehouse(spark, extracts_dir, warehouse.root, gate=False)
    assert set(warehouse.tables()).isdisjoint([*FACT_TABLES, TEST_RESULTS])

    summary = refresh_warehouse(
        spark, extracts_dir, warehouse.root, gate=False
    ).collect()
    assert (
        sum(row.tests_run for row in summary) == warehouse.row_count(TEST_RESULTS) == 47
    )
    assert sum(row.tests_failed for row in summary) == 8
    assert {
        row.table_name: row.attempt for row in list_table_attempts(warehouse).collect()
    } == {
        **dict.fromkeys(
            [*RAW_SCHEMAS, *(dimension.name for dimension in DIMENSIONS)], 1
        ),
        **dict.fromkeys(FACT_TABLES, 2),
    }
    for name in set(MART_TABLES) - {"dim_date"}:
        mart_df = warehouse.read(name).drop("created_at", "updated_at")
        assert_matches_spec(mart_df, name, example_data)


def test_changed_extracts_start_a_new_run(spark, tmp_path, warehouse):
    for rows_by_table in (ROWS_BY_TABLE, VALID_ROWS_BY_TABLE):
        extracts_dir = write_extracts(tmp_path / "extracts", rows_by_table)
        with (
            stopping(lambda name, _: name == "raw_customers"),
            pytest.raises(SimulatedJobKill),
        ):
            refresh_warehouse(spark, extracts_dir, warehouse.root)
        assert warehouse.row_count("raw_bookings") == len(rows_by_table["raw_bookings"])


def test_second_failure_aborts_run_before_next_stage(spark, tmp_path, warehouse):
    attempts = []

    def fail_on_bookings(name, commit):
        attempts.append(name)
        return name == "raw_bookings"

    with stopping(fail_on_bookings, OSError), pytest.raises(OSError):
        refresh_warehouse(spark, write_extracts(tmp_path / "extracts"), warehouse.root)
    assert (attempts.count("raw_bookings"), attempts.count("raw_customers")) == (2, 1)
    assert set(warehouse.tables()).isdisjoint(MART_TABLES)


def test_transient_error_is_retried_and_failed_data_tests_are_reported(
    spark, tmp_path, warehouse
):
    fail_once = iter([True])
    with (
        stopping(
            lambda name, _: name == "dim_date" and next(fail_once, False), OSError
        ),
        pytest.raises(DataTestsFailed) as exc_info,
    ):
        refresh_warehouse(spark, write_extracts(tmp_path / "extracts"), warehouse.root)
    assert exc_info.value.report.failed == set(FACT_TABLES)
    assert warehouse.row_count("dim_date") == 1827


def test_malformed_extract_is_not_retried(spark, tmp_path, warehouse, caplog):
    extracts_dir = write_extracts(
        tmp_path / "extracts", ROWS_BY_TABLE | {"raw_customers": [("too", "short")]}
    )
    with pytest.raises(MalformedExtract):
        refresh_warehouse(spark, extracts_dir, warehouse.root)
    assert "tried again" not in caplog.text


def test_lookup_tables_are_optional_and_persist_across_refreshes(
    spark, tmp_path, warehouse, example_data
):
    def refresh_and_count_rows(run_name, **options):
        extracts_dir = write_extracts(
            tmp_path / run_name, {name: ROWS_BY_TABLE[name] for name in RAW_SCHEMAS}
        )
        refresh_warehouse(spark, extracts_dir, warehouse.root, gate=False, **options)
        return warehouse.row_count("outlet_hotels"), warehouse.row_count("dim_hotel")

    assert refresh_and_count_rows("first") == (0, 2)
    assert refresh_and_count_rows("second", lists_dir=example_data) == (2, 3)
    assert refresh_and_count_rows("third") == (2, 3)


def test_materialized_pos_lines_are_reused_until_sources_change(
    spark, tmp_path, warehouse
):
    def reads_materialized_lines():
        files = Staging.of(spark, warehouse.root).pos("hotel_name").inputFiles()
        return all(STAGED_LINES in file for file in files)

    extracts_dir = write_extracts(tmp_path / "extracts")
    load_extracts(warehouse, extracts_dir, ROWS_BY_TABLE)
    assert not reads_materialized_lines()
    Staging.kept_in(warehouse).pos()
    assert reads_materialized_lines()
    load_extracts(warehouse, extracts_dir, ["outlet_hotels"])
    assert not reads_materialized_lines()
