"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from lodgemart.jobs import JOBS
from lodgemart.marts.design import FACTS
from lodgemart.marts.star import Star
from lodgemart.staging.layer import STAGING_MODELS, Staging
from tests.support import (
    assert_matches_spec,
    get_physical_plan,
    measure_shuffle_bytes,
    write_tables,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


def count_shuffles(df):
    return get_physical_plan(df).count("Exchange hashpartitioning")


def get_scanned_columns(df):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return {name for scan in scans for name in re.findall(r"(\w+)#", scan)}


def test_staging_shuffles_only_for_pos_deduplication_and_avoids_python_udfs(
    spark, small_data
):
    staging = Staging.of(spark, small_data)
    for name in STAGING_MODELS:
        assert count_shuffles(staging.model(name)) == (name == "stg_pos_transactions")
        assert "Python" not in get_physical_plan(staging.model(name))


def test_report_scans_only_required_columns(spark, small_data):
    report_df = JOBS["completion_by_channel"](spark, small_data)
    assert get_scanned_columns(report_df) == {"channel", "booking_status"}


def test_deduplication_scans_only_required_columns(spark, small_data):
    pos_df = Staging.of(spark, small_data).pos("outlet_name")
    assert get_scanned_columns(pos_df) == {
        "pos_transaction_id",
        "transaction_date",
        "outlet_name",
    }


def test_unique_pos_lines_are_not_shuffled(spark, tmp_path, as_if_large):
    ids = [*map(str, range(500)), "7", " 7", None, None]
    pos_rows = [
        {"pos_transaction_id": id_, "staff_id": f"{n:04}" * 250}
        for n, id_ in enumerate(ids)
    ]
    data_dir = write_tables(tmp_path, raw_pos_transactions=pos_rows)
    staging = Staging.of(spark, data_dir)
    assert measure_shuffle_bytes(staging.pos("staff_id")) < 50_000
    assert staging.pos("pos_transaction_id").count() == 502
    assert_matches_spec(staging.pos(), "stg_pos_transactions", data_dir)


def test_target_table_filter_is_pushed_down(spark, small_data):
    plan = get_physical_plan(JOBS["ingest_booking_records"](spark, small_data))
    assert "EqualTo(target_table,raw_bookings)" in plan


def get_max_codegen_method_size(df, capsys):
    df.collect()
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


@pytest.mark.parametrize("fact", FACTS, ids=lambda fact: fact.name)
def test_fact_codegen_stays_within_jit_limit(spark, small_data, capsys, fact):
    fact_df = Star.of(spark, small_data).fact(fact)
    assert get_max_codegen_method_size(fact_df, capsys) <= JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    "name", ["nightly_rooms_sold", "hotel_daily_scorecard", "safe_cast_audit"]
)
def test_report_codegen_stays_within_jit_limit(spark, small_data, capsys, name):
    report_df = JOBS[name](spark, small_data)
    assert get_max_codegen_method_size(report_df, capsys) <= JIT_METHOD_SIZE_LIMIT
