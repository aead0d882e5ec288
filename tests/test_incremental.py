"""Test that interrupted, replayed and out-of-order batches produce the same final tables."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lodgemart.incremental.bookings import merge_fact_bookings
from lodgemart.incremental.high_water_mark import watermark_append
from lodgemart.incremental.profiles import late_customer_rekey
from lodgemart.jobs import JOBS
from lodgemart.marts.design import BOOKINGS, CUSTOMER, HOTEL, POS
from lodgemart.marts.star import Star
from lodgemart.staging.layer import Staging
from tests.awkward_rows import generate_edge_case_tables
from tests.support import (
    SimulatedJobKill,
    assert_matches_spec,
    md5,
    stopping,
    write_tables,
)
from tests.worked_example import tables

CHANGE_DEFAULTS = {
    "delivered_on": date(2024, 4, 8),
    "changed_at": datetime(2024, 4, 2, 12),
}


def make_change_feed(*rows):
    return [
        CHANGE_DEFAULTS | {"change_id": change_id} | row
        for change_id, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("name", "stored"),
    [
        ("merge_fact_bookings", "fact_bookings"),
        ("customer_scd1_upsert", "dim_customer"),
        ("incremental_monthly_revenue", "monthly_revenue"),
        ("watermark_append", "raw_bookings"),
    ],
)
def test_job_resumes_after_interruption_and_is_idempotent(
    spark, awkward_data, warehouse, name, stored
):
    with stopping(lambda _, receipt: len(receipt.batches) == 2), pytest.raises(
        SimulatedJobKill
    ):
        JOBS[name](spark, awkward_data, warehouse.root)
    history_before_resume = warehouse.history(stored)

    for _ in range(2):
        result_df = JOBS[name](spark, awkward_data, warehouse.root)
        assert warehouse.receipt(stored).version == 4
    assert warehouse.history(stored)[:2] == history_before_resume
    assert_matches_spec(result_df, name, awkward_data)


def test_monthly_revenue_resumes_without_snapshot_or_earlier_batches(
    spark, awkward_data, tmp_path, warehouse
):
    source_tables = generate_edge_case_tables(seed=1)
    name = "incremental_monthly_revenue"
    for is_last, snapshot in ((False, source_tables["raw_bookings"]), (True, [])):
        changes = [
            r
            for r in source_tables["booking_changes"]
            if (r["delivered_on"].day == 18) == is_last
        ]
        data_dir = write_tables(
            tmp_path / str(is_last), raw_bookings=snapshot, booking_changes=changes
        )
        report_df = JOBS[name](spark, data_dir, warehouse.root)
    assert_matches_spec(report_df, name, awkward_data)


def test_out_of_order_batch_does_not_overwrite_newer_records(
    spark, awkward_data, tmp_path, warehouse
):
    source_tables = generate_edge_case_tables(seed=1)
    last_batch = [
        row
        for row in source_tables["booking_changes"]
        if row["delivered_on"] == date(2024, 3, 18)
    ]
    last_batch_dir = write_tables(
        tmp_path / "last", **source_tables | {"booking_changes": last_batch}
    )
    merge_fact_bookings(spark, last_batch_dir, warehouse.root)
    merged_df = merge_fact_bookings(spark, awkward_data, warehouse.root)
    assert_matches_spec(merged_df, "merge_fact_bookings", awkward_data)


def test_merge_preserves_audit_timestamps_and_referential_integrity(
    spark, tmp_path, warehouse
):
    changes = make_change_feed(
        {"bookingid": "B1", "hotel_name": "Lagoon"}, {"bookingid": "B7"}
    )
    data_dir = write_tables(tmp_path / "data", **tables(), booking_changes=changes)
    star = Star(Staging.of(spark, data_dir), unknown_members=True)
    star.store(HOTEL, warehouse)
    star.store(BOOKINGS, warehouse)
    merge_fact_bookings(spark, data_dir, warehouse.root)

    rows = {row.booking_id: row for row in warehouse.read(BOOKINGS.name).collect()}
    built_at = rows["B2"].created_at
    assert rows["B2"].updated_at == rows["B1"].created_at == built_at
    assert (
        built_at
        < rows["B7"].created_at
        <= rows["B7"].updated_at
        == rows["B1"].updated_at
    )
    assert rows["B7"].check_in_date_key == md5("Unknown")
    assert rows["B1"].hotel_key in {
        row.hotel_key for row in warehouse.read(HOTEL.name).collect()
    }


def test_appends_all_dated_rows_unchanged_without_watermark(spark, tmp_path, warehouse):
    dated_row = {"bookingid": " B1 ", "created_at": "2024-4-1T08:00"}
    data_dir = write_tables(
        tmp_path / "data",
        booking_changes=make_change_feed(dated_row, dated_row, {"bookingid": "B2"}),
    )
    assert watermark_append(spark, data_dir, warehouse.root).collect() == [
        (CHANGE_DEFAULTS["delivered_on"], None, 2, 0, 1, 2)
    ]
    assert (
        warehouse.read("raw_bookings").select(*dated_row).collect()
        == [tuple(dated_row.values())] * 2
    )


def test_rekey_inserts_late_arriving_customer_and_updates_only_their_facts(
    spark, tmp_path, warehouse
):
    changes = make_change_feed(
        {"customer_id": "C8"}, {"customer_id": " C8"}, {"customer_id": "C1"}
    )
    data_dir = write_tables(tmp_path / "data", **tables(), customer_changes=changes)
    for _ in range(2):
        rekeyed_df = late_customer_rekey(spark, data_dir, warehouse.root)
    assert [row.pos_transaction_id for row in rekeyed_df.collect()] == ["T4"]

    customer_ids = sorted(
        row.customer_id for row in warehouse.read("dim_customer").collect()
    )
    assert customer_ids == ["C1", "C2", "C3", "C8", "GUEST"]
    pos_df = warehouse.read("fact_pos_transactions").orderBy("pos_transaction_id")
    assert pos_df.select(
        "customer_key", F.col("updated_at") > F.col("created_at")
    ).collect() == [
        (md5(customer), customer == "C8")
        for customer in ("C1", "GUEST", "C1", "C8", "C1")
    ]


def test_rekey_preserves_existing_columns_and_unaffected_rows(
    spark, tmp_path, warehouse
):
    """Three POS lines share a trimmed ID, so their fact rows are identical when keyed to GUEST."""
    customer_by_raw_id = {"T1": "L1", " T1": "L2", "T1 ": "stranger"}
    lines = [
        {"pos_transaction_id": raw_id, "customer_id": customer}
        for raw_id, customer in customer_by_raw_id.items()
    ]
    changes = make_change_feed({"customer_id": "L1"}, {"customer_id": "L2"})
    source_tables = tables() | {
        "raw_pos_transactions": [*lines, *tables()["raw_pos_transactions"][2:]]
    }
    data_dir = write_tables(
        tmp_path / "data", **source_tables, customer_changes=changes
    )
    for model in (CUSTOMER, POS):
        Star.of(spark, data_dir).store(model, warehouse)
    original_df = warehouse.read(POS.name)
    for _ in range(2):
        late_customer_rekey(spark, data_dir, warehouse.root)

    rekeyed_df = warehouse.read(POS.name)
    assert rekeyed_df.columns == original_df.columns and len(original_df.columns) == 13
    assert [
        row.customer_key for row in original_df.exceptAll(rekeyed_df).collect()
    ] == [md5("GUEST")] * 2
    changed_df = rekeyed_df.exceptAll(original_df).select("customer_key", "created_at")
    assert sorted(changed_df.collect()) == sorted(
        (md5(customer), original_df.first().created_at) for customer in ("L1", "L2")
    )


def test_correcting_extreme_amount_leaves_no_residual_in_monthly_revenue(
    spark, tmp_path
):
    booking = {"hotel_name": "Cove", "checkindate": "2024-05-01", "nights": 1000}
    snapshot = [
        booking | {"bookingid": "B1", "ratepernight": 1e28},
        booking | {"bookingid": "B2", "totalrevenue_idr": 0.25},
    ]
    correction = {
        "bookingid": "B1",
        "ratepernight": 1.0,
        "delivered_on": date(2024, 4, 15),
    }
    changes = make_change_feed({"bookingid": "B3"}, booking | correction)
    data_dir = write_tables(tmp_path, raw_bookings=snapshot, booking_changes=changes)
    report_versions = sorted(
        JOBS["incremental_monthly_revenue"](spark, data_dir).collect()
    )
    assert [version.net_revenue for version in report_versions] == [
        pytest.approx(1e31),
        1000.25,
    ]
