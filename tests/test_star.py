"""Test staging, the star schema and the headline reports against hand-calculated results."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lodgemart.business import CALENDAR
from lodgemart.marts import star as star_jobs
from lodgemart.marts.design import (
    BOOKINGS,
    CAMPAIGN,
    CUSTOMER,
    DATE,
    HOTEL,
    POS,
    PRODUCT,
)
from lodgemart.marts.star import Star
from lodgemart.reports import headline
from tests.support import assert_same_rows, md5, get_physical_plan


@pytest.fixture(scope="module")
def star(spark, example_data):
    return Star.of(spark, example_data)


def test_bookings_are_cleaned_and_converted_to_idr(star):
    columns = (
        "booking_id",
        "check_out_date",
        "booking_status",
        "channel",
        "net_revenue_idr",
    )
    assert_same_rows(
        star.staging.bookings(*columns).collect(),
        [
            ("B1", date(2024, 1, 13), "Checked Out", "Walk-In", 2_700_000.0),
            ("B2", date(2024, 2, 12), "Cancelled", "Online", 3_160_000.0),
            ("B3", date(2024, 2, 2), "Unknown", None, None),
            ("B4", None, "No Show", "Online", 200.0),
        ],
    )


def test_pos_lines_are_deduplicated_imputed_and_overridden_by_lookups(star):
    columns = (
        "hotel_name",
        "transaction_date",
        "category",
        "total_amount",
        "unit_price",
    )
    assert_same_rows(
        star.staging.pos(*columns).collect(),
        [
            ("Cove", date(2024, 1, 11), "Food", 150_000, 50_000),
            ("Unknown", date(2024, 1, 5), "Beverage", 25_000, 25_000),
            ("Dune", date(2024, 1, 15), "Other", 160_000, 80_000),
            ("Ridge", date(2024, 1, 15), "Other", 10, None),
            ("Cove", None, "Dessert", 30_000, 30_000),
        ],
    )


def test_customer_profiles_are_ranked_by_validity_then_completeness_then_email(star):
    assert_same_rows(
        star.dimension(CUSTOMER)
        .select("customer_id", "email", "loyalty_tier")
        .collect(),
        [
            ("C1", "ana@mail.test", "Gold"),
            ("C2", "bob2@mail.test", "Silver"),
            ("C3", "a@mail.test", "Bronze"),
            ("GUEST", None, "Bronze"),
        ],
    )


def test_dimensions_contain_natural_keys_from_sources(star):
    def get_natural_keys(dimension):
        return {row[dimension.natural] for row in star.dimension(dimension).collect()}

    assert get_natural_keys(HOTEL) == {"Cove", "Ridge", "Dune"}
    assert get_natural_keys(CAMPAIGN) == {"SUMMER", None}
    assert get_natural_keys(PRODUCT) == {
        "Nasi Goreng",
        "Coffee",
        "Cocktail",
        "Mystery Dish",
        "Ice Cream",
    }


def test_date_dimension_covers_every_calendar_day(star):
    def build_expected_row(day):
        date_parts = day.year, day.month, day.day, (day.month + 2) // 3
        labels = f"{day:%A}", f"{day:%B}", f"{day:%Y-%m}"
        return md5(str(day)), day, *date_parts, *labels, day.weekday() >= 5

    days = [CALENDAR.first + timedelta(offset) for offset in range(1827)]
    assert_same_rows(star.dimension(DATE).collect(), map(build_expected_row, days))


def test_unmatched_values_get_guest_or_unknown_key_but_booking_dates_stay_null(star):
    assert_same_rows(
        star.fact(BOOKINGS, "customer_key", "hotel_key", "check_in_date_key").collect(),
        [
            (md5("C1"), md5("Cove"), md5("2024-01-10")),
            (md5("C2"), md5("Cove"), md5("2024-02-10")),
            (md5("GUEST"), md5("Unknown"), None),
            (md5("GUEST"), md5("Ridge"), md5("2024-03-01")),
        ],
    )
    assert dict(star.fact(POS, "pos_transaction_id", "date_key").collect())[
        "T5"
    ] == md5("Unknown")


def test_headline_reports_match_expected_values(spark, example_data):
    assert headline.revenue_by_hotel_month(spark, example_data).collect() == [
        ("Cove", "2024-01", 3_000_000, 2_700_000),
        ("Cove", "2024-02", 3_160_000, 3_160_000),
        ("Ridge", "2024-03", 200, 200),
    ]
    assert headline.fb_spend_per_booking(spark, example_data).first() == (
        2,
        180_000,
        1,
        180_000,
    )
    assert headline.completion_by_channel(spark, example_data).first() == (
        "Online",
        2,
        0,
    )
    assert headline.roas_by_campaign(spark, example_data).collect() == [
        ("SUMMER", 1_250_000, 250_000, 5)
    ]


def test_rebuild_overwrites_table_and_resets_audit_timestamps(
    spark, example_data, warehouse
):
    star_jobs.dim_campaign(spark, example_data, warehouse.root)
    rebuild_start = datetime.now(UTC)
    star_jobs.dim_campaign(spark, example_data, warehouse.root)
    is_fresh = (F.col("created_at") >= rebuild_start) & (
        F.col("updated_at") == F.col("created_at")
    )
    assert warehouse.read(CAMPAIGN.name).select(is_fresh).collect() == [
        (True,),
        (True,),
    ]


def test_fact_partitioned_by_day_supports_dynamic_partition_pruning(star, warehouse):
    replace(star, facts_by_day=True).store(BOOKINGS, warehouse)
    star.store(DATE, warehouse)
    bookings_df = warehouse.read(BOOKINGS.name)
    assert bookings_df.columns == [*BOOKINGS.columns, "created_at", "updated_at"]
    assert_same_rows(
        bookings_df.select(*BOOKINGS.columns).collect(), star.fact(BOOKINGS).collect()
    )

    february_df = warehouse.read(DATE.name).filter(F.col("year_month") == "2024-02")
    arrivals_df = bookings_df.join(
        february_df, F.col("check_in_date_key") == F.col("date_key")
    )
    assert "dynamicpruning" in get_physical_plan(arrivals_df)
    assert [row.booking_id for row in arrivals_df.collect()] == ["B2"]
