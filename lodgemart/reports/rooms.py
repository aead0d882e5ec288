"""Reports on room sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import CALENDAR
from lodgemart.functions.dates import year_month
from lodgemart.functions.numbers import sum_or_zero
from lodgemart.functions.text import empty_to_null, has_text
from lodgemart.marts.design import BOOKINGS, DATE
from lodgemart.marts.star import Star
from lodgemart.operators.frames import alias_columns
from lodgemart.operators.lookups import join_lookup
from lodgemart.staging.bookings import has_stayed, is_cancelled
from lodgemart.staging.layer import Staging

STAY_COLUMNS = ("hotel_name", "check_in_date", "check_out_date")
PACE_DAYS = (0, 7, 14, 30, 60, 90)
DATE_ROLES = {
    "arrival": "check_in_date_key",
    "departure": "check_out_date_key",
    "booked": "booking_created_date_key",
}


def get_stays(staging: Staging, *extra_columns: str) -> DataFrame:
    """Return stays of at least one night with a hotel name and dates within the calendar range."""
    return (
        staging.bookings(*STAY_COLUMNS, "booking_status", *extra_columns)
        .filter(has_stayed() & has_text("hotel_name"))
        .filter(CALENDAR.covers("check_in_date") & CALENDAR.covers("check_out_date"))
        .filter(F.col("check_in_date") < F.col("check_out_date"))
        .drop("booking_status")
    )


def get_known_customer_stays(staging: Staging, *extra_columns: str) -> DataFrame:
    """Return the stays of customers who have a profile."""
    return staging.of_known_customers(
        get_stays(staging, "customer_id", *extra_columns), staging.bookings
    )


def aggregate_room_nights(stays: DataFrame) -> DataFrame:
    """Allocate each stay's net revenue evenly across its nights and aggregate per hotel and night.

    ``stays`` comes from :func:`get_stays`. Stays with the same hotel and dates are pre-aggregated
    before they are exploded into nights.
    """
    nights = F.sequence("check_in_date", F.date_sub("check_out_date", 1))
    nightly_revenue = F.col("revenue") / F.datediff("check_out_date", "check_in_date")
    return (
        stays.groupBy(*STAY_COLUMNS)
        .agg(
            F.count("*").alias("rooms"), sum_or_zero("net_revenue_idr").alias("revenue")
        )
        .withColumn("night", F.explode(nights))
        .groupBy("hotel_name", "night")
        .agg(
            F.sum("rooms").alias("rooms_sold"),
            F.sum(nightly_revenue).alias("room_revenue"),
        )
        .withColumn("average_rate", F.col("room_revenue") / F.col("rooms_sold"))
    )


def nightly_rooms_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rooms sold, room revenue and average rate per hotel and night."""
    return aggregate_room_nights(
        get_stays(Staging.of(spark, data_dir), "net_revenue_idr")
    )


def build_booking_cube(bookings: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate staged bookings over every subset of ``dimensions``.

    ``rolled_up`` is the grouping id, which distinguishes subtotals from null values. It has one
    bit set per rolled-up dimension, with the last dimension as the least significant bit.
    """
    measures = {
        "bookings": F.count("*"),
        "cancelled": F.count_if("is_cancelled"),
        "customers": F.count_distinct("customer"),
        "net_revenue": sum_or_zero("net_revenue_idr"),
    }
    derived_cols = {
        "is_cancelled": is_cancelled(),
        "customer": empty_to_null(F.col("customer_id")),
    }
    return (
        bookings.withColumns(derived_cols)
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *alias_columns(measures))
        .select("rolled_up", *dimensions, *measures)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booking totals for every combination of hotel, channel and check-in quarter."""
    date_col = "check_in_date"
    bookings = Staging.of(spark, data_dir).bookings(
        "hotel_name",
        "channel",
        date_col,
        "customer_id",
        "booking_status",
        "net_revenue_idr",
    )
    quarter = F.when(
        CALENDAR.covers(date_col),
        F.concat_ws("-Q", F.year(date_col), F.quarter(date_col)),
    )
    return build_booking_cube(
        bookings.withColumn("year_quarter", quarter),
        ("hotel_name", "channel", "year_quarter"),
    )


def compute_booking_pace(
    bookings: DataFrame, days_before: Sequence[int] = PACE_DAYS
) -> DataFrame:
    """Count staged bookings at or above each lead-time threshold, per hotel and arrival month."""
    lead_days = F.datediff("check_in_date", "booking_created_at")

    def build_pace_struct(min_days: int) -> Column:
        booking_count = F.count_if(lead_days >= min_days)
        return F.struct(
            F.lit(min_days).alias("days_before"),
            booking_count.alias("bookings"),
            F.count_if((lead_days >= min_days) & is_cancelled()).alias("cancelled"),
            (booking_count / F.count("*")).alias("booked_share"),
        )

    return (
        bookings.filter(
            CALENDAR.covers("check_in_date") & CALENDAR.covers("booking_created_at")
        )
        .filter(has_text("hotel_name") & (lead_days >= 0))
        .groupBy("hotel_name", year_month("check_in_date").alias("year_month"))
        .agg(F.array(*map(build_pace_struct, days_before)).alias("marks"))
        .select("hotel_name", "year_month", F.inline("marks"))
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative bookings by days before arrival, per hotel and arrival month."""
    columns = ("hotel_name", "check_in_date", "booking_created_at", "booking_status")
    return compute_booking_pace(Staging.of(spark, data_dir).bookings(*columns))


def aggregate_stays_by_weekday(bookings: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate stays in the booking fact by quarter, arrival weekday and departure weekday.

    ``dates`` is a role-playing dimension, joined on the arrival, departure and booking dates.
    """
    date_lookup = dates.select(
        "date_key", F.struct("year", "quarter", "day_name", "is_weekend")
    )
    stays = bookings.filter(has_stayed())
    for role, key in DATE_ROLES.items():
        stays = join_lookup(stays, key, date_lookup, role)
    return (
        stays.filter(F.isnotnull("arrival") & F.isnotnull("departure"))
        .groupBy(
            "arrival.year",
            "arrival.quarter",
            F.col("arrival.day_name").alias("arrival_day"),
            F.col("departure.day_name").alias("departure_day"),
        )
        .agg(
            F.count("*").alias("stays"),
            F.count_if("booked.is_weekend").alias("booked_at_weekend"),
            F.avg("nights").alias("average_nights"),
            sum_or_zero("net_revenue_idr").alias("net_revenue"),
        )
    )


def weekday_stay_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stays by arrival and departure weekday per quarter, for front desk shift planning."""
    star = Star.of(spark, data_dir)
    columns = (*DATE_ROLES.values(), "booking_status", "nights", "net_revenue_idr")
    return aggregate_stays_by_weekday(
        star.fact(BOOKINGS, *columns), star.dimension(DATE)
    )
