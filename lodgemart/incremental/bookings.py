"""Incrementally update bookings from the booking change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.text import has_text
from lodgemart.incremental.deliveries import (
    FEED_COLUMNS,
    get_latest_changes,
    merge_deliveries,
    read_merged_table,
)
from lodgemart.marts.design import BOOKINGS, HOTEL
from lodgemart.marts.dimensions import build_hotel_dimension
from lodgemart.marts.star import Star
from lodgemart.operators.lookups import with_audit_timestamps
from lodgemart.operators.skew import skew_join
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.bookings import stage_bookings
from lodgemart.staging.layer import Staging

COMPARED_COLUMNS = (
    "hotel_name",
    "room_type",
    "check_in_date",
    "check_out_date",
    "nights",
    "booking_status",
    "rate_per_night",
)


def booking_changes(feed: DataFrame, *columns: str) -> DataFrame:
    """Apply the booking staging rules to the change feed and drop rows without a booking id."""
    selected_columns = dict.fromkeys(("booking_id", *columns, *FEED_COLUMNS))
    return stage_bookings(feed, *selected_columns).filter(has_text("booking_id"))


def add_new_hotels(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append new hotels from the change feed to the hotel dimension, if that table exists."""
    if warehouse.exists(HOTEL.name):
        feed_hotels = build_hotel_dimension(booking_changes(feed, HOTEL.natural))
        new_hotels = materialize(
            feed_hotels.join(warehouse.read(HOTEL.name), HOTEL.key, "left_anti")
        )
        if not new_hotels.isEmpty():
            warehouse.append(HOTEL.name, with_audit_timestamps(new_hotels))


def merge_fact_bookings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert batches of new and changed bookings into the booking fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    star = Star.of(spark, data_dir).continuing(BOOKINGS, warehouse)

    def build_fact_rows(feed: DataFrame) -> DataFrame:
        staged = booking_changes(feed, *BOOKINGS.staged_columns())
        return star.keyed(staged, BOOKINGS, *BOOKINGS.columns, *FEED_COLUMNS)

    feed = star.staging.read("booking_changes")
    add_new_hotels(warehouse, feed)
    merge_deliveries(warehouse, star, BOOKINGS, feed, build_fact_rows)
    return read_merged_table(warehouse, BOOKINGS.name)


def booking_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each booking in the feed as insert, update or unchanged relative to the snapshot."""
    staging = Staging.of(spark, data_dir)
    changes = booking_changes(staging.read("booking_changes"), *COMPARED_COLUMNS)
    latest = materialize(
        get_latest_changes(changes, "booking_id").select(
            "booking_id", "change_id", F.struct(*COMPARED_COLUMNS).alias("new")
        )
    )
    snapshot = staging.bookings("booking_id", *COMPARED_COLUMNS)
    changed_columns = [
        F.when(F.bool_or(~F.col(name).eqNullSafe(F.col("new")[name])), name)
        for name in COMPARED_COLUMNS
    ]
    diffs = (
        skew_join(snapshot, latest, ["booking_id"], "inner", keys_like=staging.bookings)
        .groupBy("booking_id")
        .agg(F.concat_ws(",", *changed_columns).alias("altered"))
    )
    change_type = F.when(F.isnull("altered"), "insert").when(
        has_text("altered"), "update"
    )
    return latest.join(diffs, "booking_id", "left").select(
        "booking_id",
        "change_id",
        change_type.otherwise("unchanged").alias("change_type"),
        F.coalesce("altered", F.lit("")).alias("changed_columns"),
    )
