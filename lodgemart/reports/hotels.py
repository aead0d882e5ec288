"""Reports that combine room, restaurant and advertising metrics per hotel.

Each source is aggregated separately and the results are unioned, which avoids join fan-out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import CALENDAR, UNKNOWN
from lodgemart.functions.keys import surrogate_key
from lodgemart.functions.numbers import safe_ratio, sum_or_zero
from lodgemart.functions.text import empty_to_null
from lodgemart.marts.dimensions import at_named_hotel
from lodgemart.operators.frames import alias_columns, union_all
from lodgemart.reports.rooms import aggregate_room_nights, get_stays
from lodgemart.staging.bookings import has_stayed
from lodgemart.staging.layer import Staging


def _aggregate_by_hotel_day(
    df: DataFrame, date_col: str, **measures: Column
) -> DataFrame:
    hotel_name = F.coalesce("hotel_name", F.lit(UNKNOWN))
    return (
        df.filter(CALENDAR.covers(date_col))
        .groupBy(hotel_name.alias("hotel_name"), F.col(date_col).alias("date_day"))
        .agg(*alias_columns(measures))
    )


def hotel_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals, room revenue, restaurant sales and ad spend per hotel and day."""
    staging = Staging.of(spark, data_dir)
    bookings = staging.bookings(
        "hotel_name", "check_in_date", "booking_status", "net_revenue_idr"
    )
    pos_lines = staging.pos("hotel_name", "transaction_date", "total_amount")
    marketing = staging.marketing("hotel_name", "campaign_date", "spend_idr")
    aggregates = [
        _aggregate_by_hotel_day(
            bookings.filter(has_stayed()),
            "check_in_date",
            arrivals=F.count("*"),
            room_revenue=F.sum("net_revenue_idr"),
        ),
        _aggregate_by_hotel_day(
            pos_lines,
            "transaction_date",
            pos_lines=F.count("*"),
            fb_amount=F.sum("total_amount"),
        ),
        _aggregate_by_hotel_day(
            marketing, "campaign_date", ad_spend=F.sum("spend_idr")
        ),
    ]
    combined = union_all(aggregates, fill_missing=True)
    keys = ("hotel_name", "date_day")
    return combined.groupBy(*keys).agg(
        *[
            sum_or_zero(name).alias(name)
            for name in combined.columns
            if name not in keys
        ]
    )


def _count_distinct_by_hotel(
    df: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    distinct_count = F.count_distinct(empty_to_null(F.col(input_col)))
    return df.groupBy("hotel_name").agg(distinct_count.alias(output_col))


def hotel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each hotel in the dimension from its activity, since no source lists its attributes.

    ``peak_rooms``, the most rooms occupied in one night, is a proxy for room capacity.
    """
    staging = Staging.of(spark, data_dir)
    pos_lines = at_named_hotel(staging.pos("hotel_name", "outlet_name"))
    aggregates = [
        aggregate_room_nights(get_stays(staging, "net_revenue_idr")),
        _count_distinct_by_hotel(
            staging.bookings("hotel_name", "room_type"), "room_type", "room_types"
        ),
        _count_distinct_by_hotel(pos_lines, "outlet_name", "outlets"),
        _count_distinct_by_hotel(
            staging.marketing("hotel_name", "campaign_name"),
            "campaign_name",
            "campaigns",
        ),
    ]
    return (
        union_all(aggregates, fill_missing=True)
        .filter(F.isnotnull("hotel_name"))
        .groupBy("hotel_name")
        .agg(
            surrogate_key(F.col("hotel_name")).alias("hotel_key"),
            F.min("night").alias("first_night"),
            F.max("night").alias("last_night"),
            F.zeroifnull(F.max("rooms_sold")).alias("peak_rooms"),
            safe_ratio(F.sum("room_revenue"), F.sum("rooms_sold")).alias(
                "average_rate"
            ),
            *[
                sum_or_zero(name).alias(name)
                for name in ("room_types", "outlets", "campaigns")
            ],
        )
    )
