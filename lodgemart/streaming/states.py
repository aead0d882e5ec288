"""Stateful streaming aggregations with one row per booking, customer or campaign day.

Each job uses built-in aggregates that do not depend on arrival order. Spark partially aggregates
hot keys within each task before the shuffle. There is no watermark because late data must always
be included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgemart.functions.numbers import safe_ratio
from lodgemart.incremental.bookings import booking_changes
from lodgemart.marts.dimensions import to_customer_dimension_rows, profile_sort_key
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.bookings import is_cancelled
from lodgemart.staging.customers import stage_customers
from lodgemart.staging.marketing import stage_marketing
from lodgemart.streaming.runner import backfill_stream, keep_table_current

BOOKING_STATE = "booking_state"
BEST_PROFILES = "best_profiles"
MARKETING_DAILY = "marketing_daily"


def start_booking_state(
    changes_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each booking's latest change, change count and whether it was ever cancelled."""
    state_columns = ("hotel_name", "check_in_date", "booking_status", "net_revenue_idr")
    state_df = (
        booking_changes(changes_df, *state_columns)
        .groupBy("booking_id")
        .agg(
            F.max(F.struct("changed_at", "change_id", *state_columns)).alias("latest"),
            F.count("*").alias("change_rows"),
            F.bool_or(is_cancelled()).alias("ever_cancelled"),
        )
        .select(
            "booking_id",
            *[f"latest.{name}" for name in ("change_id", "changed_at", *state_columns)],
            "change_rows",
            "ever_cancelled",
        )
    )
    return keep_table_current(
        state_df, warehouse, BOOKING_STATE, ["booking_id"], trigger_interval
    )


def stream_booking_state(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Stream the booking change feed and return the current state of each booking."""
    warehouse = Warehouse(spark, warehouse_dir)
    changes_df = arriving or backfill_stream(spark, data_dir, "booking_changes")
    start_booking_state(changes_df, warehouse).awaitTermination()
    return warehouse.read(BOOKING_STATE)


def start_best_profile(
    profiles_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the top-ranked profile and the profile count for each customer ID."""
    best_profiles_df = (
        stage_customers(profiles_df)
        .groupBy("customer_id")
        .agg(F.min(profile_sort_key()).alias("best"), F.count("*").alias("profiles"))
        .select("customer_id", "best.*", "profiles")
    )
    state_df = to_customer_dimension_rows(best_profiles_df, "profiles")
    return keep_table_current(
        state_df, warehouse, BEST_PROFILES, ["customer_id"], trigger_interval
    )


def stream_best_profile(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Stream raw customer profiles and return the top-ranked profile for each customer."""
    warehouse = Warehouse(spark, warehouse_dir)
    profiles_df = arriving or backfill_stream(spark, data_dir, "raw_customers")
    start_best_profile(profiles_df, warehouse).awaitTermination()
    return warehouse.read(BEST_PROFILES)


def start_marketing_daily(
    reports_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain spend, revenue and return on ad spend (ROAS) per campaign, hotel and day."""
    grain = ("campaign_name", "hotel_name", "campaign_date")
    state_df = (
        stage_marketing(reports_df, *grain, "spend_idr", "revenue_generated_idr")
        .groupBy(*grain)
        .agg(
            F.count("*").alias("report_rows"),
            F.sum("spend_idr").alias("spend"),
            F.sum("revenue_generated_idr").alias("revenue"),
        )
        .withColumn("roas", safe_ratio(F.col("revenue"), F.col("spend")))
    )
    return keep_table_current(
        state_df, warehouse, MARKETING_DAILY, grain, trigger_interval
    )


def stream_marketing_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Stream advertising reports and return totals per campaign, hotel and day."""
    warehouse = Warehouse(spark, warehouse_dir)
    reports_df = arriving or backfill_stream(
        spark, data_dir, "raw_marketing_performance"
    )
    start_marketing_daily(reports_df, warehouse).awaitTermination()
    return warehouse.read(MARKETING_DAILY)
