"""Change feed audits: volume, latency and out-of-order records per delivery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.functions.numbers import sum_or_zero
from lodgemart.functions.text import empty_to_null
from lodgemart.incremental.deliveries import FEED_COLUMNS, change_order
from lodgemart.operators.frames import union_all
from lodgemart.sources.tables import read_table
from lodgemart.staging.bookings import stage_bookings
from lodgemart.staging.customers import stage_customers

# Maps each feed to its staging function and staged record key column.
FEEDS = {
    "booking_changes": (stage_bookings, "booking_id"),
    "customer_changes": (stage_customers, "customer_id"),
}


def compute_delivery_metrics(changes_df: DataFrame, key: str) -> DataFrame:
    """Compute row counts, distinct record counts and the maximum delay for each delivery.

    A record is outdated on arrival if an earlier delivery contained a newer change for its key.
    """
    has_key = F.isnotnull("record")
    row_count = F.col("rows")
    latest_change = F.col("newest")
    running_window = Window.partitionBy("record").orderBy("delivered_on")
    return (
        changes_df.groupBy(empty_to_null(F.col(key)).alias("record"), "delivered_on")
        .agg(
            F.count("*").alias("rows"),
            F.max(change_order()).alias("newest"),
            F.max(F.datediff("delivered_on", F.to_date("changed_at"))).alias("delay"),
        )
        .withColumn(
            "is_outdated", latest_change < F.max(latest_change).over(running_window)
        )
        .groupBy("delivered_on")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_or_zero(F.when(~has_key, row_count)).alias("rows_without_id"),
            F.count("record").alias("records"),
            F.count_if(has_key & F.col("is_outdated")).alias("outdated_records"),
            F.max("delay").alias("longest_delay_days"),
        )
    )


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and out-of-order changes for each delivery of both change feeds."""
    return union_all(
        compute_delivery_metrics(
            stage_fn(read_table(spark, data_dir, feed), key, *FEED_COLUMNS), key
        ).select(F.lit(feed).alias("feed"), "*")
        for feed, (stage_fn, key) in FEEDS.items()
    )
