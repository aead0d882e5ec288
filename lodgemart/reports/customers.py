"""Reports on the customers who have a profile."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.business import CALENDAR
from lodgemart.functions.dates import year_month
from lodgemart.functions.numbers import MONEY, sum_or_zero
from lodgemart.functions.text import has_text
from lodgemart.marts.dimensions import best_profiles
from lodgemart.operators.frames import explode_records
from lodgemart.operators.running import (
    count_overlaps,
    rank_distinct_values,
    value_at_rank,
)
from lodgemart.reports.rooms import STAY_COLUMNS, get_known_customer_stays, get_stays
from lodgemart.sources.scratch import materialize
from lodgemart.staging.bookings import has_stayed
from lodgemart.staging.layer import Staging, is_personal_id

RFM_SCORE_LEVELS = 5


def aggregate_customer_activity(staging: Staging) -> DataFrame:
    """Aggregate stays, POS lines, revenue and activity dates per customer id with any activity."""
    stays_df = (
        staging.bookings(
            "customer_id", "check_in_date", "booking_status", "net_revenue_idr"
        )
        .filter(has_stayed())
        .select(
            "customer_id",
            F.col("check_in_date").alias("day"),
            F.lit(True).alias("is_stay"),
            "net_revenue_idr",
        )
    )
    purchases_df = staging.pos(
        "customer_id", "transaction_date", "total_amount"
    ).select(
        "customer_id",
        F.col("transaction_date").alias("day"),
        F.lit(False).alias("is_stay"),
        "total_amount",
    )
    return (
        stays_df.unionByName(purchases_df, allowMissingColumns=True)
        .filter(is_personal_id() & CALENDAR.covers("day"))
        .groupBy("customer_id")
        .agg(
            F.count_if("is_stay").alias("stays"),
            sum_or_zero("net_revenue_idr").alias("room_revenue"),
            F.count_if(~F.col("is_stay")).alias("pos_lines"),
            sum_or_zero("total_amount").alias("fb_amount"),
            F.count_distinct("day").alias("active_days"),
            F.min("day").alias("first_activity"),
            F.max("day").alias("last_activity"),
        )
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with their lifetime stays, room revenue and restaurant spend."""
    staging = Staging.of(spark, data_dir)
    customers_df = best_profiles(staging.customers().filter(is_personal_id()))
    metric_columns = ("stays", "room_revenue", "pos_lines", "fb_amount", "active_days")
    return (
        customers_df.select("customer_id", "loyalty_tier")
        .join(aggregate_customer_activity(staging), "customer_id", "left")
        .withColumns({name: F.zeroifnull(name) for name in metric_columns})
    )


def with_quantile_scores(
    df: DataFrame, measures: dict[str, Column], num_buckets: int
) -> DataFrame:
    """Add a quantile score from 1 to ``num_buckets`` for each measure; ties get the same score.

    A score depends only on how many exact quantile thresholds a value exceeds, so the thresholds
    are computed first to avoid ranking every row.
    """
    values_df = df.select(
        explode_records(
            *[
                {"grade": F.lit(name), "value": value.cast(MONEY)}
                for name, value in measures.items()
            ]
        )
    )
    quantiles = [
        value_at_rank("value", F.col("size") * bucket / num_buckets)
        for bucket in range(1, num_buckets)
    ]
    ranked_df = rank_distinct_values(values_df, ["grade"], "value")
    thresholds = dict(ranked_df.groupBy("grade").agg(F.array(*quantiles)).collect())
    return df.withColumns(
        {
            name: sum(
                (
                    (value > threshold).cast("int")
                    for threshold in thresholds.get(name, ())
                ),
                F.lit(1),
            )
            for name, value in measures.items()
        }
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score restaurant customers from 1 to 5 on recency, frequency and monetary value (RFM)."""
    staging = Staging.of(spark, data_dir)
    customers_df = (
        staging.pos("customer_id", "transaction_date", "total_amount")
        .filter(CALENDAR.covers("transaction_date"))
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_visit"),
            F.count_distinct("transaction_date").alias("visit_days"),
            sum_or_zero("total_amount").alias("spend"),
        )
        .join(staging.known_customers(), "customer_id")
    )
    measures = {
        "r_score": F.unix_date("last_visit"),
        "f_score": F.col("visit_days"),
        "m_score": F.col("spend"),
    }
    return with_quantile_scores(materialize(customers_df), measures, RFM_SCORE_LEVELS)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly guest retention, with cohorts defined by the month of first check-in.

    Both windows run at monthly grain, so partition size is bounded by the months in the calendar.
    """
    staging = Staging.of(spark, data_dir)
    monthly_visits_df = (
        get_stays(staging, "customer_id")
        .select("customer_id", F.trunc("check_in_date", "month").alias("month"))
        .distinct()
        .withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
        .join(staging.known_customers(), "customer_id")
    )
    return (
        monthly_visits_df.groupBy(
            year_month("first").alias("cohort_month"),
            F.months_between("month", "first").cast("int").alias("months_later"),
        )
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", F.col("customers") / F.col("cohort_size"))
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's overlapping stays, a sign of duplicate bookings or a shared account."""
    stays_df = (
        get_known_customer_stays(Staging.of(spark, data_dir), "booking_id")
        .filter(has_text("booking_id"))
        .select("booking_id", "customer_id", *STAY_COLUMNS)
        .distinct()
    )
    date_columns = ("check_in_date", "check_out_date")
    overlap_counts_df = count_overlaps(
        stays_df, ["customer_id"], *date_columns, "overlap_count"
    )
    overlapping_df = overlap_counts_df.filter(F.col("overlap_count") > 0)
    return count_overlaps(
        overlapping_df, ["customer_id", "hotel_name"], *date_columns, "same_hotel_count"
    )
