"""Headline KPIs for management: revenue, restaurant spend, conversion and return on ad spend.

The report functions take mart tables, materialized or not. The jobs build these inputs directly
from the raw tables, computing only the columns that each report needs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import GUEST
from lodgemart.functions.keys import member_key
from lodgemart.functions.numbers import safe_ratio, sum_or_zero
from lodgemart.marts.design import BOOKINGS, CAMPAIGN, DATE, MARKETING, POS, Fact
from lodgemart.marts.dimensions import build_hotel_dimension
from lodgemart.marts.star import Star
from lodgemart.operators.merge import merge_totals
from lodgemart.operators.skew import skew_join
from lodgemart.parallel import run_concurrently
from lodgemart.sources.scratch import materialize
from lodgemart.staging.bookings import has_stayed

# Dimension keys shared by the booking and point-of-sale (POS) facts.
CUSTOMER_HOTEL_KEYS = ("customer_key", "hotel_key")


def monthly_revenue(
    bookings: DataFrame, hotels: DataFrame, dates: DataFrame
) -> DataFrame:
    """Sum gross and net room revenue per hotel and check-in month, including cancelled bookings."""
    months = dates.select(F.col("date_key").alias("check_in_date_key"), "year_month")
    return (
        skew_join(bookings, months, ["check_in_date_key"], "inner")
        .groupBy("hotel_key", "year_month")
        .agg(
            F.sum("gross_revenue_idr").alias("gross_revenue"),
            F.sum("net_revenue_idr").alias("net_revenue"),
        )
        .join(hotels, "hotel_key")
        .select("hotel_name", "year_month", "gross_revenue", "net_revenue")
        .orderBy("hotel_name", "year_month")
    )


def aggregate_pos_lines(
    pos_lines: DataFrame, keys: Sequence[str] = CUSTOMER_HOTEL_KEYS
) -> DataFrame:
    """Count POS ``lines`` and sum their ``spend`` by ``keys`` (customer and hotel by default)."""
    return pos_lines.groupBy(*keys).agg(
        F.count("*").alias("lines"), F.sum("total_amount").alias("spend")
    )


def compute_fanout_spend(bookings: DataFrame, pos_totals: DataFrame) -> DataFrame:
    """Compute F&B spend per stay, matching each stay to all its customer's POS lines at that hotel.

    A line counts once per matching stay, so the fan-out overstates the spend of repeat customers;
    :func:`compute_spend_per_stay` counts each line once. The individual pairs are never built:
    each stay is joined to its pre-aggregated row from :func:`aggregate_pos_lines`.
    """
    return (
        skew_join(
            bookings.filter(has_stayed()), pos_totals, CUSTOMER_HOTEL_KEYS, "inner"
        )
        .agg(
            sum_or_zero("lines").alias("pair_count"),
            F.sum("spend").alias("paired_spend"),
            F.count_distinct("booking_id").alias("bookings"),
        )
        .withColumn(
            "fb_per_booking", safe_ratio(F.col("paired_spend"), F.col("bookings"))
        )
    )


def compute_spend_per_stay(
    bookings: DataFrame, pos_totals: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Divide the F&B spend of the customers who stayed at each hotel by their number of stays.

    ``pos_totals`` comes from :func:`aggregate_pos_lines`. The ``GUEST`` dimension member is
    excluded, since its lines and stays do not belong to a single customer.
    """
    return (
        bookings.filter(has_stayed() & (F.col("customer_key") != member_key(GUEST)))
        .groupBy(*CUSTOMER_HOTEL_KEYS)
        .count()
        .join(pos_totals, list(CUSTOMER_HOTEL_KEYS), "left")
        .groupBy("hotel_key")
        .agg(
            F.count("*").alias("customers"),
            F.sum("count").alias("stays"),
            sum_or_zero("spend").alias("fb_amount"),
        )
        .join(hotels, "hotel_key")
        .select("hotel_name", "customers", "stays", "fb_amount")
        .withColumn("fb_per_stay", safe_ratio(F.col("fb_amount"), F.col("stays")))
    )


def compute_channel_completion(bookings: DataFrame) -> DataFrame:
    """Compute booking count and completion percentage per sales channel, highest count first."""
    booking_count = F.count("*")
    stay_count = F.count_if(has_stayed())
    completion_pct = F.round(
        (100 * stay_count).cast("decimal(20,0)") / booking_count, 1
    )
    return (
        bookings.groupBy("channel")
        .agg(
            booking_count.alias("total"),
            completion_pct.cast("double").alias("completion_pct"),
        )
        .orderBy(F.desc("total"))
    )


def compute_campaign_roas(marketing: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute ROAS (reported revenue divided by ad spend) per campaign, highest first."""
    return (
        marketing.groupBy("campaign_key")
        .agg(
            F.sum("revenue_generated_idr").alias("revenue"),
            F.sum("spend_idr").alias("spend"),
        )
        .join(campaigns, "campaign_key")
        .select("campaign_name", "revenue", "spend")
        .withColumn("roas", safe_ratio(F.col("revenue"), F.col("spend")))
        .orderBy(F.desc_nulls_last("roas"))
    )


def _sum_by_dimension_keys(
    star: Star,
    fact: Fact,
    staged: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum a fact's measures before resolving ``keys``, so that lookups run once per group."""
    sums = [F.sum(name).alias(name) for name in measures]
    grouped = staged.groupBy(fact.staged_columns(*keys)).agg(*sums)
    return star.keyed(grouped, fact, *keys, *measures, keys_like=star.keys_like(fact))


def _get_booking_hotels(star: Star) -> DataFrame:
    """Return the hotels that bookings can reference, without scanning the large POS table."""
    sources = (star.staging.bookings, star.staging.marketing)
    return build_hotel_dimension(*(source("hotel_name") for source in sources))


def _customer_hotel_totals(star: Star) -> DataFrame:
    natural_keys = POS.staged_columns(*CUSTOMER_HOTEL_KEYS)
    measures = ("lines", "spend")
    pos_totals = aggregate_pos_lines(
        star.staging.pos(*natural_keys, "total_amount"), natural_keys
    )
    return merge_totals(
        [_sum_by_dimension_keys(star, POS, pos_totals, CUSTOMER_HOTEL_KEYS, measures)],
        CUSTOMER_HOTEL_KEYS,
        "lines",
    )


def revenue_by_hotel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross and net room revenue per hotel and check-in month."""
    star = Star.of(spark, data_dir)
    keys = ("hotel_key", "check_in_date_key")
    measures = ("gross_revenue_idr", "net_revenue_idr")
    staged = star.staging.bookings(*BOOKINGS.staged_columns(*keys, *measures))
    bookings = _sum_by_dimension_keys(star, BOOKINGS, staged, keys, measures)
    return monthly_revenue(bookings, _get_booking_hotels(star), star.dimension(DATE))


def fb_spend_per_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the published metric of F&B spend per completed booking."""
    star = Star.of(spark, data_dir)
    bookings = star.fact(BOOKINGS, "booking_id", *CUSTOMER_HOTEL_KEYS, "booking_status")
    # The skew join probes its left side for hot keys; materialize it to avoid resolving keys twice.
    stays, pos_totals = run_concurrently(
        spark,
        lambda: materialize(bookings.filter(has_stayed())),
        lambda: materialize(_customer_hotel_totals(star)),
    )
    return compute_fanout_spend(stays, pos_totals)


def fb_spend_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report F&B spend per stay at each hotel, counting each POS line only once."""
    star = Star.of(spark, data_dir)
    bookings = star.fact(BOOKINGS, *CUSTOMER_HOTEL_KEYS, "booking_status")
    return compute_spend_per_stay(
        bookings, _customer_hotel_totals(star), _get_booking_hotels(star)
    )


def completion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of bookings per sales channel and the percentage that became stays."""
    return compute_channel_completion(
        Star.of(spark, data_dir).fact(BOOKINGS, "channel", "booking_status")
    )


def roas_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return on ad spend (ROAS) per campaign."""
    star = Star.of(spark, data_dir)
    measures = ("spend_idr", "revenue_generated_idr")
    staged = star.staging.marketing("campaign_name", *measures)
    marketing = _sum_by_dimension_keys(
        star, MARKETING, staged, ["campaign_key"], measures
    )
    return compute_campaign_roas(marketing, star.dimension(CAMPAIGN))
