"""Build the five dimension tables from staging data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import CALENDAR, DEFAULT_TIER, GUEST, UNKNOWN
from lodgemart.functions.dates import Period, date_literal, year_month
from lodgemart.functions.keys import member_key, surrogate_key
from lodgemart.functions.numbers import money_per
from lodgemart.marts.design import CAMPAIGN, CUSTOMER, DATE, HOTEL, PRODUCT, Dimension
from lodgemart.operators.dedupe import count_non_null_columns, deduplicate
from lodgemart.operators.lookups import conformed_values, date_spine, build_member_row
from lodgemart.staging.customers import PROFILE_COLUMNS

GUEST_JOINED_DATE = date(2024, 1, 1)
SUNDAY, SATURDAY = 1, 7
# Staging columns required to build the product dimension.
PRODUCT_INPUT_COLUMNS = ("item_name", "category", "unit_price")


def _with_surrogate_key(
    df: DataFrame, dimension: Dimension, *attributes: Column | str
) -> DataFrame:
    key = surrogate_key(F.col(dimension.natural))
    return df.select(key.alias(dimension.key), dimension.natural, *attributes)


def profile_sort_key() -> Column:
    """Return a struct that sorts a customer's staged profiles from best to worst.

    Profiles rank by email validity, then completeness, then latest join date. The profile columns
    break any remaining ties, so the struct also contains the full profile.
    """
    return F.struct(
        (~F.col("is_email_valid")).alias("email_invalid"),
        (-count_non_null_columns("phone", "city", "loyalty_tier")).alias(
            "incompleteness"
        ),
        F.col("joined_date").isNull().alias("undated"),
        (-F.unix_date("joined_date")).alias("age"),
        "email",
        *[name for name in PROFILE_COLUMNS if name != "email"],
    )


def tier_or_default() -> Column:
    """Return the loyalty tier, defaulting to the lowest tier when null."""
    return F.coalesce(F.col("loyalty_tier"), F.lit(DEFAULT_TIER))


def to_customer_dimension_rows(profiles: DataFrame, *extra_columns: str) -> DataFrame:
    """Project the selected profiles to the customer dimension schema."""
    with_tier_df = profiles.withColumn("loyalty_tier", tier_or_default())
    return _with_surrogate_key(with_tier_df, CUSTOMER, *PROFILE_COLUMNS, *extra_columns)


def best_profiles(profiles: DataFrame) -> DataFrame:
    """Return the top-ranked profile per customer id, in the customer dimension schema."""
    return to_customer_dimension_rows(
        deduplicate(profiles, ["customer_id"], [profile_sort_key()])
    )


def build_customer_dimension(profiles: DataFrame) -> DataFrame:
    """Return each customer's best profile, plus the guest member that anonymous facts reference."""
    customers_df = best_profiles(profiles)
    guest_values = {
        "customer_key": member_key(GUEST),
        "customer_id": F.lit(GUEST),
        "full_name": F.lit("Guest"),
        "loyalty_tier": F.lit(DEFAULT_TIER),
        "joined_date": date_literal(GUEST_JOINED_DATE),
    }
    return customers_df.unionByName(build_member_row(customers_df, guest_values))


def build_hotel_dimension(*source_dfs: DataFrame) -> DataFrame:
    """Build the conformed hotel dimension from the distinct hotel names across all sources."""
    return _with_surrogate_key(
        conformed_values(source_dfs, "hotel_name"),
        HOTEL,
        F.lit("Bali").alias("location"),
        F.lit("Indonesia").alias("country"),
    )


def at_named_hotel(lines: DataFrame) -> DataFrame:
    """Filter out point-of-sale lines whose hotel is the 'Unknown' staging placeholder."""
    return lines.filter(F.col("hotel_name") != UNKNOWN)


def build_product_dimension(lines: DataFrame) -> DataFrame:
    """Build one row per item sold, with its category and its mean price as the default price."""
    return aggregate_product_dimension(
        lines, F.sum("unit_price"), F.count("unit_price")
    )


def aggregate_product_dimension(
    sales_df: DataFrame, price_sum: Column, price_count: Column
) -> DataFrame:
    """Like :func:`build_product_dimension`, with caller-supplied price sum and count aggregates."""
    mean_price = money_per(price_sum, price_count)
    products_df = sales_df.groupBy(F.col("item_name").alias("product_name")).agg(
        F.max("category").alias("category"),
        F.zeroifnull(mean_price).alias("unit_price_default"),
    )
    return _with_surrogate_key(products_df, PRODUCT, "category", "unit_price_default")


def build_campaign_dimension(marketing_df: DataFrame) -> DataFrame:
    """Build one row per reported campaign, including the placeholder for unnamed campaigns."""
    return _with_surrogate_key(
        marketing_df.select("campaign_name").distinct(), CAMPAIGN
    )


def build_date_dimension(spark: SparkSession, period: Period = CALENDAR) -> DataFrame:
    """Build one row per day of the period, with the date parts that reports group by."""
    day = F.col("date_day")
    date_parts = {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.day(day),
        "quarter": F.quarter(day),
        "day_name": F.date_format(day, "EEEE"),
        "month_name": F.date_format(day, "MMMM"),
        "year_month": year_month("date_day"),
        "is_weekend": F.dayofweek(day).isin(SUNDAY, SATURDAY),
    }
    return _with_surrogate_key(
        date_spine(spark, period).withColumns(date_parts), DATE, *date_parts
    )


def with_unknown_member(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add a row for the 'Unknown' fallback key, unless an existing member already has that key."""
    natural_key = F.lit(None if dimension == DATE else UNKNOWN)
    unknown_df = build_member_row(
        df, {dimension.key: member_key(UNKNOWN), dimension.natural: natural_key}
    )
    combined_df = df.unionByName(
        unknown_df.withColumn("_added", F.lit(True)), allowMissingColumns=True
    )
    return deduplicate(
        combined_df, [dimension.key, dimension.natural], ["_added"]
    ).drop("_added")
