"""Room revenue converted at daily exchange rates instead of the fixed rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import HOME_CURRENCY
from lodgemart.operators.dedupe import deduplicate
from lodgemart.operators.running import as_of_join
from lodgemart.operators.skew import skew_join
from lodgemart.sources.scratch import materialize
from lodgemart.staging.bookings import gross_revenue, room_charge
from lodgemart.staging.layer import Staging


def get_latest_daily_quotes(fx_rates: DataFrame) -> DataFrame:
    """Return the latest valid quote published for each foreign currency and day."""
    rate = F.col("idr_rate")
    valid = fx_rates.filter(
        (rate > 0) & (rate < float("inf")) & (F.col("currency") != HOME_CURRENCY)
    )
    latest = deduplicate(
        valid, ["currency", "rate_date"], [F.desc("published_at"), rate.desc()]
    )
    return latest.drop("published_at")


def daily_fx_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each booking's revenue at the rate as of its creation date, or else the fixed rate.

    The as-of join runs on the distinct (currency, date) pairs rather than on every booking.
    """
    staging = Staging.of(spark, data_dir)
    join_keys = ("currency", "booking_created_at")
    quotes = get_latest_daily_quotes(staging.read("fx_rates"))
    rates = as_of_join(
        staging.bookings(*join_keys).distinct(),
        quotes,
        ["currency"],
        "booking_created_at",
        "rate_date",
    ).filter(F.isnotnull("idr_rate"))
    bookings = staging.bookings(
        "booking_id",
        *join_keys,
        "rate_per_night",
        "nights",
        "fixed_rate",
        "stated_amount",
    )
    converted_amount = room_charge(
        F.col("rate_per_night"), F.col("nights"), F.col("fx_rate")
    )
    return (
        skew_join(bookings, materialize(rates), join_keys, keys_like=staging.bookings)
        .withColumn("fx_rate", F.coalesce("idr_rate", "fixed_rate"))
        .select(
            "booking_id",
            *join_keys,
            "rate_date",
            "fx_rate",
            converted_amount.alias("converted_idr"),
            gross_revenue(F.col("stated_amount"), converted_amount).alias(
                "gross_revenue_idr"
            ),
        )
    )
