"""Row-level audits of what staging repaired, backfilled, passed through or dropped."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import FIXED_RATES, HOME_CURRENCY, PAYMENT_METHODS, UNKNOWN
from lodgemart.marts.dimensions import profile_sort_key
from lodgemart.operators.dedupe import find_duplicate_values
from lodgemart.operators.frames import explode_records, union_all
from lodgemart.operators.lookups import flag_members
from lodgemart.operators.running import min_before, sum_before, with_running_aggregates
from lodgemart.sources.scratch import materialize
from lodgemart.sources.tables import read_table
from lodgemart.staging.layer import Staging
from lodgemart.staging.pos import deduplicate_lines

# The documented code sets, by staging model and column.
ACCEPTED_VALUES = {
    "stg_bookings": {"currency": (HOME_CURRENCY, *FIXED_RATES)},
    "stg_customers": {"loyalty_tier": ("Bronze", "Silver", "Gold", "Platinum")},
    "stg_pos_transactions": {
        "category": ("Food", "Beverage", "Dessert", "Other"),
        "payment_method": (*PAYMENT_METHODS, UNKNOWN),
    },
}
# Profile ranking criteria in priority order, each mapped to its field in the profile sort key.
_RANKING_CRITERIA = {
    "email_validity": "email_invalid",
    "completeness": "incompleteness",
    "joined_date": "age",
    "email": "email",
}


def pos_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated raw POS lines with the original row count for each id."""
    raw_df = read_table(spark, data_dir, "raw_pos_transactions")
    key = "pos_transaction_id"
    # A null-safe join could not reuse the partitioning by id, so null ids are counted separately.
    null_id_count = raw_df.filter(F.col(key).isNull()).agg(F.count("*")).scalar()
    copy_count = F.when(F.col(key).isNull(), null_id_count).otherwise(
        F.coalesce("count", F.lit(1))
    )
    deduplicated_df = deduplicate_lines(raw_df).join(
        find_duplicate_values(raw_df, key), key, "left"
    )
    return deduplicated_df.select(*raw_df.columns, copy_count.alias("copies"))


def pos_amount_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's total and unit price, and which was derived from the other, if any."""
    output_columns = ("quantity", "total_amount", "unit_price")
    lines_df = Staging.of(spark, data_dir).pos_with_repeats(
        "raw_id", *output_columns, "stated_amount", "stated_price"
    )
    backfilled_field = (
        F.when(F.isnull("stated_amount") & F.isnotnull("total_amount"), "total")
        .when(F.isnull("stated_price") & F.isnotnull("unit_price"), "price")
        .otherwise("none")
    )
    return lines_df.select(
        F.col("raw_id").alias("pos_transaction_id"),
        *output_columns,
        backfilled_field.alias("filled"),
    )


def booking_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality flags for each booking's repaired, backfilled or invalid values."""
    staging = Staging.of(spark, data_dir)
    date_columns = ("check_in_date", "check_out_date", "booking_created_at")
    bookings_df = staging.bookings(
        "booking_id",
        "customer_id",
        *date_columns,
        "stated_check_out",
        "nights",
        "stated_amount",
        "gross_revenue_idr",
        "booking_status",
    )
    duplicate_ids_df = materialize(
        find_duplicate_values(staging.bookings("booking_id"), "booking_id")
    )
    bookings_df = flag_members(
        bookings_df, "booking_id", duplicate_ids_df.select("booking_id"), "is_repeated"
    )
    known_customers_df = staging.known_customers()
    bookings_df = flag_members(
        bookings_df, "customer_id", known_customers_df, "is_known", staging.bookings
    )
    flags = {
        "id_repeated": F.col("is_repeated"),
        "date_missing": F.greatest(*map(F.isnull, date_columns)),
        "checkout_repaired": F.col("stated_check_out") < F.col("check_in_date"),
        "nights_mismatch": F.datediff("check_out_date", "check_in_date")
        != F.col("nights"),
        "revenue_backfilled": F.isnull("stated_amount")
        & F.isnotnull("gross_revenue_idr"),
        "status_unknown": F.col("booking_status") == UNKNOWN,
        "customer_unknown": ~F.col("is_known"),
    }
    return bookings_df.select(
        "booking_id",
        *[flag.eqNullSafe(True).alias(name) for name, flag in flags.items()],
    )


def discarded_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer profiles dropped by deduplication, with the deciding criterion."""
    profile = F.col("profile")
    best_profile = F.col("kept")
    profiles_df = Staging.of(spark, data_dir).customers()
    ranked_df = with_running_aggregates(
        profiles_df.select("customer_id", profile_sort_key().alias("profile")),
        ["customer_id"],
        ["profile"],
        better=sum_before(F.lit(1)),
        kept=min_before(profile),
    )
    differing_criteria = [
        F.when(~profile[field].eqNullSafe(best_profile[field]), criterion)
        for criterion, field in _RANKING_CRITERIA.items()
    ]
    return ranked_df.filter(F.col("better") > 0).select(
        "customer_id",
        (F.col("better") + 1).alias("profile_rank"),
        "profile.email",
        "profile.loyalty_tier",
        best_profile["email"].alias("kept_email"),
        F.coalesce(*differing_criteria, F.lit("tie")).alias("lost_on"),
    )


def count_unaccepted_values(
    df: DataFrame, code_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows per column and ``bad_value``. All accepted rows are counted under null."""
    cells = [
        {
            "column_name": F.lit(name),
            "bad_value": F.when(~F.col(name).isin(*codes), F.col(name)),
        }
        for name, codes in code_sets.items()
    ]
    return (
        df.select(explode_records(*cells))
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def accepted_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged values outside the documented code sets and their share of the model's rows."""
    staging = Staging.of(spark, data_dir)
    group_keys = ["model", "column_name"]
    counts_df = materialize(
        union_all(
            count_unaccepted_values(
                staging.model(model, *code_sets), code_sets
            ).withColumn("model", F.lit(model))
            for model, code_sets in ACCEPTED_VALUES.items()
        )
    )
    # One row per checked column, so always small enough to broadcast.
    totals_df = counts_df.groupBy(group_keys).agg(F.sum("row_count").alias("total"))
    return (
        counts_df.filter(F.isnotnull("bad_value"))
        .join(F.broadcast(totals_df), group_keys)
        .withColumn("share", F.col("row_count") / F.col("total"))
        .drop("total")
    )
