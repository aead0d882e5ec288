"""Audits of how the cleaning rules transform raw values and which values they do not recognise.

Values are aggregated before cleaning, so a rule runs once per distinct value, not per row.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import BOOKING_STATUSES, MENU_ITEMS, PAYMENT_METHODS
from lodgemart.functions.codes import BOOLEANS, map_codes, parse_bool
from lodgemart.functions.dates import date_layout, parse_date, safe_date
from lodgemart.functions.numbers import MONEY, safe_decimal, sum_or_zero
from lodgemart.functions.text import (
    as_label,
    clean_email,
    empty_to_null,
    is_valid_email,
    trim_ws,
)
from lodgemart.operators.frames import select_with_pushdown_barrier, union_all
from lodgemart.operators.lookups import join_lookup
from lodgemart.operators.running import compute_median_bounds
from lodgemart.sources.schemas import RAW_SCHEMAS, REAL
from lodgemart.sources.tables import read_table
from lodgemart.staging.bookings import fixed_rate, status_label
from lodgemart.staging.layer import Staging
from lodgemart.staging.pos import (
    DATE_FORMATS,
    LOOKUP_COLUMNS,
    item_label,
    payment_label,
)

LABEL_COLUMNS = {
    "raw_bookings": ("roomtype", "channel", "bookingsource"),
    "raw_customers": ("loyalty_tier",),
    "raw_marketing_performance": ("platform", "target_audience"),
}
EMAIL_COLUMNS = {"raw_customers": "email", "raw_bookings": "customer_email"}
DATE_COLUMNS = (
    "checkindate",
    "check_out_date",
    "created_at",
    "joined_date",
    "report_date",
)
# Relative tolerance when comparing an implied exchange rate with the fixed rate.
RATE_TOLERANCE = 0.001


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows per column and ``raw_value``, including nulls."""
    return (
        df.unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def text_cleanup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how trimming and title-casing normalise the raw values of each label column."""
    counts_df = union_all(
        value_counts(read_table(spark, data_dir, table), *columns)
        for table, columns in LABEL_COLUMNS.items()
    )
    return counts_df.withColumn("trimmed", trim_ws("raw_value")).select(
        "column_name",
        "raw_value",
        "trimmed",
        as_label(F.col("trimmed")).alias("titled"),
        "row_count",
    )


def audit_codes(
    raw_df: DataFrame, rules: Mapping[str, tuple[Callable[[Column], Column], Mapping]]
) -> DataFrame:
    """Return each distinct raw value's label and whether its column's code set recognises it."""
    trimmed = F.col("trimmed")
    result_exprs = [
        F.when(
            F.col("column_name") == column,
            F.struct(
                label_fn(trimmed).cast("string").alias("label"),
                map_codes(trimmed, code_set).isNotNull().alias("recognised"),
            ),
        )
        for column, (label_fn, code_set) in rules.items()
    ]
    return (
        value_counts(raw_df, *rules)
        .withColumn("trimmed", trim_ws("raw_value"))
        .withColumn("verdict", F.coalesce(*result_exprs))
        .select("column_name", "raw_value", "verdict.*", "row_count")
    )


def booking_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw booking status and loyalty values to codes, and flag unrecognised values."""
    rules = {
        "booking_status": (status_label, BOOKING_STATUSES),
        "is_loyalty_member": (parse_bool, BOOLEANS),
    }
    return audit_codes(read_table(spark, data_dir, "raw_bookings"), rules)


def pos_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw items and payment methods to labels, and flag values that pass through unmapped."""
    rules = {
        "item_name": (item_label, MENU_ITEMS),
        "payment_method": (payment_label, PAYMENT_METHODS),
    }
    return audit_codes(read_table(spark, data_dir, "raw_pos_transactions"), rules)


def pos_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlets and items missing from the manual lookup tables, and count overridden lines.

    An ``entry`` without a ``listed_value`` is missing from its lookup table. Filled lines have no
    hotel or category in the source, so they get the lookup value or else the default.
    """
    raw_df = read_table(spark, data_dir, "raw_pos_transactions")
    entry = F.col("entry")
    source_value = empty_to_null(F.col("own"))
    line_count = F.col("count")

    def audit_lookup(column: str) -> DataFrame:
        table, join_key, _ = LOOKUP_COLUMNS[column]
        counts_df = (
            raw_df.groupBy(join_key, column)
            .count()
            .select(
                trim_ws(join_key).alias("entry"),
                trim_ws(column).alias("own"),
                line_count,
            )
            .withColumn(
                "entry", item_label(entry) if join_key == "item_name" else entry
            )
        )
        lookup_df = read_table(spark, data_dir, table).select(join_key, column)
        return (
            join_lookup(counts_df, "entry", lookup_df, "listed_value")
            .groupBy(F.lit(table).alias("list_name"), entry, "listed_value")
            .agg(
                F.sum(line_count).alias("line_count"),
                sum_or_zero(F.when(source_value.isNull(), line_count)).alias(
                    "filled_lines"
                ),
                sum_or_zero(
                    F.when(source_value != F.col("listed_value"), line_count)
                ).alias("overruled_lines"),
            )
        )

    return union_all(map(audit_lookup, LOOKUP_COLUMNS))


def email_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile and booking email addresses by validation result."""
    address = F.col("address")
    row_count = F.col("row_count")
    at_sign_count = F.regexp_count(address, F.lit("@"))
    validation_result = (
        F.when(is_valid_email(address), "valid")
        .when(empty_to_null(address).isNull(), "missing")
        .when(at_sign_count == 0, "no_at_sign")
        .when(at_sign_count > 1, "several_at_signs")
        .when(address.startswith("@"), "no_name")
        .when(address.rlike(r"[\t\n\f\r]"), "white_space")
        .otherwise("no_domain")
    )
    counts_df = union_all(
        value_counts(read_table(spark, data_dir, table), column).withColumn(
            "table_name", F.lit(table)
        )
        for table, column in EMAIL_COLUMNS.items()
    )
    return (
        counts_df.withColumn("address", clean_email("raw_value"))
        .groupBy("table_name", validation_result.alias("verdict"))
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_or_zero(F.when(address != F.col("raw_value"), row_count)).alias(
                "tidied_rows"
            ),
            F.count_distinct(empty_to_null(address)).alias("addresses"),
        )
    )


def audit_cast_losses(raw_df: DataFrame) -> DataFrame:
    """Summarise cast results for each date string and double column in a single scan."""
    double_columns = [field.name for field in raw_df.schema if field.dataType == REAL]
    casts = {
        name: safe_date(F.col(name)) for name in raw_df.columns if name in DATE_COLUMNS
    }
    casts |= {name: safe_decimal(F.col(name)) for name in double_columns}

    def build_cast_stats(name: str) -> Column:
        value = F.col(f"cast_{name}")
        null_date = F.lit(None).cast("date")
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("null_rows"),
            (F.count(name) - F.count(value)).alias("failed_rows"),
            F.count(value).alias("ok_rows"),
            (null_date if name in double_columns else F.min(value)).alias("first_date"),
            (null_date if name in double_columns else F.max(value)).alias("last_date"),
            (F.sum(value) if name in double_columns else F.lit(None).cast(MONEY)).alias(
                "total"
            ),
        )

    return (
        raw_df.withColumns({f"cast_{name}": value for name, value in casts.items()})
        .agg(F.array(*map(build_cast_stats, casts)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def safe_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per raw column, the dates and numbers that become null when cast."""
    return union_all(
        audit_cast_losses(read_table(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in RAW_SCHEMAS
    )


def pos_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detected format and parsed date of each distinct POS date string."""
    raw_df = read_table(spark, data_dir, "raw_pos_transactions")
    trimmed = F.col("trimmed")
    return (
        value_counts(raw_df, "transaction_date")
        .withColumn("trimmed", trim_ws("raw_value"))
        .select(
            "raw_value",
            date_layout(trimmed, DATE_FORMATS).alias("date_form"),
            parse_date(trimmed, DATE_FORMATS).alias("parsed_date"),
            "row_count",
        )
    )


def date_order_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from date parts above 12 whether each outlet uses day-first or month-first dates."""
    date_str = F.col("text")
    first, second = (
        F.substring(date_str, start, 2).try_cast("int") for start in (1, 4)
    )
    order_conditions = {
        "day_first": first.between(13, 31) & second.between(1, 12),
        "month_first": first.between(1, 12) & second.between(13, 31),
        "ambiguous": first.between(1, 12) & second.between(1, 12),
    }
    order_conditions["impossible"] = ~F.greatest(*order_conditions.values())
    has_day_first = F.col("day_first") > 0
    has_month_first = F.col("month_first") > 0
    inferred_order = (
        F.when(has_day_first & has_month_first, "mixed")
        .when(has_day_first, "day_first")
        .when(has_month_first, "month_first")
        .otherwise("undecided")
    )
    counts_df = (
        read_table(spark, data_dir, "raw_pos_transactions")
        .groupBy("outlet_name", "transaction_date")
        .count()
        .withColumns(
            {"outlet_name": trim_ws("outlet_name"), "text": trim_ws("transaction_date")}
        )
    )
    return (
        select_with_pushdown_barrier(counts_df, ["outlet_name", "text", "count"])
        .filter(date_str.rlike(r"^[0-9]{2}([/-])[0-9]{2}\1[0-9]{4}\z"))
        .groupBy("outlet_name", F.substring(date_str, 3, 1).alias("separator"))
        .agg(
            *[
                sum_or_zero(F.when(condition, F.col("count"))).alias(name)
                for name, condition in order_conditions.items()
            ]
        )
        .withColumn("verdict", inferred_order)
    )


def implied_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fixed exchange rates with those implied by bookings that have a source total."""
    total = F.col("stated_amount")
    price = F.col("rate_per_night")
    nights = F.col("nights")
    rates_df = (
        Staging.of(spark, data_dir)
        .bookings("currency", "stated_amount", "rate_per_night", "nights")
        .filter((total > 0) & (price > 0) & (nights > 0))
        .select(
            "currency",
            (total.cast("double") / price.cast("double") / nights).alias("rate"),
        )
    )
    expected_rate = fixed_rate(F.col("currency"))
    # Round so that floating-point error does not exclude a rate exactly at the tolerance limit.
    is_within_tolerance = (
        F.round(F.abs(F.col("rate") / expected_rate - 1), 13) <= RATE_TOLERANCE
    )
    return compute_median_bounds(
        rates_df,
        ["currency"],
        "rate",
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        sum_or_zero(F.when(is_within_tolerance, F.col("copies"))).alias("agreeing"),
    ).select(
        "currency",
        F.col("size").alias("bookings"),
        "min_rate",
        ((F.col("lower") + F.col("upper")) / 2).alias("median_rate"),
        "max_rate",
        expected_rate.alias("fixed_rate"),
        "agreeing",
    )
