"""Reports on restaurant and bar sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.business import CALENDAR
from lodgemart.functions.dates import year_month
from lodgemart.functions.numbers import safe_ratio, sum_or_zero
from lodgemart.functions.text import has_text
from lodgemart.operators.dedupe import deduplicate, top_n_per_group
from lodgemart.operators.running import compute_median_bounds
from lodgemart.operators.skew import skew_join
from lodgemart.reports.rooms import get_known_customer_stays
from lodgemart.sources.scratch import materialize
from lodgemart.staging.layer import Staging

TOP_PRODUCTS = 5
# 52 weeks, so that year-over-year comparisons use the same weekday.
PRIOR_YEAR_DAYS = 364
# A price is an outlier if it is above or below the median by more than this factor.
OUTLIER_FACTOR = 3
MIN_LINES_FOR_MEDIAN_PRICE = 5


def attribute_spend_to_stays(stays: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Attribute each POS line to one stay by customer, hotel and date, and aggregate per booking.

    Overlapping stays are resolved by latest check-in, then lowest booking id. Stays are exploded
    by day and deduplicated first, which turns the range join into an equi-join on unique keys.
    """
    join_keys = ["customer_id", "hotel_name", "transaction_date"]
    stay_days = stays.withColumn(
        "transaction_date", F.explode(F.sequence("check_in_date", "check_out_date"))
    )
    unique_stay_days = deduplicate(
        stay_days, join_keys, [F.desc("check_in_date"), "booking_id"]
    )
    daily_spend = pos_lines.groupBy(join_keys).agg(
        F.count("*").alias("lines"), F.sum("total_amount").alias("amount")
    )
    # Hint a sort-merge join, since both sides are already partitioned by the join keys. The
    # optimiser cannot estimate the size of the exploded stays and might otherwise broadcast them.
    return (
        unique_stay_days.join(daily_spend.hint("merge"), join_keys)
        .unionByName(stays, allowMissingColumns=True)
        .groupBy("booking_id")
        .agg(
            sum_or_zero("lines").alias("line_count"),
            sum_or_zero("amount").alias("fb_amount"),
        )
    )


def in_stay_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report F&B spend during each stay, without double-counting POS lines."""
    staging = Staging.of(spark, data_dir)
    return attribute_spend_to_stays(
        materialize(
            get_known_customer_stays(staging, "booking_id").filter(
                has_text("booking_id")
            )
        ),
        staging.pos("customer_id", "hotel_name", "transaction_date", "total_amount"),
    )


def compute_sales_trend(pos_lines: DataFrame) -> DataFrame:
    """Sum staged POS lines per hotel and day, fill date gaps with zero, and add running totals.

    The windows run over daily totals, so each partition has at most one row per calendar day.
    """
    hotel_window = Window.partitionBy("hotel_name")
    sale_date = F.col("transaction_date")
    gap_end = F.coalesce(
        F.date_sub(F.lead(sale_date).over(hotel_window.orderBy(sale_date)), 1),
        sale_date,
    )
    sales_amount = F.zeroifnull(F.when(F.col("date_day") == sale_date, F.col("amount")))
    daily_sales = (
        pos_lines.filter(CALENDAR.covers("transaction_date"))
        .groupBy("hotel_name", sale_date)
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn("gap_end", gap_end)
        .withColumn("date_day", F.explode(F.sequence(sale_date, "gap_end")))
        .select("hotel_name", "date_day", sales_amount.alias("sales_amount"))
    )
    date_window = hotel_window.orderBy("date_day")
    month_window = Window.partitionBy(
        "hotel_name", F.trunc("date_day", "month")
    ).orderBy("date_day")
    return daily_sales.withColumns(
        {
            "trailing_7d": F.sum("sales_amount").over(date_window.rowsBetween(-6, 0)),
            "month_to_date": F.sum("sales_amount").over(month_window),
            "prior_year": F.lag("sales_amount", PRIOR_YEAR_DAYS).over(date_window),
        }
    )


def pos_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily, trailing 7-day, month-to-date and prior-year sales per hotel."""
    staging = Staging.of(spark, data_dir)
    return compute_sales_trend(
        staging.pos("hotel_name", "transaction_date", "total_amount")
    )


def find_best_sellers(pos_lines: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` items by sales amount per hotel and month from staged POS lines."""
    keys = ["hotel_name", "year_month"]
    amount = F.col("sales_amount")
    item_sales = materialize(
        pos_lines.filter(CALENDAR.covers("transaction_date") & has_text("item_name"))
        .groupBy(
            "hotel_name",
            year_month("transaction_date").alias("year_month"),
            "item_name",
        )
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("total_amount").alias("sales_amount"),
        )
    )
    top_items = top_n_per_group(
        item_sales, keys, [amount.desc(), "item_name"], n, "sales_rank"
    )
    totals = item_sales.groupBy(keys).agg(F.sum(amount).alias("total"))
    share = safe_ratio(amount, F.col("total"))
    return top_items.join(totals, keys).select(
        *keys, "sales_rank", "item_name", "units", amount, share.alias("sales_share")
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five best-selling products per hotel and month, with their share of sales."""
    columns = (
        "hotel_name",
        "transaction_date",
        "item_name",
        "quantity",
        "total_amount",
    )
    return find_best_sellers(Staging.of(spark, data_dir).pos(*columns))


def _outlier_direction(data_type: str) -> Column:
    price, lower, upper = (
        F.col(name).cast(data_type) for name in ("unit_price", "lower", "upper")
    )
    twice_median = lower + upper
    return F.when(price * 2 > twice_median * OUTLIER_FACTOR, "high").when(
        price * (2 * OUTLIER_FACTOR) < twice_median, "low"
    )


def find_price_outliers(pos_lines: DataFrame) -> DataFrame:
    """Return staged POS lines priced far from the median for their hotel and item.

    Adds the ``median_price`` and the outlier's ``direction`` ("high" or "low").
    """
    product_keys = ["hotel_name", "item_name"]
    priced_lines = materialize(
        pos_lines.filter(has_text("item_name") & (F.col("unit_price") > 0))
    )
    median_bounds = compute_median_bounds(priced_lines, product_keys, "unit_price")
    baselines = materialize(
        median_bounds.filter(F.col("size") >= MIN_LINES_FOR_MEDIAN_PRICE)
    )
    # Multiplying at maximum decimal precision would round, misclassifying prices near a threshold.
    direction = F.when(
        F.greatest("unit_price", "upper").try_cast("decimal(33,9)").isNotNull(),
        _outlier_direction("decimal(33,9)"),
    ).otherwise(_outlier_direction("double"))
    median = (F.col("lower").cast("double") + F.col("upper").cast("double")) / 2
    return (
        skew_join(priced_lines, baselines, product_keys, "inner")
        .select(
            *pos_lines.columns,
            median.alias("median_price"),
            direction.alias("direction")
        )
        .filter(F.isnotnull("direction"))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report POS lines priced far from the exact median price for their hotel and product."""
    columns = (
        "pos_transaction_id",
        "hotel_name",
        "item_name",
        "staff_id",
        "unit_price",
    )
    return find_price_outliers(Staging.of(spark, data_dir).pos(*columns))
