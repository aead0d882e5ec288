"""Approximate aggregations with fixed-size sketches, avoiding the wide shuffles of exact ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import CALENDAR
from lodgemart.functions.dates import year_month
from lodgemart.functions.text import has_text
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.layer import Staging

DINER_SKETCHES = "diner_sketches"
# 2**14 registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# With this many counters, counts are overestimated by at most 0.03% of all lines. A 0.15% threshold
# therefore finds every id with at least 0.2% of the lines, and none with less than 0.1%.
HEAVY_HITTER_COUNTERS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0015
# Pre-merge the per-task sketches in this many groups, so that no single task merges them all.
MERGE_GROUPS = 256


def build_diner_sketches(pos_lines: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customer ids for each hotel and month."""
    return (
        pos_lines.filter(CALENDAR.covers("transaction_date") & has_text("customer_id"))
        .groupBy("hotel_name", year_month("transaction_date").alias("year_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_diners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct diners over a cube of hotel and month. Rolled-up dimensions are null."""
    return sketches.cube("hotel_name", "year_month").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("diners"),
    )


def approx_distinct_diners(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store monthly diner sketches per hotel and estimate all totals from the sketches alone."""
    warehouse = Warehouse(spark, warehouse_dir)
    pos_lines = Staging.of(spark, data_dir).pos(
        "hotel_name", "transaction_date", "customer_id"
    )
    warehouse.replace(DINER_SKETCHES, build_diner_sketches(pos_lines))
    return estimate_distinct_diners(warehouse.read(DINER_SKETCHES))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of POS line amounts per hotel and category."""
    amount = F.col("total_amount").cast("double")
    quantiles = F.percentile_approx(amount, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        Staging.of(spark, data_dir)
        .pos("hotel_name", "category", "total_amount")
        .filter(F.isnotnull("total_amount"))
        .groupBy("hotel_name", "category")
        .agg(
            F.count("*").alias("line_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer ids (house accounts, placeholders) in the raw POS lines."""
    max_items_tracked = F.lit(HEAVY_HITTER_COUNTERS)
    partial_sketches = (
        Staging.of(spark, data_dir)
        .pos_with_repeats("customer_id")
        .filter(has_text("customer_id"))
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("lines"),
            F.call_function(
                "approx_top_k_accumulate", "customer_id", max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant, because a global aggregate fails when there are no sketches to combine.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("lines").alias("total_lines"),
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
    )
    top_k = F.call_function("approx_top_k_estimate", "sketch", max_items_tracked)
    return merged_sketch.select(
        F.inline(top_k).alias("customer_id", "estimated_lines"), "total_lines"
    ).filter(F.col("estimated_lines") >= F.col("total_lines") * HEAVY_HITTER_MIN_SHARE)
