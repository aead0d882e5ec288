"""Reports on advertising."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.numbers import safe_ratio, sum_or_zero
from lodgemart.staging.layer import Staging

MIN_OBSERVATIONS = 3


def marketing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impressions, clicks, conversions, bookings and rates per platform and audience."""
    group_keys = ("platform", "target_audience")
    measures = (
        "impressions",
        "clicks",
        "conversions",
        "bookings_generated",
        "spend_idr",
    )
    return (
        Staging.of(spark, data_dir)
        .marketing(*group_keys, *measures)
        .groupBy(*group_keys)
        .agg(*[sum_or_zero(name).alias(name) for name in measures])
        .withColumns(
            {
                "click_rate": safe_ratio(F.col("clicks"), F.col("impressions")),
                "conversion_rate": safe_ratio(F.col("conversions"), F.col("clicks")),
                "cost_per_booking": safe_ratio(
                    F.col("spend_idr"), F.col("bookings_generated")
                ),
            }
        )
    )


def spend_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of clicks to ad spend with a log-log regression per platform."""
    log_clicks = F.col("log_clicks")
    log_spend = F.col("log_spend")
    can_fit = (F.count("*") >= MIN_OBSERVATIONS) & (F.min(log_spend) < F.max(log_spend))
    clicks_vary = F.min(log_clicks) < F.max(log_clicks)
    return (
        Staging.of(spark, data_dir)
        .marketing("platform", "spend_idr", "clicks")
        .filter(
            F.isnotnull("platform") & (F.col("spend_idr") > 0) & (F.col("clicks") > 0)
        )
        .withColumns({"log_clicks": F.ln("clicks"), "log_spend": F.ln("spend_idr")})
        .groupBy("platform")
        .agg(
            F.count("*").alias("observations"),
            F.when(can_fit, F.regr_slope(log_clicks, log_spend)).alias("elasticity"),
            F.when(can_fit, F.regr_intercept(log_clicks, log_spend)).alias("intercept"),
            F.when(can_fit & clicks_vary, F.regr_r2(log_clicks, log_spend)).alias(
                "r_squared"
            ),
        )
    )
