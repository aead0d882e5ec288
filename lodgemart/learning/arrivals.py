"""Daily arrivals forecasting.

A single hotel's daily series is too sparse and noisy to estimate seasonality. Weekday, seasonal and
trend effects are fitted at group level, then allocated to each hotel by its recent weekday share.
"""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.functions.dates import Period, date_literal
from lodgemart.functions.text import has_text
from lodgemart.learning.metrics import report_metrics
from lodgemart.operators.lookups import date_spine
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.bookings import has_stayed
from lodgemart.staging.layer import Staging

FORECAST_NAME = "arrivals_forecast"
TRAINING_PERIOD = Period(date(2023, 1, 1), date(2024, 8, 31))
HORIZON_DAYS = 28
DAYS_PER_YEAR = 365.25
YEARLY_FOURIER_ORDER = 2
# Half-life of the recency weights for a hotel's share, measured from the last training day.
SHARE_HALF_LIFE_DAYS = 180
# A hotel needs about this many arrivals on a weekday before its own pattern outweighs the group's.
WEEKDAY_PRIOR_ARRIVALS = 200


def _calendar_features(training: Period) -> Column:
    years = F.datediff("date_day", date_literal(training.last)) / DAYS_PER_YEAR
    weekday_dummies = [
        (F.weekday("date_day") == day).cast("double") for day in range(6)
    ]
    fourier_terms = [
        trig_fn(2 * math.pi * harmonic * years)
        for harmonic in range(1, YEARLY_FOURIER_ORDER + 1)
        for trig_fn in (F.sin, F.cos)
    ]
    return array_to_vector(F.array(years, *weekday_dummies, *fourier_terms))


def forecast_group_arrivals(
    arrivals: DataFrame, training: Period, period: Period
) -> DataFrame:
    """Predict the group's ``expected`` arrivals for each day in ``period`` by Poisson regression."""
    daily_totals = arrivals.groupBy("date_day").agg(F.sum("actual").alias("label"))
    series = materialize(
        date_spine(arrivals.sparkSession, period)
        .join(daily_totals, "date_day", "left")
        .fillna(0)
    ).withColumn("features", _calendar_features(training))
    if arrivals.filter(training.covers("date_day")).isEmpty():
        return series.select("date_day", F.lit(0.0).alias("expected"))
    model = GeneralizedLinearRegression(
        family="poisson", regParam=1e-3, tol=1e-3, maxIter=10, predictionCol="expected"
    ).fit(series.filter(training.covers("date_day")))
    return model.transform(series).select("date_day", "expected")


def forecast_arrivals(
    arrivals: DataFrame, training: Period, horizon_days: int
) -> DataFrame:
    """Forecast the days after ``training`` from ``actual`` counts per hotel and ``date_day``."""
    period = Period(training.first, training.last + timedelta(horizon_days))
    is_training = training.covers("date_day")
    all_dates = F.explode(
        F.sequence(date_literal(period.first), date_literal(period.last))
    )
    # The group forecast has one row per day, so it is always small enough to broadcast.
    panel = (
        arrivals.filter(is_training)
        .groupBy("hotel_name")
        .agg((F.sum("actual") / training.days).alias("baseline"))
        .withColumn("date_day", all_dates)
        .join(arrivals, ["hotel_name", "date_day"], "left")
        .fillna(0, ["actual"])
        .join(
            F.broadcast(forecast_group_arrivals(arrivals, training, period)), "date_day"
        )
    )
    age_days = F.datediff(date_literal(training.last), "date_day")
    weight = F.when(is_training, F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS))
    actual_sum, expected_sum = (
        F.sum(weight * F.col(name)) for name in ("actual", "expected")
    )
    hotel_window = Window.partitionBy("hotel_name")
    weekday_window = Window.partitionBy("hotel_name", F.weekday("date_day"))
    share = F.zeroifnull(
        F.try_divide(actual_sum.over(hotel_window), expected_sum.over(hotel_window))
    )
    weekday_factor = (actual_sum.over(weekday_window) + WEEKDAY_PRIOR_ARRIVALS) / (
        share * expected_sum.over(weekday_window) + WEEKDAY_PRIOR_ARRIVALS
    )
    return (
        panel.withColumn("forecast", F.col("expected") * share * weekday_factor)
        .filter(~is_training)
        .select("hotel_name", "date_day", "actual", "baseline", "forecast")
    )


def arrivals_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    training: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Return forecast and actual arrivals per hotel for the four weeks after the training period.

    Reports the squared errors of the forecast and of the baseline (the hotel's daily mean).
    """
    warehouse = Warehouse(spark, warehouse_dir)
    arrivals = materialize(
        Staging.of(spark, data_dir)
        .bookings("hotel_name", "check_in_date", "booking_status")
        .filter(has_stayed() & has_text("hotel_name"))
        .groupBy("hotel_name", F.col("check_in_date").alias("date_day"))
        .agg(F.count("*").alias("actual"))
    )
    warehouse.replace(
        FORECAST_NAME, forecast_arrivals(arrivals, training, HORIZON_DAYS)
    )
    forecast = warehouse.read(FORECAST_NAME)
    squared_errors = [
        F.sum((F.col(name) - F.col("actual")) ** 2).alias(f"{name}_squared_error")
        for name in ("forecast", "baseline")
    ]
    report_metrics(
        warehouse, FORECAST_NAME, **forecast.select(squared_errors).first().asDict()
    )
    return forecast
