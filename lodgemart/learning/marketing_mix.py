"""Marketing mix model that estimates incremental versus self-reported revenue per ad platform.

The daily booked revenue of a market, such as one hotel's guests, is modelled as a market-specific
trend, day-of-week effect and yearly seasonality, plus a response to each platform's spend. The
response includes adstock and saturation (carry-over and shape effects; Jin et al., 2017). Calendar
effects are regressed out of both revenue and spend, so a platform gets no credit for seasonal
demand.

Each market's time series is reduced within a task to a small cross-product matrix. Spark sums
these matrices, and the regression is solved from the sums.
"""

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import CALENDAR, UNKNOWN
from lodgemart.functions.codes import map_values
from lodgemart.functions.numbers import safe_decimal, sum_or_zero
from lodgemart.functions.text import as_label, empty_to_null, trim_ws
from lodgemart.operators.frames import create_local_df
from lodgemart.parallel import run_concurrently
from lodgemart.sources.scratch import materialize
from lodgemart.sources.tables import read_table
from lodgemart.staging.bookings import is_cancelled
from lodgemart.staging.layer import Staging

# Candidate response shapes for each platform: the adstock half-life in days, and the
# half-saturation point as a multiple of the platform's typical daily spend.
RESPONSE_SHAPES = tuple(product((0.5, 2.0, 5.0, 14.0), (0.5, 2.0, 8.0)))
DEFAULT_RESPONSE_SHAPE = (5.0, 2.0)
MAX_SWEEPS = 20
YEARLY_FOURIER_ORDER = 3
# The jackknife leaves out one fold of markets at a time to estimate standard errors.
FOLDS = 10
RIDGE_PENALTY = 1e-6

_REVENUE_INDEX = -1
_RESULT_SCHEMA = (
    "platform string, modelled_spend double, other_spend double, reported_revenue double, "
    "attributed_revenue double, standard_error double, half_life_days double, "
    "half_saturation double"
)


def _make_market_summariser(
    spend_shares: Sequence[float],
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a function that computes the cross products of one market's responses and revenue.

    The function returns the non-zero cells of the upper triangle, with the response totals as a
    final row. ``spend_shares`` is each platform's spend per unit of revenue across all markets.
    The function is a closure, so executors need not import anything from this library.
    """
    shares = np.array(spend_shares)
    half_life, half_saturation = np.array(RESPONSE_SHAPES).T
    retention = 0.5 ** (1 / half_life)

    def build_calendar_basis(days: np.ndarray) -> np.ndarray:
        years = (days - days.mean()) / 365.25
        angles = 2 * np.pi * np.outer(years, np.arange(1, YEARLY_FOURIER_ORDER + 1))
        return np.column_stack(
            [np.eye(7)[days % 7], years, np.sin(angles), np.cos(angles)]
        )

    def summarise_market(pdf: pd.DataFrame) -> pd.DataFrame:
        first_day, last_day, fold = (
            pdf[name].iloc[0] for name in ("first_day", "last_day", "fold")
        )
        # Include spend before the first modelled day, since it contributes to the adstock.
        days = np.arange(min(first_day, pdf["day"].min()), last_day + 1)
        series = np.zeros((len(days), len(shares) + 1))
        series[pdf["day"] - days[0], pdf["series"]] = pdf["amount"]
        mean_revenue = series[days >= first_day, _REVENUE_INDEX].mean()

        adstock = np.zeros((len(shares), len(RESPONSE_SHAPES)))
        responses = np.empty((len(days), adstock.size))
        for day, scaled_spend in enumerate(
            series[:, :_REVENUE_INDEX].clip(min=0) / (mean_revenue * shares)
        ):
            adstock = retention * adstock + (1 - retention) * scaled_spend[:, None]
            responses[day] = (
                mean_revenue * adstock / (adstock + half_saturation)
            ).ravel()

        columns = np.column_stack([responses, series[:, _REVENUE_INDEX]])[
            days >= first_day
        ]
        basis = build_calendar_basis(days[days >= first_day])
        residuals = columns - basis @ np.linalg.lstsq(basis, columns, rcond=None)[0]
        # Revenue is a sum of bookings, so its variance grows with the market's mean revenue.
        sums = np.vstack(
            [np.triu(residuals.T @ residuals) / mean_revenue, columns.sum(axis=0)]
        ).ravel()
        cells = np.flatnonzero(sums)
        return pd.DataFrame({"fold": fold, "cell": cells, "amount": sums[cells]})

    return summarise_market


def _solve_non_negative_effects(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Solve the normal equations, iteratively fixing negative coefficients at zero."""
    is_free = np.diag(xtx) > 0
    while True:
        effects = np.zeros(len(xty))
        effects[is_free] = np.linalg.solve(xtx[is_free][:, is_free], xty[is_free])
        if not (effects < 0).any():
            return effects
        is_free[effects.argmin()] = False


def _fit_attribution(
    cross_products: np.ndarray, totals: np.ndarray, shapes: list[int]
) -> tuple[np.ndarray, list[int]]:
    """Return each platform's attributed revenue and shape index, fitted by coordinate descent."""
    num_platforms = len(shapes)

    def fit(shapes: list[int]) -> tuple[float, np.ndarray]:
        indices = np.arange(num_platforms) * len(RESPONSE_SHAPES) + shapes
        xtx = cross_products[np.ix_(indices, indices)]
        xty = cross_products[indices, _REVENUE_INDEX]
        effects = _solve_non_negative_effects(
            xtx + RIDGE_PENALTY * np.diag(np.diag(xtx)), xty
        )
        return effects @ xty, effects * totals[indices]

    for _ in range(MAX_SWEEPS):
        previous_shapes = shapes
        for platform in range(num_platforms):
            candidates = [
                [*shapes[:platform], s, *shapes[platform + 1 :]]
                for s in range(len(RESPONSE_SHAPES))
            ]
            shapes = max([shapes, *candidates], key=lambda candidate: fit(candidate)[0])
        if shapes == previous_shapes:
            break
    return fit(shapes)[1], shapes


def _compute_jackknife_estimates(folds: np.ndarray) -> list[tuple]:
    """Return each platform's attributed revenue, jackknife standard error and response shape.

    Each leave-one-fold-out fit is still applied to the spend of all markets.
    """
    cross_products = folds[:, :-1]
    totals = folds[:, -1].sum(axis=0)
    default_shapes = [RESPONSE_SHAPES.index(DEFAULT_RESPONSE_SHAPE)] * (
        len(totals) // len(RESPONSE_SHAPES)
    )
    attributed_revenue, shapes = _fit_attribution(
        cross_products.sum(axis=0), totals, default_shapes
    )
    std_errors = [None] * len(shapes)
    if len(folds) > 1:
        leave_one_out_sums = (
            np.delete(cross_products, fold, axis=0).sum(axis=0)
            for fold in range(len(folds))
        )
        replicates = np.array(
            [_fit_attribution(sums, totals, shapes)[0] for sums in leave_one_out_sums]
        )
        std_errors = np.sqrt((len(folds) - 1) * replicates.var(axis=0)).tolist()
    return [
        (revenue, std_error, *RESPONSE_SHAPES[shape])
        for revenue, std_error, shape in zip(
            attributed_revenue.tolist(), std_errors, shapes
        )
    ]


def _aggregate_by_fold(
    series_df: DataFrame, spend_shares: Sequence[float]
) -> np.ndarray:
    """Sum the per-market cross products and totals by fold."""
    cells = (
        series_df.where(F.col("day") <= F.col("last_day"))
        .withColumn("fold", F.pmod(F.hash("market"), F.lit(FOLDS)))
        .groupBy("market")
        .applyInPandas(
            _make_market_summariser(spend_shares), "fold int, cell int, amount double"
        )
        .groupBy("fold", "cell")
        .agg(F.sum("amount"))
        .toArrow()
    )
    fold, cell, amount = (column.to_numpy() for column in cells.columns)
    width = len(spend_shares) * len(RESPONSE_SHAPES) + 1
    sums = np.zeros((FOLDS, width + 1, width))
    sums[fold, cell // width, cell % width] = amount
    sums[:, :-1] += np.triu(sums[:, :-1], 1).swapaxes(1, 2)
    return sums[np.unique(fold)]


def _is_modelled() -> Column:
    return F.col("day").between(F.col("first_day"), F.col("last_day")).eqNullSafe(True)


def _get_modelled_periods(revenue_df: DataFrame, ads_df: DataFrame) -> DataFrame:
    """Return each market's overlap of booking and ad date ranges, if its revenue is positive."""
    first_day, last_day = ads_df.agg(F.min("day"), F.max("day")).first()
    periods_df = revenue_df.groupBy("market").agg(
        F.greatest(F.min("day"), F.lit(first_day)).alias("first_day"),
        F.least(F.max("day"), F.lit(last_day)).alias("last_day"),
        F.sum(F.when(F.col("day").between(first_day, last_day), F.col("amount"))).alias(
            "booked"
        ),
    )
    return materialize(periods_df.where(F.isnotnull("market") & (F.col("booked") > 0)))


def attribute_revenue(revenue_df: DataFrame, ads_df: DataFrame) -> DataFrame:
    """Fit the model to revenue and per-platform spend, each given as ``amount`` by market and day.

    Each platform gets its own estimate. ROAS is computed on ``modelled_spend``, the spend within
    the date range of the market's bookings. The rest is reported as ``other_spend``, and a platform
    with no modelled spend has null estimates. Effects are constrained to be non-negative. An
    estimate within about two standard errors of zero is not statistically significant.
    """
    periods_df = _get_modelled_periods(revenue_df, ads_df)
    amount = F.col("amount")
    totals = sorted(
        ads_df.join(periods_df, "market", "left")
        .groupBy("platform")
        .agg(
            sum_or_zero(F.when(_is_modelled(), amount)).alias("modelled"),
            sum_or_zero(F.when(~_is_modelled(), amount)),
            F.sum("claimed"),
        )
        .collect()
    )
    modelled_spend, estimates = {
        row.platform: row.modelled for row in totals if row.modelled > 0
    }, {}
    if modelled_spend:
        platform_index = map_values(
            F.col("platform"), {name: n for n, name in enumerate(modelled_spend)}
        )
        spend_df = ads_df.select(
            "market", "day", amount, platform_index.alias("series")
        ).dropna()
        series_df = spend_df.unionByName(
            revenue_df.withColumn("series", F.lit(_REVENUE_INDEX))
        )
        total_revenue = periods_df.agg(F.sum("booked")).first()[0]
        folds = _aggregate_by_fold(
            series_df.join(periods_df, "market"),
            [spend / total_revenue for spend in modelled_spend.values()],
        )
        estimates = dict(zip(modelled_spend, _compute_jackknife_estimates(folds)))
    rows = [(*row, *estimates.get(row.platform, (None,) * 4)) for row in totals]
    return create_local_df(revenue_df.sparkSession, rows, _RESULT_SCHEMA).withColumn(
        "incremental_roas", F.try_divide("attributed_revenue", "modelled_spend")
    )


def _aggregate_daily(
    df: DataFrame, market: Column, day: str, *by: Column, **amounts: Column
) -> DataFrame:
    epoch_day = F.when(CALENDAR.covers(day), F.unix_date(day))
    sums = [
        sum_or_zero(amount).cast("double").alias(name)
        for name, amount in amounts.items()
    ]
    grouped = df.groupBy(market.alias("market"), epoch_day.alias("day"), *by)
    return materialize(grouped.agg(*sums))


def _platform_or_unknown(label: Column) -> Column:
    return F.coalesce(label, F.lit(UNKNOWN)).alias("platform")


def marketing_mix_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's attributed booking revenue alongside its self-reported revenue."""
    staging = Staging.of(spark, data_dir)
    hotel = F.upper(empty_to_null(F.col("hotel_name")))
    net_revenue = F.col("net_revenue_idr")
    bookings_df = staging.bookings(
        "hotel_name", "booking_created_at", "booking_status", "net_revenue_idr"
    ).where(~is_cancelled() & (net_revenue > 0))
    marketing_df = staging.marketing(
        "hotel_name", "campaign_date", "platform", "spend_idr", "revenue_generated_idr"
    )
    ad_metrics = {
        "amount": F.col("spend_idr"),
        "claimed": F.col("revenue_generated_idr"),
    }
    revenue_df, ads_df = run_concurrently(
        spark,
        lambda: _aggregate_daily(
            bookings_df, hotel, "booking_created_at", amount=net_revenue
        ),
        lambda: _aggregate_daily(
            marketing_df,
            hotel,
            "campaign_date",
            _platform_or_unknown(F.col("platform")),
            **ad_metrics
        ),
    )
    return attribute_revenue(revenue_df, ads_df)


def source_market_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's attributed revenue, modelled by the guests' source market."""
    bookings_df = read_table(spark, data_dir, "market_bookings")
    spend_df = read_table(spark, data_dir, "market_ad_spend")
    market = F.col("market_id")
    platform = _platform_or_unknown(as_label(trim_ws("platform")))
    net_revenue, spend = (
        safe_decimal(F.col(name)) for name in ("net_revenue_idr", "spend_idr")
    )
    revenue_df, ads_df = run_concurrently(
        spark,
        lambda: _aggregate_daily(bookings_df, market, "booked_on", amount=net_revenue),
        lambda: _aggregate_daily(
            spend_df, market, "spend_date", platform, amount=spend, claimed=F.lit(0)
        ),
    )
    return attribute_revenue(revenue_df, ads_df).drop("reported_revenue")
