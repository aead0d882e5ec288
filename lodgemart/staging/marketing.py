"""Staging transformations for daily advertising reports."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import safe_date
from lodgemart.functions.numbers import safe_decimal
from lodgemart.functions.text import as_label, empty_to_null, trim_ws
from lodgemart.operators.frames import (
    ColumnSteps,
    select_with_pushdown_barrier,
    apply_column_steps,
)

MARKETING_COLUMNS = (
    "row_id",
    "campaign_name",
    "platform",
    "hotel_name",
    "campaign_date",
    "impressions",
    "clicks",
    "spend_idr",
    "conversions",
    "bookings_generated",
    "revenue_generated_idr",
    "ad_creative_id",
    "target_audience",
)


@cache
def _cleaning_steps() -> ColumnSteps:
    typed_columns = {
        **{
            name: trim_ws(name)
            for name in ("platform", "ad_creative_id", "target_audience")
        },
        "campaign_name": F.upper(trim_ws("campaign_name")),
        "hotel_name": trim_ws("hotel"),
        "campaign_date": safe_date(F.col("report_date")),
        "clicks": F.col("ad_clicks"),
        "stated_amount": safe_decimal(F.col("spend_idr")),
        "revenue_generated_idr": safe_decimal(F.col("revenue_generated_idr")),
    }
    standardised_columns = {
        "platform": as_label(F.col("platform")),
        "target_audience": as_label(F.col("target_audience")),
        "ad_creative_id": empty_to_null(F.col("ad_creative_id")),
        "spend_idr": F.zeroifnull("stated_amount"),
    }
    return typed_columns, standardised_columns


def stage_marketing(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Clean each report row: normalise campaign names, parse dates and fill null spend with zero.

    Pass ``columns`` to select only those columns. They may include ``stated_amount``, the spend
    before nulls are replaced with zero.
    """
    cleaned_df = apply_column_steps(raw_df, _cleaning_steps())
    return (
        select_with_pushdown_barrier(cleaned_df, columns)
        if columns
        else cleaned_df.select(*MARKETING_COLUMNS)
    )
