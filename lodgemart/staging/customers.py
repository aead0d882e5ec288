"""Staging transformations for customer profiles."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import safe_date
from lodgemart.functions.text import (
    as_label,
    clean_email,
    empty_to_null,
    is_valid_email,
    trim_ws,
)
from lodgemart.operators.frames import (
    ColumnSteps,
    select_with_pushdown_barrier,
    apply_column_steps,
)

PROFILE_COLUMNS = (
    "full_name",
    "email",
    "phone",
    "city",
    "nationality",
    "loyalty_tier",
    "joined_date",
)
CUSTOMER_COLUMNS = ("customer_id", *PROFILE_COLUMNS, "is_email_valid")


@cache
def _cleaning_steps() -> ColumnSteps:
    optional_columns = ("phone", "city", "nationality")
    typed = {
        **{
            name: trim_ws(name)
            for name in ("customer_id", "full_name", "loyalty_tier", *optional_columns)
        },
        "email": clean_email("email"),
        "joined_date": safe_date(F.col("joined_date")),
    }
    standardised = {
        **{name: empty_to_null(F.col(name)) for name in optional_columns},
        "loyalty_tier": as_label(F.col("loyalty_tier")),
        "is_email_valid": is_valid_email(F.col("email")),
    }
    return typed, standardised


def stage_customers(raw: DataFrame, *columns: str) -> DataFrame:
    """Clean each profile and flag invalid email addresses. Profiles are not deduplicated.

    Pass ``columns`` to select only those. They may include other ``raw`` columns.
    """
    cleaned_df = apply_column_steps(raw, _cleaning_steps())
    return (
        select_with_pushdown_barrier(cleaned_df, columns)
        if columns
        else cleaned_df.select(*CUSTOMER_COLUMNS)
    )
