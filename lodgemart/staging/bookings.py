"""Staging transformations for room bookings."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.business import BOOKING_STATUSES, CANCELLED, FIXED_RATES, STAYED, UNKNOWN
from lodgemart.functions.codes import map_codes, map_values, parse_bool
from lodgemart.functions.dates import repair_end_date, safe_date
from lodgemart.functions.numbers import safe_decimal, safe_double
from lodgemart.functions.text import as_label, clean_email, empty_to_null, trim_ws
from lodgemart.operators.frames import (
    ColumnSteps,
    select_with_pushdown_barrier,
    apply_column_steps,
)
from lodgemart.operators.merge import with_keys_of

BOOKING_COLUMNS = (
    "booking_id",
    "hotel_name",
    "room_type",
    "customer_id",
    "customer_name",
    "customer_email",
    "check_in_date",
    "check_out_date",
    "nights",
    "booking_status",
    "channel",
    "booking_source",
    "rate_per_night",
    "currency",
    "discount_pct",
    "is_loyalty_member",
    "booking_created_at",
    "gross_revenue_idr",
    "net_revenue_idr",
)

# Mappings from staged to raw column names, grouped by type.
_RAW_TEXT_COLUMNS = {
    "booking_id": "bookingid",
    "hotel_name": "hotel_name",
    "room_type": "roomtype",
    "customer_id": "customer_id",
    "customer_name": "customername",
    "booking_status": "booking_status",
    "channel": "channel",
    "booking_source": "bookingsource",
    "currency": "currency",
    "is_loyalty_member": "is_loyalty_member",
}
_RAW_DATE_COLUMNS = {
    "check_in_date": "checkindate",
    "stated_check_out": "check_out_date",
    "booking_created_at": "created_at",
}
_RAW_AMOUNT_COLUMNS = {
    "rate_per_night": "ratepernight",
    "stated_amount": "totalrevenue_idr",
    "discount_pct": "discount_pct",
}


def status_label(trimmed: Column) -> Column:
    """Map a trimmed status code to the standard booking status, defaulting to 'Unknown'."""
    return F.coalesce(map_codes(trimmed, BOOKING_STATUSES), F.lit(UNKNOWN))


def has_stayed() -> Column:
    """Return whether a staged booking's guest checked in."""
    return F.col("booking_status").isin(*STAYED)


def is_cancelled() -> Column:
    """Return whether a staged booking is cancelled."""
    return F.col("booking_status") == CANCELLED


def fixed_rate(currency: Column) -> Column:
    """Return the fixed exchange rate in IDR per currency unit, or 1 for unlisted currencies."""
    return F.coalesce(map_values(currency, FIXED_RATES), F.lit(1.0))


def room_charge(
    rate_per_night: Column, nights: Column, exchange_rate: Column
) -> Column:
    """Compute the cost of a stay in IDR before discount."""
    return rate_per_night.cast("double") * nights * exchange_rate


def gross_revenue(stated_amount: Column, charge: Column) -> Column:
    """Return the stated total, falling back to the room charge when it is null."""
    return F.coalesce(stated_amount.cast("double"), charge)


def net_of_discount(gross: Column, discount: Column) -> Column:
    """Apply a fractional discount to gross revenue, treating a null discount as zero."""
    return gross * (1.0 - F.coalesce(discount.cast("double"), F.lit(0.0)))


@cache
def _cleaning_steps() -> ColumnSteps:
    # Trimming and casting in one step would generate a method too long for the JVM to compile.
    trimmed = {name: trim_ws(raw_name) for name, raw_name in _RAW_TEXT_COLUMNS.items()}
    typed = {
        **{
            name: as_label(F.col(name))
            for name in ("room_type", "channel", "booking_source")
        },
        **{
            name: safe_date(F.col(raw_name))
            for name, raw_name in _RAW_DATE_COLUMNS.items()
        },
        **{
            name: safe_decimal(F.col(raw_name))
            for name, raw_name in _RAW_AMOUNT_COLUMNS.items()
        },
        **{
            f"_{name}": safe_double(F.col(raw_name))
            for name, raw_name in _RAW_AMOUNT_COLUMNS.items()
        },
        "customer_name": empty_to_null(F.col("customer_name")),
        "customer_email": clean_email("customer_email"),
        "booking_status": status_label(F.col("booking_status")),
        "currency": F.upper("currency"),
        "is_loyalty_member": parse_bool(F.col("is_loyalty_member")),
    }
    nights = F.col("nights")
    exchange_rate = fixed_rate(F.col("currency"))
    charge = room_charge(F.col("_rate_per_night"), nights, exchange_rate)
    repaired = {
        "check_out_date": repair_end_date(
            F.col("stated_check_out"), F.col("check_in_date"), nights
        ),
        "fixed_rate": exchange_rate,
        "gross_revenue_idr": gross_revenue(F.col("_stated_amount"), charge),
    }
    net_revenue = {
        "net_revenue_idr": net_of_discount(
            F.col("gross_revenue_idr"), F.col("_discount_pct")
        )
    }
    return trimmed, typed, repaired, net_revenue


def stage_bookings(raw: DataFrame, *columns: str) -> DataFrame:
    """Clean each booking: standardise codes, repair the check-out date and compute revenue in IDR.

    Pass ``columns`` to select only those. They may include other ``raw`` columns, ``fixed_rate``,
    or ``stated_amount`` and ``stated_check_out``, the values before imputation and repair.
    """
    cleaned_df = apply_column_steps(raw, _cleaning_steps())
    return (
        select_with_pushdown_barrier(cleaned_df, columns)
        if columns
        else cleaned_df.select(*BOOKING_COLUMNS)
    )


def filter_bookings_by_customer(raw: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Filter raw bookings to the given staged customer ids without cleaning the bookings."""
    keyed_df = raw.withColumn("_owner", trim_ws(_RAW_TEXT_COLUMNS["customer_id"]))
    customer_keys_df = customers_df.select(F.col("customer_id").alias("_owner"))
    return with_keys_of(keyed_df, customer_keys_df, ["_owner"]).drop("_owner")
