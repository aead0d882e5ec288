"""Explicit schemas for all source tables. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
DAY, MOMENT = DateType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the four extracts. Column order matches the source files.
RAW_BOOKINGS = _build_schema(
    bookingid=TEXT,
    hotel_name=TEXT,
    roomtype=TEXT,
    customer_id=TEXT,
    customername=TEXT,
    customer_email=TEXT,
    checkindate=TEXT,
    check_out_date=TEXT,
    nights=WHOLE,
    booking_status=TEXT,
    channel=TEXT,
    bookingsource=TEXT,
    ratepernight=REAL,
    currency=TEXT,
    totalrevenue_idr=REAL,
    discount_pct=REAL,
    is_loyalty_member=TEXT,
    created_at=TEXT,
)
RAW_CUSTOMERS = _build_schema(
    customer_id=TEXT,
    full_name=TEXT,
    email=TEXT,
    phone=TEXT,
    city=TEXT,
    nationality=TEXT,
    loyalty_tier=TEXT,
    joined_date=TEXT,
)
RAW_POS_TRANSACTIONS = _build_schema(
    pos_transaction_id=TEXT,
    outlet_name=TEXT,
    hotel_name=TEXT,
    transaction_date=TEXT,
    customer_id=TEXT,
    item_name=TEXT,
    category=TEXT,
    quantity=WHOLE,
    unit_price=REAL,
    total_amount=TEXT,
    payment_method=TEXT,
    staff_id=TEXT,
)
RAW_MARKETING_PERFORMANCE = _build_schema(
    row_id=WHOLE,
    campaign_name=TEXT,
    platform=TEXT,
    hotel=TEXT,
    report_date=TEXT,
    impressions=WHOLE,
    ad_clicks=WHOLE,
    spend_idr=REAL,
    conversions=WHOLE,
    bookings_generated=WHOLE,
    revenue_generated_idr=REAL,
    ad_creative_id=TEXT,
    target_audience=TEXT,
)

RAW_SCHEMAS = {
    "raw_bookings": RAW_BOOKINGS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_pos_transactions": RAW_POS_TRANSACTIONS,
    "raw_marketing_performance": RAW_MARKETING_PERFORMANCE,
}

# Manually maintained lookup tables: outlet to hotel, and menu item to category.
LOOKUP_SCHEMAS = {
    "outlet_hotels": _build_schema(outlet_name=TEXT, hotel_name=TEXT),
    "menu_categories": _build_schema(item_name=TEXT, category=TEXT),
}

_CHANGE_METADATA_SCHEMA = _build_schema(
    change_id=WHOLE, delivered_on=DAY, changed_at=MOMENT
)

SCHEMAS = {
    **RAW_SCHEMAS,
    **LOOKUP_SCHEMAS,
    "booking_changes": StructType(_CHANGE_METADATA_SCHEMA.fields + RAW_BOOKINGS.fields),
    "customer_changes": StructType(
        _CHANGE_METADATA_SCHEMA.fields + RAW_CUSTOMERS.fields
    ),
    "landing_records": _build_schema(
        record_id=WHOLE,
        target_table=TEXT,
        file_name=TEXT,
        record_no=WHOLE,
        record_text=TEXT,
    ),
    "fx_rates": _build_schema(
        rate_date=DAY, currency=TEXT, idr_rate=REAL, published_at=MOMENT
    ),
    "market_ad_spend": _build_schema(
        spend_line_id=WHOLE,
        market_id=WHOLE,
        spend_date=DAY,
        platform=TEXT,
        spend_idr=REAL,
    ),
    "market_bookings": _build_schema(
        booking_line_id=WHOLE, market_id=WHOLE, booked_on=DAY, net_revenue_idr=REAL
    ),
}
