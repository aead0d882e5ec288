"""Analyst-facing table and column descriptions for the staging models and marts."""

from pyspark.sql.types import StructField, StructType

TABLE_DESCRIPTIONS = {
    "stg_bookings": "Every raw booking, with standard codes, repaired dates and revenue in rupiah.",
    "stg_customers": "Every registered profile, cleaned. One customer id can have several.",
    "stg_pos_transactions": "Restaurant and bar lines, cleaned, one for each raw transaction id.",
    "stg_marketing_performance": "Every line of the daily advertising reports, cleaned.",
    "dim_customer": "The best profile of each customer id, and the guest member for all others.",
    "dim_hotel": "Every hotel that a booking, a restaurant line or an advertising report names.",
    "dim_product": "Every item that the restaurants and bars have sold.",
    "dim_campaign": "Every advertising campaign that has been reported on.",
    "dim_date": "One row for each day of the reporting calendar.",
    "fact_bookings": "One row for each room booking, whatever its status.",
    "fact_pos_transactions": "One row for each restaurant or bar line, without re-sent copies.",
    "fact_marketing_daily": "One row for each report line of a campaign, hotel and day.",
}

# A column has the same meaning in every model that contains it.
COLUMN_DESCRIPTIONS = {
    "created_at": "When the row was first stored.",
    "updated_at": "When the row was last written.",
    # Customers
    "customer_key": "Hash of the customer id. Facts without a known customer have that of GUEST.",
    "customer_id": "The customer's number in the source systems.",
    "customer_name": "The name as typed on the booking.",
    "customer_email": "The address typed on the booking, in lower case and without spaces.",
    "full_name": "The customer's name as registered.",
    "email": "The registered address, in lower case and without spaces. It may be invalid.",
    "is_email_valid": "Whether the address has the form name@host.domain.",
    "phone": "The registered phone number, as it was written.",
    "city": "Where the customer lives.",
    "nationality": "The customer's country, as registered.",
    "loyalty_tier": "Level in the loyalty programme. In the dimension, none means Bronze.",
    "joined_date": "The day on which the customer registered.",
    # Hotels, products and campaigns
    "hotel_key": "Hash of the hotel's name. Facts without a hotel have that of Unknown.",
    "hotel_name": "The hotel as the sources spell it. Case matters.",
    "location": "The region in which the hotel lies.",
    "country": "The country in which the hotel lies.",
    "product_key": "Hash of the product's name. Lines without an item have that of Unknown.",
    "product_name": "The standard name of the item.",
    "category": "The kind of item: from the menu list, else from its lines, else Other.",
    "unit_price_default": "The mean unit price over the product's lines, in rupiah.",
    "campaign_key": "Hash of the campaign's name. Reports without one have that of Unknown.",
    "campaign_name": "The name of the campaign, in upper case.",
    # Dates
    "date_key": "Hash of the day. Facts without a day in the calendar have that of Unknown.",
    "date_day": "The calendar day itself.",
    "year": "The day's calendar year.",
    "month": "The day's month, from 1 to 12.",
    "day": "The day's number within its month.",
    "quarter": "The day's quarter, from 1 to 4.",
    "day_name": "The weekday, in English.",
    "month_name": "The month, in English.",
    "year_month": "The month as YYYY-MM.",
    "is_weekend": "Whether the day is a Saturday or a Sunday.",
    # Bookings
    "booking_key": "Hash of the booking number.",
    "booking_id": "The booking's number in the reservation system.",
    "check_in_date": "The day of arrival; null if it is unreadable.",
    "check_out_date": "The day of departure. One before the arrival is repaired from the nights.",
    "booking_created_at": "The day on which the booking was made.",
    "check_in_date_key": "Date key of the arrival; null without a day in the calendar.",
    "check_out_date_key": "Date key of the departure; null without a day in the calendar.",
    "booking_created_date_key": "Date key of the day on which the booking was made.",
    "room_type": "The kind of room booked.",
    "nights": "The length of the stay as the booking states it.",
    "booking_status": "Confirmed, Checked In, Checked Out, Cancelled, No Show or Unknown.",
    "channel": "The sales channel through which the booking came.",
    "booking_source": "The site or agent that sent the booking.",
    "rate_per_night": "The price of a night, in the booking's currency.",
    "currency": "The currency of the rate, in upper case.",
    "discount_pct": "The discount as a fraction of gross revenue.",
    "is_loyalty_member": "Whether the guest booked as a member of the loyalty programme.",
    "gross_revenue_idr": "The stated total, or else rate times nights, in rupiah before discount.",
    "net_revenue_idr": "Gross revenue less the discount, in rupiah.",
    # Point-of-sale transactions
    "pos_transaction_key": "Hash of the line's number.",
    "pos_transaction_id": "The line's number at the till.",
    "outlet_name": "The restaurant or bar that rang up the line.",
    "transaction_date": "The day of the sale; null if it is unreadable.",
    "item_name": "The standard name of the item sold.",
    "staff_id": "The member of staff who served.",
    "quantity": "The number of units sold; negative for a refund.",
    "unit_price": "Rupiah for one unit: as stated, or else the total over the quantity.",
    "total_amount": "Rupiah for the line: as stated, or else quantity times unit price.",
    "payment_method": "How the line was paid, by its standard name.",
    # Marketing
    "marketing_key": "Hash of the report's row number.",
    "row_id": "The line's number in the advertising export.",
    "campaign_date": "The day reported on; null if it is unreadable.",
    "platform": "Where the advertisements ran.",
    "impressions": "How often the advertisements were shown.",
    "clicks": "How often the advertisements were clicked.",
    "spend_idr": "The cost of the advertisements in rupiah; 0 if it was not reported.",
    "conversions": "Clicks that led to a wanted action, by the platform's count.",
    "bookings_generated": "The bookings that the platform credits to the advertisements.",
    "revenue_generated_idr": "The revenue that the platform credits to them, in rupiah.",
    "ad_creative_id": "Which advertisement was shown.",
    "target_audience": "The group at which the advertisements were aimed.",
}


def with_column_comments(schema: StructType) -> StructType:
    """Return the schema with each column's description set as its comment."""
    return StructType(
        [
            StructField(
                c.name, c.dataType, metadata={"comment": COLUMN_DESCRIPTIONS[c.name]}
            )
            for c in schema
        ]
    )
