SELECT
    booking_id, hotel_name, room_type, customer_id, customer_name, customer_email, check_in_date,
    check_out_date, nights, booking_status, channel, booking_source, rate_per_night, currency,
    discount_pct, is_loyalty_member, booking_created_at, gross_revenue_idr, net_revenue_idr
FROM cleaned_bookings
WHERE change_id IS NULL
