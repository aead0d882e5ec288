-- Snapshot rows and feed rows in the layout of the booking fact.
SELECT
    $key(booking_id) AS booking_key,
    booking_id,
    md5(if(customer_id IN (SELECT customer_id FROM dim_customer), customer_id, 'GUEST')) AS customer_key,
    md5(ifnull(hotel_name, 'Unknown')) AS hotel_key,
    if($in_calendar(check_in_date), $key(check_in_date), NULL) AS check_in_date_key,
    if($in_calendar(check_out_date), $key(check_out_date), NULL) AS check_out_date_key,
    if($in_calendar(booking_created_at), $key(booking_created_at), NULL) AS booking_created_date_key,
    room_type, nights, booking_status, channel, booking_source, rate_per_night, currency,
    discount_pct, is_loyalty_member, gross_revenue_idr, net_revenue_idr, change_id, changed_at
FROM cleaned_bookings
