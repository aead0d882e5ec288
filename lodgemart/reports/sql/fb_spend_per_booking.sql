SELECT
    count(*) AS pair_count,
    sum(total_amount) AS paired_spend,
    count(DISTINCT booking_id) AS bookings,
    paired_spend::DOUBLE / nullif(bookings, 0) AS fb_per_booking
FROM fact_bookings JOIN fact_pos_transactions USING (customer_key, hotel_key)
WHERE $stayed(booking_status)
