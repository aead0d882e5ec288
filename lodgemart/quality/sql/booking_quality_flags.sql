SELECT
    booking_id,
    count(booking_id) OVER (PARTITION BY booking_id) > 1 AS id_repeated,
    list_count([check_in_date, check_out_date, booking_created_at]) < 3 AS date_missing,
    inverted IS TRUE AS checkout_repaired,
    (check_out_date - check_in_date <> nights) IS TRUE AS nights_mismatch,
    stated_amount IS NULL AND gross_revenue_idr IS NOT NULL AS revenue_backfilled,
    booking_status = 'Unknown' AS status_unknown,
    (customer_id IN (SELECT customer_id FROM known_customers)) IS NOT TRUE AS customer_unknown
FROM cleaned_bookings
WHERE change_id IS NULL
