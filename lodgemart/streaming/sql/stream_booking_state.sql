SELECT
    booking_id, change_id, changed_at, hotel_name, check_in_date, booking_status, net_revenue_idr,
    count(*) OVER (PARTITION BY booking_id) AS change_rows,
    bool_or(booking_status = 'Cancelled') OVER (PARTITION BY booking_id) AS ever_cancelled
FROM cleaned_bookings
WHERE change_id IS NOT NULL AND booking_id <> ''
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, change_id DESC) = 1
