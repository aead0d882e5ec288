SELECT
    hotel_name,
    $month(check_in_date) AS year_month,
    days_before,
    count(*) FILTER (days_ahead >= days_before) AS bookings,
    count(*) FILTER (days_ahead >= days_before AND booking_status = 'Cancelled') AS cancelled,
    bookings / count(*) AS booked_share
FROM (
    SELECT *, check_in_date - booking_created_at AS days_ahead, unnest([0, 7, 14, 30, 60, 90]) AS days_before
    FROM stg_bookings
)
WHERE hotel_name <> '' AND days_ahead >= 0 AND $in_calendar(check_in_date) AND $in_calendar(booking_created_at)
GROUP BY hotel_name, year_month, days_before
