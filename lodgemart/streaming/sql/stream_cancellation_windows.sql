SELECT
    hotel_name,
    time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(hours_back) AS window_start,
    count(*) AS event_count,
    count(*) FILTER (booking_status = 'Cancelled') AS cancellations,
    cancellations / event_count AS cancelled_share
FROM (
    SELECT DISTINCT booking_id, hotel_name, changed_at, booking_status, unnest([0, 6, 12, 18]) AS hours_back
    FROM cleaned_bookings
    WHERE change_id IS NOT NULL AND booking_id <> '' AND hotel_name <> ''
)
GROUP BY hotel_name, window_start
