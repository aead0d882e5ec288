SELECT
    channel,
    count(*) AS total,
    (2000 * count(*) FILTER ($stayed(booking_status)) + total) // (2 * total) / 10 AS completion_pct
FROM stg_bookings
GROUP BY channel
