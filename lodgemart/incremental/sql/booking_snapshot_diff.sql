SELECT
    booking_id,
    change_id,
    if(is_new, 'insert', if(altered = '', 'unchanged', 'update')) AS change_type,
    if(is_new, '', altered) AS changed_columns
FROM (
    SELECT
        c.booking_id,
        c.change_id,
        count(s.booking_id) = 0 AS is_new,
        concat_ws(
            ',',
            max('hotel_name') FILTER (c.hotel_name IS DISTINCT FROM s.hotel_name),
            max('room_type') FILTER (c.room_type IS DISTINCT FROM s.room_type),
            max('check_in_date') FILTER (c.check_in_date IS DISTINCT FROM s.check_in_date),
            max('check_out_date') FILTER (c.check_out_date IS DISTINCT FROM s.check_out_date),
            max('nights') FILTER (c.nights IS DISTINCT FROM s.nights),
            max('booking_status') FILTER (c.booking_status IS DISTINCT FROM s.booking_status),
            max('rate_per_night') FILTER (c.rate_per_night IS DISTINCT FROM s.rate_per_night)
        ) AS altered
    FROM (
        FROM cleaned_bookings
        WHERE change_id IS NOT NULL AND booking_id <> ''
        QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, change_id DESC) = 1
    ) AS c
    LEFT JOIN stg_bookings AS s ON s.booking_id = c.booking_id
    GROUP BY ALL
)
