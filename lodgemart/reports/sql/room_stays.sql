SELECT *
FROM stg_bookings
WHERE $stayed(booking_status) AND hotel_name <> '' AND check_in_date < check_out_date
    AND $in_calendar(check_in_date) AND $in_calendar(check_out_date)
