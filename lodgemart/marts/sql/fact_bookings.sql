SELECT * EXCLUDE (change_id, changed_at) FROM keyed_bookings WHERE change_id IS NULL
