SELECT * FROM fact_bookings
