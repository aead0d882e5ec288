SELECT DISTINCT md5(name) AS hotel_key, name AS hotel_name, 'Bali' AS location, 'Indonesia' AS country
FROM (
    SELECT hotel_name AS name FROM stg_bookings
    UNION ALL SELECT nullif(hotel_name, 'Unknown') FROM stg_pos_transactions
    UNION ALL SELECT hotel_name FROM stg_marketing_performance
)
WHERE name IS NOT NULL
