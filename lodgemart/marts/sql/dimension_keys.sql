SELECT 'dim_customer' AS model, 'customer_key' AS column_name, customer_key AS value FROM dim_customer
UNION ALL SELECT 'dim_hotel', 'hotel_key', hotel_key FROM dim_hotel
UNION ALL SELECT 'dim_product', 'product_key', product_key FROM dim_product
UNION ALL SELECT 'dim_campaign', 'campaign_key', campaign_key FROM dim_campaign
UNION ALL
SELECT 'dim_date', 'date_key', md5(moment::DATE::VARCHAR)
FROM generate_series(DATE '2020-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days (moment)
