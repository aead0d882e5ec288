WITH lookups AS (
    SELECT 'fact_bookings' AS fact, * FROM (
        SELECT
            customer_id AS customer_key, hotel_name AS hotel_key,
            check_in_date::VARCHAR AS check_in_date_key, check_out_date::VARCHAR AS check_out_date_key,
            booking_created_at::VARCHAR AS booking_created_date_key
        FROM stg_bookings
    ) UNPIVOT INCLUDE NULLS (source_value FOR key_column IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_pos_transactions', * FROM (
        SELECT
            transaction_date::VARCHAR AS date_key, customer_id AS customer_key,
            hotel_name AS hotel_key, item_name AS product_key
        FROM stg_pos_transactions
    ) UNPIVOT INCLUDE NULLS (source_value FOR key_column IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_marketing_daily', * FROM (
        SELECT campaign_name AS campaign_key, hotel_name AS hotel_key, campaign_date::VARCHAR AS date_key
        FROM stg_marketing_performance
    ) UNPIVOT INCLUDE NULLS (source_value FOR key_column IN (COLUMNS(*)))
)
SELECT *, count(*) AS row_count
FROM lookups
WHERE CASE key_column
    WHEN 'customer_key' THEN source_value IN (SELECT customer_id FROM dim_customer)
    WHEN 'hotel_key' THEN source_value IN (SELECT hotel_name FROM dim_hotel)
    WHEN 'product_key' THEN source_value IN (SELECT product_name FROM dim_product)
    WHEN 'campaign_key' THEN source_value IN (SELECT campaign_name FROM dim_campaign)
    ELSE source_value BETWEEN '2020-01-01' AND '2024-12-31'
END IS NOT TRUE
GROUP BY ALL
