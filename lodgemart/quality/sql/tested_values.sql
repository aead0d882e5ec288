-- Per declared test and value, the rows that hold the value and the failures that they cause.
WITH cells AS (
    SELECT 'stg_bookings' AS model, 'booking_id' AS column_name, booking_id AS value FROM stg_bookings
    UNION ALL SELECT 'stg_customers', 'customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'stg_pos_transactions', 'pos_transaction_id', pos_transaction_id FROM stg_pos_transactions
    UNION ALL SELECT 'stg_marketing_performance', 'row_id', row_id::VARCHAR FROM stg_marketing_performance
    UNION ALL FROM dimension_keys
    UNION ALL BY NAME FROM fact_keys
), counted AS (
    SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
)
SELECT *, 'not_null' AS test, if(value IS NULL, row_count, 0) AS failures FROM counted
UNION ALL
SELECT *, 'unique', if(value IS NOT NULL AND row_count > 1, 1, 0)
FROM counted
WHERE dimension IS NULL AND model <> 'stg_customers'
UNION ALL
SELECT c.*, 'relationships', if(c.value IS NOT NULL AND parent.value IS NULL, row_count, 0)
FROM counted AS c
LEFT JOIN (SELECT DISTINCT * FROM dimension_keys) AS parent
    ON parent.model = c.dimension AND parent.value = c.value
WHERE dimension IS NOT NULL
