SELECT model, column_name, value AS bad_value, count(*) AS row_count, count(*) / any_value(total) AS share
FROM (
    SELECT 'stg_bookings', 'currency', currency, ['IDR', 'USD', 'AUD', 'SGD'], count(*) OVER ()
    FROM stg_bookings
    UNION ALL
    SELECT 'stg_customers', 'loyalty_tier', loyalty_tier, ['Bronze', 'Silver', 'Gold', 'Platinum'], count(*) OVER ()
    FROM stg_customers
    UNION ALL
    SELECT 'stg_pos_transactions', 'category', category, ['Food', 'Beverage', 'Dessert', 'Other'], count(*) OVER ()
    FROM stg_pos_transactions
    UNION ALL
    SELECT
        'stg_pos_transactions', 'payment_method', payment_method,
        ['Cash', 'Credit Card', 'Dana', 'GoPay', 'OVO', 'Unknown'], count(*) OVER ()
    FROM stg_pos_transactions
) AS cells (model, column_name, value, accepted, total)
WHERE NOT list_contains(accepted, value)
GROUP BY ALL
