WITH inputs (model, input) AS (
    FROM (VALUES
        ('dim_customer', 'stg_customers'),
        ('dim_product', 'stg_pos_transactions'),
        ('dim_campaign', 'stg_marketing_performance'),
        ('dim_hotel', 'stg_bookings'),
        ('dim_hotel', 'stg_pos_transactions'),
        ('dim_hotel', 'stg_marketing_performance'),
        ('fact_bookings', 'stg_bookings'),
        ('fact_pos_transactions', 'stg_pos_transactions'),
        ('fact_marketing_daily', 'stg_marketing_performance')
    )
    UNION SELECT model, dimension FROM fact_keys
), upstream AS (
    FROM inputs
    UNION SELECT near.model, far.input FROM inputs AS near JOIN inputs AS far ON far.model = near.input
), judged AS (
    SELECT *, model IN (
        SELECT model FROM upstream WHERE input IN (SELECT model FROM model_outcomes WHERE tests_failed > 0)
    ) AS skipped
    FROM model_outcomes
)
SELECT
    model,
    if(skipped, 'skipped', if(tests_failed > 0, 'failed', 'passed')) AS status,
    if(skipped, NULL, row_count) AS row_count,
    if(skipped, NULL, tests_failed) AS failed_tests
FROM judged
