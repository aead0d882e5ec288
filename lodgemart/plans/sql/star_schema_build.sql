SELECT
    model AS table_name,
    count(*) AS row_count,
    count(DISTINCT value) AS distinct_keys,
    CASE model
        WHEN 'fact_bookings' THEN (SELECT sum(net_revenue_idr) FROM fact_bookings)
        WHEN 'fact_pos_transactions' THEN (SELECT sum(total_amount)::DOUBLE FROM fact_pos_transactions)
        WHEN 'fact_marketing_daily' THEN (SELECT sum(spend_idr)::DOUBLE FROM fact_marketing_daily)
    END AS total_idr
FROM (FROM dimension_keys UNION ALL BY NAME FROM fact_keys WHERE dimension IS NULL)
GROUP BY model
