-- Every key of every fact row, with the dimension that it points to; null for the fact's own key.
SELECT
    *,
    'dim_' || nullif(regexp_extract(column_name, '(customer|hotel|product|campaign|date)_key', 1), '')
        AS dimension
FROM (
    SELECT 'fact_bookings' AS model, column_name, value
    FROM fact_bookings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('_key$')))
    UNION ALL
    SELECT 'fact_pos_transactions', column_name, value
    FROM fact_pos_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('_key$')))
    UNION ALL
    SELECT 'fact_marketing_daily', column_name, value
    FROM fact_marketing_daily UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('_key$')))
)
