-- Every cell of the four raw tables as text.
SELECT
    *,
    column_name IN ('ratepernight', 'totalrevenue_idr', 'discount_pct', 'unit_price', 'spend_idr',
        'revenue_generated_idr') AS is_double,
    NOT is_double AND column_name NOT IN ('nights', 'quantity', 'row_id', 'impressions', 'ad_clicks',
        'conversions', 'bookings_generated') AS is_text
FROM (
    SELECT 'raw_bookings' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_bookings)
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', *
    FROM raw_customers UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_pos_transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_pos_transactions)
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_marketing_performance', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_marketing_performance)
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
)
