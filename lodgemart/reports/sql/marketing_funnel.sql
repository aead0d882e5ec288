SELECT
    *,
    clicks / nullif(impressions, 0) AS click_rate,
    conversions / nullif(clicks, 0) AS conversion_rate,
    spend_idr::DOUBLE / nullif(bookings_generated, 0) AS cost_per_booking
FROM (
    SELECT
        platform,
        target_audience,
        ifnull(sum(COLUMNS(['impressions', 'clicks', 'conversions', 'bookings_generated'])), 0)::BIGINT,
        sum(spend_idr) AS spend_idr
    FROM stg_marketing_performance
    GROUP BY ALL
)
