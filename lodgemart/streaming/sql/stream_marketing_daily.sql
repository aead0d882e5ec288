SELECT
    campaign_name, hotel_name, campaign_date,
    count(*) AS report_rows,
    sum(spend_idr) AS spend,
    sum(revenue_generated_idr) AS revenue,
    revenue::DOUBLE / nullif(spend, 0) AS roas
FROM stg_marketing_performance
GROUP BY campaign_name, hotel_name, campaign_date
