SELECT
    campaign_name,
    sum(revenue_generated_idr) AS revenue,
    sum(spend_idr) AS spend,
    revenue::DOUBLE / nullif(spend, 0) AS roas
FROM stg_marketing_performance
WHERE campaign_name IS NOT NULL
GROUP BY campaign_name
