SELECT
    campaign_name, hotel_name, campaign_date,
    $key(campaign_name) AS campaign_key,
    md5($key_text(campaign_name) || '-' || $key_text(hotel_name) || '-' || $key_text(campaign_date)) AS grain_key,
    count(*) AS row_count
FROM stg_marketing_performance
GROUP BY ALL
