SELECT
    row_id,
    upper($strip(campaign_name)) AS campaign_name,
    nullif($title(platform_text), '') AS platform,
    $strip(hotel) AS hotel_name,
    $day(report_date) AS campaign_date,
    impressions,
    ad_clicks AS clicks,
    ifnull($money(spend_idr), 0) AS spend_idr,
    conversions,
    bookings_generated,
    $money(revenue_generated_idr) AS revenue_generated_idr,
    nullif($strip(ad_creative_id), '') AS ad_creative_id,
    nullif($title(audience_text), '') AS target_audience
FROM (
    SELECT *, $strip(platform) AS platform_text, $strip(target_audience) AS audience_text
    FROM raw_marketing_performance
)
