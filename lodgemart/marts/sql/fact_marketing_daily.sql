SELECT
    $key(row_id) AS marketing_key,
    row_id,
    md5(if(campaign_name IN (SELECT campaign_name FROM dim_campaign), campaign_name, 'Unknown'))
        AS campaign_key,
    md5(if(hotel_name IN (SELECT hotel_name FROM dim_hotel), hotel_name, 'Unknown')) AS hotel_key,
    md5(if($in_calendar(campaign_date), campaign_date::VARCHAR, 'Unknown')) AS date_key,
    * EXCLUDE (row_id, campaign_name, hotel_name, campaign_date)
FROM stg_marketing_performance
