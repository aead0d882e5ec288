SELECT DISTINCT $key(campaign_name) AS campaign_key, campaign_name FROM stg_marketing_performance
