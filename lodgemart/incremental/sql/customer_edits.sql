SELECT
    $key(customer_id) AS customer_key,
    * EXCLUDE (is_email_valid) REPLACE (ifnull(loyalty_tier, 'Bronze') AS loyalty_tier)
FROM cleaned_profiles
WHERE change_id IS NOT NULL AND customer_id NOT IN ('', 'GUEST')
