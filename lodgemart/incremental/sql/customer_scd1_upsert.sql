SELECT * EXCLUDE (changed_at, delivered_on)
FROM (FROM dim_customer UNION ALL BY NAME FROM customer_edits)
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
