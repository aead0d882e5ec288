WITH entries AS (
    FROM (FROM known_customers UNION ALL BY NAME FROM customer_edits)
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), starts AS (
    FROM entries
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
    QUALIFY email IS DISTINCT FROM lag(email) OVER timeline
        OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER timeline
)
SELECT
    customer_id,
    row_number() OVER timeline AS version,
    email,
    loyalty_tier,
    changed_at AS valid_from,
    lead(changed_at) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
