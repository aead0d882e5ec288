WITH RECURSIVE contacts AS (
    FROM (
        SELECT customer_id, email AS contact FROM stg_customers WHERE is_email_valid
        UNION
        SELECT customer_id, regexp_replace(phone, '\D', '', 'g') AS digits FROM stg_customers WHERE len(digits) >= 7
    )
    WHERE customer_id <> ''
    QUALIFY count(*) OVER (PARTITION BY contact) <= 5
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM stg_customers WHERE customer_id <> ''
    UNION
    SELECT reach.customer_id, theirs.customer_id
    FROM reach
    JOIN contacts AS mine ON mine.customer_id = reach.reached
    JOIN contacts AS theirs USING (contact)
)
SELECT customer_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size
FROM reach
GROUP BY ALL
