WITH typed AS (
    SELECT 'raw_customers' AS table_name, email AS raw_value FROM raw_customers
    UNION ALL SELECT 'raw_bookings', customer_email FROM raw_bookings
), cleaned AS (
    SELECT *, $strip(raw_value).replace(' ', '').lower() AS address, address.split('@') AS parts
    FROM typed
)
SELECT
    table_name,
    CASE
        WHEN ifnull(address, '') = '' THEN 'missing'
        WHEN len(parts) = 1 THEN 'no_at_sign'
        WHEN len(parts) > 2 THEN 'several_at_signs'
        WHEN parts[1] = '' THEN 'no_name'
        WHEN regexp_matches(address, '[\t\n\f\r]') THEN 'white_space'
        WHEN parts[2] NOT LIKE '_%._%' THEN 'no_domain'
        ELSE 'valid'
    END AS verdict,
    count(*) AS row_count,
    count(*) FILTER (address <> raw_value) AS tidied_rows,
    count(DISTINCT nullif(address, '')) AS addresses
FROM cleaned
GROUP BY ALL
