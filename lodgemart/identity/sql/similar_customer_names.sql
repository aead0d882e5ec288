-- DuckDB's own edit distance counts bytes, so the one edit is sought by code point.
WITH named AS (
    SELECT customer_id, lower(city) AS city, lower(full_name) AS name
    FROM known_customers
    WHERE full_name <> ''
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, if(a.name = b.name, 0, 1) AS distance
FROM named AS a JOIN named AS b ON a.city = b.city AND a.customer_id < b.customer_id
WHERE CASE WHEN abs(len(a.name) - len(b.name)) <= 1 THEN list_bool_or([
    left(a.name, i) = left(b.name, i) AND (
        a.name[i + 2:] = b.name[i + 2:] OR a.name[i + 1:] = b.name[i + 2:] OR a.name[i + 2:] = b.name[i + 1:]
    )
    FOR i IN range(len(a.name) + 1)
]) END
