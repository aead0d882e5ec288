SELECT
    f.model AS fact,
    f.column_name AS key_column,
    d.dimension_rows,
    count(*) AS fact_rows,
    count(*) FILTER (f.value IS NULL OR f.value = d.fallback) AS fallback_rows,
    0::BIGINT AS orphan_rows
FROM fact_keys AS f
JOIN (
    SELECT model, fallback, count(*) + if(bool_or(value = fallback), 0, 1) AS dimension_rows
    FROM (SELECT *, md5(if(model = 'dim_customer', 'GUEST', 'Unknown')) AS fallback FROM dimension_keys)
    GROUP BY ALL
) AS d ON d.model = f.dimension
GROUP BY f.model, f.column_name, d.dimension_rows
