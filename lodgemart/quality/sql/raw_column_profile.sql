SELECT
    table_name,
    column_name,
    ifnull(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) AS distinct_values,
    ifnull(max(n) FILTER (value IS NOT NULL), 0) AS top_rows,
    first(value ORDER BY n DESC, value) FILTER (is_text AND value IS NOT NULL) AS top_value,
    (sum(if($strip(value) = '', n, 0)) FILTER (is_text))::BIGINT AS blank_rows,
    (sum(if($strip(value) NOT IN ('', value), n, 0)) FILTER (is_text))::BIGINT AS padded_rows,
    max(length(value)) FILTER (is_text) AS max_length
FROM (
    SELECT
        table_name, column_name, is_text,
        if(is_double AND raw_value = '-0.0', '0.0', raw_value) AS value,
        count(*) AS n
    FROM raw_cells
    GROUP BY ALL
)
GROUP BY ALL
