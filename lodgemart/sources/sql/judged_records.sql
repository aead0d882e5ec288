-- A layout has one letter per column: t for text, w for a whole number and r for a real one.
WITH layouts (target_table, layout) AS (VALUES
    ('raw_bookings', 'ttttttttwtttrtrrtt'),
    ('raw_customers', 'tttttttt'),
    ('raw_pos_transactions', 'tttttttwrttt'),
    ('raw_marketing_performance', 'wttttwwrwwrtt')
), split AS (
    SELECT
        *,
        [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, ''))
            FOR f IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM landing_records LEFT JOIN layouts USING (target_table)
)
SELECT
    *,
    CASE
        WHEN record_no = 1 THEN NULL
        WHEN NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'quoting'
        WHEN (len(fields) = len(layout)) IS NOT TRUE THEN 'field_count'
        WHEN list_bool_or([
            fields[i] <> '' AND CASE layout[i]
                WHEN 'w' THEN NOT regexp_full_match(fields[i], '[+-]?\d+') OR try_cast(fields[i] AS BIGINT) IS NULL
                WHEN 'r' THEN NOT regexp_full_match(fields[i], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf')
            END
            FOR i IN generate_series(1, len(layout))
        ]) THEN 'type'
    END AS fault
FROM split
