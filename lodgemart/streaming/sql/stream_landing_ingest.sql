SELECT
    target_table,
    count(*) FILTER (record_no = 1) AS header_rows,
    count(*) FILTER (record_no <> 1 AND fault IS NULL) AS loaded_rows,
    count(fault) AS quarantined_rows
FROM judged_records
GROUP BY ALL
