SELECT
    target_table,
    file_name,
    count(*) FILTER (record_no <> 1) AS records,
    count(fault) AS bad_records,
    min(record_no) FILTER (fault IS NOT NULL) AS first_bad_record,
    if(bad_records > 0, 'rejected', 'loaded') AS status,
    if(bad_records > 0, 0, records) AS loaded_rows
FROM judged_records
GROUP BY target_table, file_name
