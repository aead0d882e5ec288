SELECT record_id, target_table, file_name, record_no, record_text, fault
FROM judged_records
WHERE fault IS NOT NULL
