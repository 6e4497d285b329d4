SELECT dataset, file_name, record_no, reason, csv_text
FROM judged_records
WHERE reason IS NOT NULL
