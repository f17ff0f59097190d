SELECT file_name, record_no, reason, record_text
FROM records WHERE origin = 'source' AND reason IS NOT NULL
