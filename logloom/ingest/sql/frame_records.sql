SELECT file_name, record_no, record_text FROM file_records WHERE origin = 'source'
