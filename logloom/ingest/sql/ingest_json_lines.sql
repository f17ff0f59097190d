-- Without entry_id, which may be any unique text.
SELECT * EXCLUDE (origin, record_no) FROM kept_records WHERE origin = 'feed'
