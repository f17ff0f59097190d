SELECT line_id, timestamp_text, offset_minutes,
       if(offset_minutes IS NULL, clock, timezone('America/Chicago', timezone('UTC', logged_at)))
           AS local_at,
       local_at::DATE AS local_date
FROM records WHERE origin = 'feed' AND reason IS NULL
