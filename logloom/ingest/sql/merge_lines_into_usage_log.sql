SELECT line_id, logged_at, message_template, request_id,
       if(EXISTS (FROM usage_log u
                  WHERE u.logged_at = r.logged_at
                    AND u.message_template IS NOT DISTINCT FROM r.message_template
                    AND u.request_id IS NOT DISTINCT FROM r.request_id),
          'present', 'inserted') AS outcome
FROM kept_records r WHERE origin = 'feed'
