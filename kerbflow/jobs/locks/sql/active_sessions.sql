SELECT snapshot_id, pid, usename, application_name, session_state, query_text,
       epoch_us(captured_at) - epoch_us(query_start) AS duration_us,
       (session_state = 'active' AND query_text LIKE '%UPDATE collection_a%') IS TRUE
           AS updating_fragment
FROM session_snapshot
WHERE session_state <> 'idle'
