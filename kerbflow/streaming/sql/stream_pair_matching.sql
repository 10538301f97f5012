SELECT DISTINCT arrival_no, log_id, collection_id, disposal_id,
       (disposal_date - collection_date)::INTEGER AS lag_days
FROM collection_fragment JOIN disposal_log USING (collection_id)
WHERE op = 'INSERT' AND disposal_id IS NOT NULL
