SELECT row_number() OVER (ORDER BY log_id) AS new_disposal_id,
       log_id, collection_id, disposal_date, disposal_method, facility
FROM (SELECT DISTINCT * FROM disposal_log)
WHERE op = 'INSERT' AND disposal_id IS NOT NULL
