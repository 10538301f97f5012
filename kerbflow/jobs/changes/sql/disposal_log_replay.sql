SELECT disposal_id, collection_id, disposal_date, disposal_method, facility, log_id AS last_log_id,
       count(*) OVER (PARTITION BY disposal_id) AS versions
FROM (SELECT DISTINCT * FROM disposal_log)
WHERE disposal_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY disposal_id ORDER BY log_id DESC) = 1 AND op <> 'DELETE'
