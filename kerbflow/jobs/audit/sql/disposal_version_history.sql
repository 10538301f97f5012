SELECT disposal_id, (count(*) FILTER (op <> 'DELETE') OVER life)::INTEGER AS version_no, log_id,
       collection_id, disposal_date, disposal_method, facility, audited, changed_at AS valid_from,
       lead(changed_at) OVER life AS valid_to, lead(op) OVER life AS ended_by
FROM (SELECT DISTINCT * FROM disposal_log WHERE disposal_id IS NOT NULL)
WINDOW life AS (PARTITION BY disposal_id ORDER BY log_id)
QUALIFY op <> 'DELETE'
